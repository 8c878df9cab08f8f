"""Jobs that run each corpus operator on a folder's full `documents` table, one row per document.

Potentially long arrays, such as spans and token ids, are reported with a SHA-256 digest so that
two runs can be compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightbook.llm.decontamination import find_contamination
from flightbook.llm.language import (
    LanguageDictionaries,
    identify_languages,
    train_language_dictionaries,
)
from flightbook.llm.likelihood import score_documents, train_language_model
from flightbook.llm.personal_data import PII_DETECTORS as PERSONAL_FORMS
from flightbook.llm.personal_data import find_personal_data
from flightbook.llm.quality import evaluate_quality
from flightbook.llm.secret_scan import SECRET_DETECTORS as SECRET_FORMS
from flightbook.llm.secret_scan import find_secrets
from flightbook.llm.sentence_pieces import encode_texts, load_model
from flightbook.llm.sharding import assign_shards
from flightbook.llm.simhash import group_near_duplicates
from flightbook.llm.spans import Detector
from flightbook.llm.toxicity import train_toxicity_model, score_toxicity
from flightbook.session import tune_shuffle_partitions
from flightbook.sources.folders import Folder
from flightbook.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}
NUM_SHARDS = 8
TOXICITY_THRESHOLD = 0.3


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    path = table_path(folder, table)
    if table == "documents":
        tune_shuffle_partitions(spark, Folder(spark, path).size())
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def _digest(values: Column) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)


def _build_span_report(spans_df: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    kinds = [detector.kind for detector in detectors]
    return spans_df.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        _digest(format_spans(filter_spans(*kinds))).alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report credentials: match counts per detector, a digest of those matches, and all spans."""
    return _build_span_report(find_secrets(read_corpus(spark, folder)), SECRET_FORMS)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII: match counts per detector, a digest of those matches, and all spans."""
    return _build_span_report(
        find_personal_data(read_corpus(spark, folder)), PERSONAL_FORMS
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, with its expected size and checksum.

    The size includes one separator byte. Shards are balanced by `rows`, so a document's shard
    depends on the other documents. Its assignment after adding a shard to the ring cannot be
    guaranteed, so `grown_shard` is null.
    """
    text = F.coalesce("text", F.lit(""))
    entries = read_corpus(spark, folder).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(entries, NUM_SHARDS).selectExpr(
        *entries.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "hops",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    return evaluate_quality(docs).drop("text", "n_lines", "rejected_by")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels for evaluation."""
    docs = read_corpus(spark, folder)
    held_out = _is_held_out(4, 2)
    model = train_toxicity_model(
        docs, read_corpus(spark, folder, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out, "score", predicted, "n_cues"
    )


def build_token_report(encoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the token count and digests for a round trip through `encode_texts`."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *extra_columns,
    )


def token_digests(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus(spark, folder)
    return build_token_report(
        encode_texts(docs, load_model(model_path), round_trip=True)
    )


def train_corpus_dictionaries(docs: DataFrame) -> LanguageDictionaries:
    """Train language dictionaries, holding out a third of the documents for evaluation."""
    return train_language_dictionaries(docs.filter(~_is_held_out(3, 1)))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a confidence score, flagging ambiguous results."""
    docs = read_corpus(spark, folder)
    return identify_languages(docs, train_corpus_dictionaries(docs)).select(
        "doc_id", _is_held_out(3, 1), "lang_pred", "score", "margin", "rejected"
    )


def likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log-likelihood under a model trained on 90% of the corpus."""
    docs = read_corpus(spark, folder)
    held_out = _is_held_out(10, 0)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id among its exact and near duplicates."""
    hex_hash = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return group_near_duplicates(read_corpus(spark, folder)).withColumn(
        "fingerprint", hex_hash
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's benchmark contamination: overlap size, matched items and spans."""
    hits = find_contamination(
        read_corpus(spark, folder), read_corpus(spark, folder, "benchmark")
    )
    spans = F.transform("spans", lambda span: F.concat_ws(":", span.start, span.end))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
        F.array_join(spans, ",").alias("removal_spans"),
    )
