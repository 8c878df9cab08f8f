"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes the session, the previous stage's output, and the input directory. All stages but
the last return documents. Each result is materialized to the shared folder, so losing an executor
only recomputes part of the current stage. Stages can run independently, so each one that uses
Python workers limits the Arrow batch size itself.
"""

import argparse
import json
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightbook.llm.batches import configure_arrow_batch_size
from flightbook.llm.decontamination import find_contamination
from flightbook.llm.jobs import (
    train_corpus_dictionaries,
    read_corpus,
    build_token_report,
)
from flightbook.llm.language import identify_languages
from flightbook.llm.personal_data import mask_personal_data
from flightbook.llm.sentence_pieces import encode_texts, load_model
from flightbook.llm.simhash import drop_near_duplicates
from flightbook.session import start_session
from flightbook.sources.folders import Folder
from flightbook.sources.scratch import materialize
from flightbook.sources.tables import table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_INPUT_NOTE = "_input.json"


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents with an ambiguous language, no letters, or no text.

    The classifier is trained on the input's own labels, so an unlabeled corpus yields no rows.
    Labels are unchanged, including nulls. Duplicate rows are kept or dropped together, and extra
    columns are dropped.
    """
    configure_arrow_batch_size(spark)
    return (
        identify_languages(docs, train_corpus_dictionaries(docs))
        .filter("NOT rejected")
        .select(*COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group.

    Null and empty texts form one group, and null ids sort last. Identical rows are deduplicated,
    and extra columns are dropped.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=3, distance=3)


def drop_contaminated(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the `benchmark` input table.

    All other rows are unchanged, including null or empty texts and duplicates. Extra columns are
    dropped.
    """
    configure_arrow_batch_size(spark)
    flagged_docs = find_contamination(docs, read_corpus(spark, input_dir, "benchmark"))
    return flagged_docs.filter("NOT contaminated").select(*COLUMNS)


def hide_personal_data(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Mask personal data with placeholders, and adjust `n_chars` by the change in length.

    All rows and nulls are preserved. Extra columns are dropped.
    """
    masked = mask_personal_data(docs.select(*COLUMNS, F.length("text").alias("length")))
    length_delta = F.coalesce(F.length("text") - F.col("length"), F.lit(0))
    return masked.withColumn("n_chars", F.col("n_chars") + length_delta).select(
        *COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Return each row's token `ids`, token count and round-trip digests.

    Null and empty texts have no tokens. Duplicate rows are preserved.
    """
    configure_arrow_batch_size(spark)
    return build_token_report(encode_texts(docs, load_model(), round_trip=True), "ids")


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on `documents`. Texts are processed whole; empty input gives empty output."""
    docs = read_corpus(spark, input_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, input_dir), name)
    return docs


def _validate_input_manifest(
    spark: SparkSession, output_dir: Folder, input_dir: str
) -> None:
    """Write a manifest of input paths and sizes to a new output, or validate the existing one."""
    tables = (
        Folder(spark, table_path(input_dir, name))
        for name in ("documents", "benchmark")
    )
    manifest = json.dumps({table.path: table.size() for table in tables})
    if not output_dir.names():
        output_dir.add_text(_INPUT_NOTE, manifest)
    elif (
        not output_dir.has(_INPUT_NOTE) or output_dir.read_text(_INPUT_NOTE) != manifest
    ):
        raise FileExistsError(
            f"{output_dir.path} holds something other than a run on this input"
        )


def run_with_checkpoints(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Run the pipeline, checkpointing each stage to a table of the same name in `output`.

    Each table is written to a staging path and renamed once complete, so an interrupted run resumes
    after the last completed stage. Nothing is overwritten: raises `FileExistsError` if the output
    holds unrelated files or was started on input tables with different paths or sizes.
    """
    docs = read_corpus(spark, input_dir)
    output_dir = Folder(spark, output)
    _validate_input_manifest(spark, output_dir, input_dir)
    for name, stage in STAGES:
        if not output_dir.has(name):
            staging_name = f"draft-{uuid4().hex}"
            stage(spark, docs, input_dir).write.parquet(
                f"{output_dir.path}/{staging_name}"
            )
            output_dir.rename(staging_name, name)
        docs = spark.read.parquet(f"{output_dir.path}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, resuming from any existing checkpoints."""
    parser = argparse.ArgumentParser(
        description="From raw documents to token ids for training."
    )
    parser.add_argument(
        "input", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a folder for a table per stage: new, or of a stopped run"
    )
    args = parser.parse_args(argv)
    run_with_checkpoints(
        SparkSession.getActiveSession() or start_session(), args.input, args.output
    )


if __name__ == "__main__":
    main()
