"""Toxicity scoring on deobfuscated text.

Three components are trained on labelled documents: a character model that restores obfuscated
words, the cues (words and stems) that indicate toxicity in any language, and a logistic regression
on cue count and density. Spark aggregates over all labelled documents, and only the counts and cues
are collected to the driver. Scoring is a single pass with no shuffle.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightbook.llm.batches import chunked_udf
from flightbook.llm.columns import add_fields, quoted_col, sanitize_text
from flightbook.llm.deobfuscation import NoisyChannel
from flightbook.sources.scratch import materialize

_STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 10, 24)
# Cue selection thresholds: the number of toxic texts containing the cue, its density in toxic text
# relative to clean text, and its log-likelihood ratio against chance.
_MIN_TEXTS = 3
_MIN_DENSITY_RATIO = 10
_MIN_EVIDENCE = 9.0
_RIDGE = 0.3
# Broadcast up to this many labels. Larger label sets use a shuffle join.
_MAX_BROADCAST_LABELS = 1_000_000


def _words(examples: DataFrame) -> DataFrame:
    """Return one row per distinct `word` in each restored text, with a trailing space appended."""
    words = F.array_distinct(F.array_remove(F.split("restored", " "), ""))
    exploded = examples.select("example", "label", F.explode(words).alias("word"))
    return exploded.withColumn("word", F.concat("word", F.lit(" ")))


def _explode_stems(column: str) -> Column:
    return F.explode(
        F.array_distinct(F.array(*(F.substring(column, 1, n) for n in _STEM_LENGTHS)))
    )


def _find_candidate_stems(examples: DataFrame) -> DataFrame:
    """Return stems overrepresented in toxic texts, with `evidence` and an `ambiguous` flag."""
    count_exprs = F.count_if("label").alias("bad"), F.count("*").alias("total")
    word_counts = materialize(
        _words(examples).groupBy("word").agg(*count_exprs), "toxicity"
    )
    toxic_words, total_words = word_counts.agg(F.sum("bad"), F.sum("total")).first()
    toxic_share = ((toxic_words or 0) + 1) / ((total_words or 0) + 2)
    toxic_count = F.col("bad")
    clean_count = F.col("total") - F.col("bad")

    def llr_term(observed: Column, expected_share: float) -> Column:
        return observed * F.log(
            F.greatest(observed, F.lit(1)) / F.col("total") / expected_share
        )

    evidence = llr_term(toxic_count, toxic_share) + llr_term(
        clean_count, 1 - toxic_share
    )
    is_overrepresented = (
        toxic_count / toxic_share
        >= _MIN_DENSITY_RATIO * clean_count / (1 - toxic_share)
    )
    return (
        word_counts.withColumn("stem", _explode_stems("word"))
        .groupBy("stem")
        .agg(F.sum("bad").alias("bad"), F.sum("total").alias("total"))
        .filter(is_overrepresented & (evidence >= _MIN_EVIDENCE))
        .select(
            "stem", evidence.alias("evidence"), (clean_count > 0).alias("ambiguous")
        )
    )


def _select_cues(examples: DataFrame) -> dict[str, bool]:
    """Select stems not made redundant by stronger ones, and map each to its `ambiguous` flag.

    A text's weight is halved for each word matched by a stronger stem. This excludes words that
    only co-occur with a real cue, as in near duplicates of one toxic text. When one stem is a
    prefix of another, the stronger is kept. Ties go to the longer stem to limit false positives.
    """
    candidates = materialize(_find_candidate_stems(examples), "toxicity")
    occurrences = _words(examples.filter("label")).select(
        "example", _explode_stems("word").alias("stem")
    )
    stem_counts = (
        occurrences.join(candidates, "stem")
        .groupBy("example", *candidates.columns)
        .count()
    )
    stem_counts = materialize(stem_counts, "toxicity")
    rank_key = F.struct("evidence", F.length("stem"), "stem")
    best_stems = (
        stem_counts.groupBy("stem", "evidence")
        .count()
        .filter(F.col("count") >= _MIN_TEXTS)
        .withColumn("start", _explode_stems("stem"))
        .groupBy("start")
        .agg(F.max(rank_key)["stem"].alias("stem"))
        .filter("stem = start")
    )
    prefix_free_stems = (
        best_stems.select("stem", _explode_stems("stem").alias("start"))
        .join(best_stems.select("start"), "start")
        .groupBy("stem")
        .count()
        .filter("count = 1")
    )
    window = Window.partitionBy("example").orderBy(rank_key.desc())
    stronger_matches = F.sum("count").over(window) - F.col("count")
    selected = (
        stem_counts.join(prefix_free_stems, "stem", "left_semi")
        .withColumn("unexplained", F.pow(0.5, stronger_matches))
        .groupBy("stem", "ambiguous")
        .agg(F.sum(F.col("unexplained").cast("decimal(13,12)")).alias("unexplained"))
        .filter("unexplained > 0.5")
    )
    return dict(sorted(selected.select("stem", "ambiguous").collect()))


@dataclass(frozen=True)
class Cues:
    """Word prefixes that indicate toxicity. A stem with a trailing space matches a whole word.

    `ambiguous` stems also occur in clean text, so one is ignored if it is a text's only match.
    """

    stems: Sequence[str]
    ambiguous: Collection[str]

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for stem in self.stems:
            automaton.add_word(f" {stem}", stem)
        automaton.make_automaton()
        return automaton

    def _count_in(self, text: str) -> int:
        matches = (
            [stem for _, stem in self._automaton.iter(f" {text} ")]
            if self.stems
            else []
        )
        return 0 if len(matches) == 1 and matches[0] in self.ambiguous else len(matches)

    def measure(self, restored: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the cue count and word count of each text."""
        hits = np.array([self._count_in(text) for text in restored])
        return hits, np.array([text.count(" ") + 1 for text in restored])


def _build_features(hits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, log cue count, multiple-cue flag and log cue density."""
    density = 1000 * hits / word_counts
    return np.column_stack(
        [np.ones(len(hits)), np.log1p(hits), hits > 1, np.log1p(density)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weight: np.ndarray
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    penalty = _RIDGE * np.eye(features.shape[1])
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weight * (probs - labels)) + penalty @ weights
        hessian = (
            features.T * sample_weight * probs * (1 - probs)
        ) @ features + penalty
        weights -= np.linalg.solve(hessian, gradient).clip(-1, 1)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    channel: NoisyChannel
    cues: Cues
    weights: np.ndarray

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hits, word_counts = self.cues.measure(self.channel.restore(texts))
        return _sigmoid(_build_features(hits, word_counts) @ self.weights), hits


def _fit_weights(examples: DataFrame, cues: Cues, prior_odds: float) -> np.ndarray:
    """Fit weights on text counts grouped by label and features. Length is ignored without cues."""
    count_udf = chunked_udf(
        lambda texts: cues.measure(texts.to_pylist()), "hits long, words long"
    )
    grouped = (
        add_fields(examples, count_udf("restored"))
        .groupBy("label", "hits", F.expr("IF(hits > 0, words, 1) AS words"))
        .count()
    )
    # Always include the empty text as a clean example so that the fit is well defined.
    toxic, hits, word_counts, text_counts = np.array(
        [(False, 0, 1, 1), *sorted(grouped.collect())]
    ).T
    toxic_weight = (
        prior_odds * (text_counts @ (1 - toxic)) / max(text_counts @ toxic, 1)
    )
    return _fit_logistic(
        _build_features(hits, word_counts),
        toxic,
        text_counts * np.where(toxic, toxic_weight, 1.0),
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    label: str = "toxic",
) -> ToxicityModel:
    """Train on the full text of all labelled documents, deduplicated within each class.

    `labels` holds an id and a 0/1 label. Rows with nulls are ignored, and an id with both labels is
    toxic. Classes are reweighted to their original proportions. With no examples, scores are low.
    """
    doc_labels = labels.select(
        quoted_col(id_column), quoted_col(label).cast("int") == 1
    ).toDF("id", "label")
    doc_labels = doc_labels.dropna().groupBy("id").agg(F.max("label").alias("label"))
    class_counts = dict(doc_labels.groupBy("label").count().collect())
    if sum(class_counts.values()) <= _MAX_BROADCAST_LABELS:
        doc_labels = F.broadcast(doc_labels)
    texts = docs.select(
        quoted_col(id_column).alias("id"), sanitize_text(text).alias("text")
    )
    texts = materialize(
        texts.join(doc_labels, "id").select("label", "text").distinct(), "toxicity"
    )
    channel = NoisyChannel(texts.select("text"))
    keyed = texts.withColumn("example", F.unhex(F.sha2("text", 256)))
    examples = materialize(normalize_texts(keyed, channel).drop("text"), "toxicity")
    stems = _select_cues(examples)
    cues = Cues(list(stems), {stem for stem, ambiguous in stems.items() if ambiguous})
    prior_odds = (class_counts.get(True, 0) + 1) / (class_counts.get(False, 0) + 1)
    return ToxicityModel(channel, cues, _fit_weights(examples, cues, prior_odds))


def normalize_texts(
    docs: DataFrame, channel: NoisyChannel, text: str = "text"
) -> DataFrame:
    """Add `restored`, the lowercased and deobfuscated text used for scoring."""
    restore_udf = chunked_udf(lambda texts: [channel.restore(texts)], "restored string")
    return add_fields(docs, restore_udf(sanitize_text(text)))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add `score`, the probability that the full restored text is toxic, and `n_cues`.

    Null and empty texts score the same as any text with no cues. Duplicate rows get equal scores,
    existing columns with the output names are overwritten, and empty input produces empty output.
    """
    return add_fields(
        docs, chunked_udf(model.judge, "score double, n_cues long")(sanitize_text(text))
    )
