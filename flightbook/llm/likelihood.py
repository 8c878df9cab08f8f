"""Document scoring with a recurrent language model trained on the corpus itself.

The most frequent words get their own symbols, and all others are hashed into buckets by prefix.
Probabilities within a bucket come from exact corpus-wide counts, so every word has a probability
and the model keeps growing with the data.

Training makes one pass over the documents, split into rounds: each task trains a model replica on
its partition of the round's documents, and Spark averages the weights. Token counts stay in a
table. A bounded set of frequent words (the head) is sent to the tasks, and the rest (the tail) are
looked up with a join.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightbook.llm.batches import (
    TokenizedTexts,
    chunked_udf,
    iter_chunks,
    flatten_bytes,
    grouped,
    sizes_to_offsets,
    split_words,
)
from flightbook.llm.columns import add_fields, quoted_col, sanitize_text
from flightbook.llm.gru import END, PADDING, GruNetwork
from flightbook.operators.joins import aggregate_by_keys
from flightbook.sources.scratch import materialize, materialize_with_metric

# Additive smoothing for every count, including that of the unknown word.
SMOOTHING = 0.1

# Words are never empty, so the empty string can be the end-of-text token in the counts.
_END_TOKEN = ""
_RARE_WORD_BUCKETS = 23
_WORD_CLASSES = 16
_MAX_HEAD_WORD_LENGTH = 64
_NUM_LANES = 512
# Score in large chunks, so that the batch stays full for the whole length of a long document.
_SCORING_CHUNK_BYTES = 24 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """The network's symbols, in order: `END`, the rare-word buckets, then the `shortlist`."""

    shortlist: pa.Array

    def symbols(self, words: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(words)
        codes = np.frombuffer(data, np.uint8)
        first = codes[offsets[:-1]]
        second = codes[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        buckets = (first.astype(np.int32) * 256 + second) % _RARE_WORD_BUCKETS
        ranks = pc.index_in(words, self.shortlist).fill_null(-1).to_numpy()
        return 1 + np.where(ranks < 0, buckets, _RARE_WORD_BUCKETS + ranks)

    def stream(self, words: TokenizedTexts) -> np.ndarray:
        """Encode all texts as one symbol sequence, with `END` after each text."""
        return np.insert(self.symbols(words.values), words.offsets[1:], END)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its vocabulary and token statistics.

    `counts` is a table of the `distinct` training tokens, whose counts sum to `tokens`.
    `masses` holds the smoothed count for each of the network's symbols.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    vocabulary: Vocabulary
    masses: np.ndarray
    network: GruNetwork
    weights: np.ndarray


def _iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        yield from iter_chunks(batch["text"])


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in _iter_text_chunks(batches):
        word_counts = split_words(texts).values.value_counts()
        yield pa.record_batch(word_counts.flatten(), ["token", "count"])
        yield pa.record_batch({"token": [_END_TOKEN], "count": [len(texts)]})


def _get_most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` short words, most frequent first. Ties are kept or dropped together."""
    eligible = counts.filter(F.octet_length("token").between(1, _MAX_HEAD_WORD_LENGTH))
    histogram = (
        eligible.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
    )
    min_count, total_words = math.inf, 0
    for count, n_words in histogram.take(limit):
        if (total_words := total_words + n_words) > limit:
            break
        min_count = count
    top_words = eligible.filter(F.col("count") >= min_count).toArrow()
    return top_words.sort_by([("count", "descending"), ("token", "ascending")])


def _compute_symbol_masses(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    def encode(tokens: pa.Array) -> list[np.ndarray]:
        is_word = pc.not_equal(tokens, _END_TOKEN).to_numpy(zero_copy_only=False)
        symbols = np.full(len(tokens), END)
        symbols[is_word] = vocabulary.symbols(tokens.filter(is_word))
        return [symbols]

    masses = np.zeros(1 + _RARE_WORD_BUCKETS + len(vocabulary.shortlist))
    by_symbol = add_fields(counts, chunked_udf(encode, "symbol int")("token")).groupBy(
        "symbol"
    )
    for symbol, count, n_distinct in by_symbol.agg(
        F.sum("count"), F.count("*")
    ).collect():
        masses[symbol] = count + SMOOTHING * n_distinct * (symbol != END)
    # Reserve probability mass for an out-of-vocabulary word in each bucket.
    masses[: 1 + _RARE_WORD_BUCKETS] += SMOOTHING
    return masses


def _compute_class_bounds(masses: np.ndarray) -> np.ndarray:
    """Give `END` and each bucket a class, then split words into equal sqrt-frequency classes."""
    sqrt_masses = np.sqrt(masses[1 + _RARE_WORD_BUCKETS :])
    bins = (
        (np.cumsum(sqrt_masses) - sqrt_masses) * _WORD_CLASSES // sqrt_masses.sum()
    ).astype(int)
    class_starts = 1 + _RARE_WORD_BUCKETS + np.flatnonzero(np.diff(bins, prepend=-1))
    return np.concatenate(
        [np.arange(1 + _RARE_WORD_BUCKETS), class_starts, [len(masses)]]
    )


def _train_round(
    texts: DataFrame,
    vocabulary: Vocabulary,
    network: GruNetwork,
    weights: np.ndarray,
    lr: float,
) -> np.ndarray:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams = (
            vocabulary.stream(split_words(chunk))
            for chunk in _iter_text_chunks(batches)
        )
        local_weights, n_symbols = network.train(weights, streams, lr, _NUM_LANES)
        if n_symbols:
            indices = np.arange(len(local_weights))
            counts = np.full(len(local_weights), n_symbols)
            yield pa.record_batch(
                {"cell": indices, "value": local_weights, "read": counts}
            )

    replicas = texts.mapInArrow(train_partition, "cell long, value float, read long")
    weighted_mean = F.expr("float(sum(double(value) * read) / sum(read)) AS value")
    averaged = replicas.groupBy("cell").agg(weighted_mean).toArrow().sort_by("cell")
    return averaged["value"].to_numpy() if len(averaged) else weights


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    shortlist: int = 512,
    width: int = 16,
    window: int = 16,
    rounds: int = 3,
    lr: float = 0.02,
) -> LanguageModel:
    """Count all tokens in the documents and train the network for one epoch.

    Texts are split on ASCII whitespace with A to Z lowercased, and each gets one end token, even if
    null. Rows are not deduplicated. `window` is the truncated backpropagation length, and the
    learning rate `lr` halves each round. Empty input gives an untrained model that can still score.
    """
    texts = docs.select(sanitize_text(text).alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token string, count long")
    counts, (n_tokens, n_distinct) = materialize_with_metric(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "token-counts",
        "array(coalesce(sum(count), 0), count(*))",
    )
    vocabulary = Vocabulary(
        _get_most_frequent_words(counts, shortlist)["token"].combine_chunks()
    )
    masses = _compute_symbol_masses(counts, vocabulary)
    network = GruNetwork(_compute_class_bounds(masses), width, window)
    weights = network.initial_weights(masses)
    for round_index in range(rounds):
        round_texts = texts.filter(F.pmod(F.xxhash64("text"), rounds) == round_index)
        weights = _train_round(
            round_texts, vocabulary, network, weights, lr / 2**round_index
        )
    return LanguageModel(
        counts, n_tokens, n_distinct, vocabulary, masses, network, weights
    )


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack whole documents into balanced batch columns; return each one's column and start step."""
    heap = [(0, col) for col in range(min(_NUM_LANES, lengths.sum() // lengths.max()))]
    cols, starts = np.zeros((2, len(lengths)), np.int64)
    for doc_index in np.argsort(-lengths, kind="stable"):
        starts[doc_index], cols[doc_index] = start, col = heap[0]
        heapq.heapreplace(heap, (start + lengths[doc_index], col))
    return cols, starts


def _compute_log_probs(
    network: GruNetwork, weights: np.ndarray, documents: list[np.ndarray]
) -> np.ndarray:
    """Return the natural log-probability of each document, scored as one contiguous sequence."""
    lengths = np.array([len(symbols) for symbols in documents])
    cols, starts = _pack_sequences(lengths)
    doc_slices = [
        np.s_[a:b, col]
        for a, b, col in zip(starts, starts + lengths, cols, strict=True)
    ]
    batch = np.full(((starts + lengths).max(), cols.max() + 1), PADDING, np.int32)
    for doc_slice, symbols in zip(doc_slices, documents, strict=True):
        batch[doc_slice] = symbols
    log_probs = np.concatenate(list(network.read(weights, batch)))
    return np.array(
        [log_probs[doc_slice].sum(dtype=np.float64) for doc_slice in doc_slices]
    )


def _score_chunk(
    vocabulary: Vocabulary,
    masses: np.ndarray,
    network: GruNetwork,
    weights: np.ndarray,
    head_counts: pa.Table,
    texts: pa.Array,
) -> tuple:
    """Return the score terms that need no join, and the tail words whose counts must be joined."""
    log_counts = np.append(np.log10(head_counts["count"].to_numpy() + SMOOTHING), 0)
    documents, head_sums, tail_words = [], [], []
    for words in map(split_words, iter_chunks(texts)):
        documents += np.split(
            vocabulary.stream(words), sizes_to_offsets(words.counts + 1)[1:-1]
        )
        ranks = pc.index_in(words.values, head_counts["token"]).fill_null(-1).to_numpy()
        head_sums.append(
            np.bincount(words.owners, log_counts[ranks], len(words.counts))
        )
        tail_words.append(
            grouped(
                words.values.filter(ranks < 0),
                sizes_to_offsets(ranks < 0)[words.offsets],
            )
        )
    log_masses = np.log10(masses)
    return (
        [len(symbols) for symbols in documents],
        _compute_log_probs(network, weights, documents) / math.log(10)
        - [log_masses[symbols].sum() for symbols in documents],
        np.concatenate(head_sums) + log_masses[END],
        pa.concat_arrays(tail_words),
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    id_column: str = "doc_id",
    head_words: int = 2**18,
) -> DataFrame:
    """Return each row's id and the log-likelihood of its full text.

    - `n_tokens`, `n_known`: the number of tokens, and how many of them were seen in training.
    - `base_score`: the log10 probability from the smoothed unigram counts alone.
    - `score`: the log10 probability under the model.

    `head_words` limits the counts sent to the tasks and does not affect results. A null or empty
    text is scored as just the end token. Ids may be null or duplicated; each row is scored
    independently. Other columns are dropped, and empty input returns an empty DataFrame.
    """
    model_args = (model.vocabulary, model.masses, model.network, model.weights)
    score_udf = chunked_udf(
        partial(
            _score_chunk,
            *model_args,
            _get_most_frequent_words(model.counts, head_words),
        ),
        "n_tokens long, per_count double, head_sum double, tail array<string>",
        _SCORING_CHUNK_BYTES,
    )
    texts = docs.select(
        quoted_col(id_column).alias("id"), sanitize_text(text).alias("text")
    )
    scored = add_fields(texts, score_udf("text")).withColumn(
        "row", F.monotonically_increasing_id()
    )
    partial_scores = materialize(scored.drop("text"), "scores")
    tail_stats = aggregate_by_keys(
        partial_scores.select("row", F.explode("tail").alias("token")).join(
            model.counts, "token"
        ),
        ["row"],
        "count(*) AS found",
        f"sum(log10(count + {SMOOTHING}D)) AS tail_sum",
    )
    joined = partial_scores.withColumn("tail", F.size("tail")).join(
        tail_stats, "row", "left"
    )

    n_unknown = F.col("tail") - F.coalesce("found", F.lit(0))
    log_counts = F.expr("head_sum + coalesce(tail_sum, 0)") + n_unknown * math.log10(
        SMOOTHING
    )
    log_total = math.log10(model.tokens + SMOOTHING * (model.distinct + 1))
    return joined.select(
        F.col("id").alias(id_column),
        "n_tokens",
        (F.col("n_tokens") - n_unknown - int(model.tokens == 0)).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("per_count")).alias("score"),
    )
