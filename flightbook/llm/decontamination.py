"""Detect and remove benchmark contamination in training text.

Each task splits its documents into shards of a few megabytes and builds a word-level FM-index per
shard. Benchmark n-grams are located by backward search, and overlapping or adjacent matches are
merged into spans to remove. If the benchmark fits in one block, no documents are shuffled. For
additional blocks, only the hits are materialized, then attached to the documents in a single join.
"""

import math
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightbook.llm.batches import (
    TokenizedTexts,
    chunked_udf,
    grouped,
    sizes_to_offsets,
    split_words,
)
from flightbook.llm.columns import (
    add_fields,
    let,
    quoted_col,
    make_struct,
    prefix_scan,
    unique_column_name,
    sanitize_text,
)
from flightbook.llm.fm_index import FmIndex
from flightbook.llm.spans import sort_by_start, mask_spans
from flightbook.operators.joins import aggregate_by_keys
from flightbook.operators.stacking import union_by_name
from flightbook.sources.scratch import materialize

# A document is contaminated if at least 1 / WORDS_PER_HIT of its words are inside a match.
WORDS_PER_HIT = 20

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_END_OF_TEXT, _FIRST_WORD = 1, 2
_RESULT_SCHEMA = (
    "n_words long, item_ids array<string>, "
    "spans array<struct<start: int, end: int, first_word: int, end_word: int>>"
)


def _expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, returning the flattened values and each value's range index."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        np.arange(len(range_ids)) + (starts - sizes_to_offsets(sizes)[:-1])[range_ids],
        range_ids,
    )


def _build_merged_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent word ranges into a list of spans for each text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    text_ids = np.searchsorted(words.offsets, starts, "right") - 1
    is_span_start = (starts > np.roll(max_ends, 1)) | (
        np.diff(text_ids, prepend=-1) != 0
    )
    starts = starts[is_span_start]
    ends = max_ends[np.roll(is_span_start, -1)]
    text_ids = text_ids[is_span_start]

    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
    )
    byte_offsets = np.stack(
        [words.text_starts[text_ids], words.starts[starts], words.ends[ends - 1]]
    )
    char_base, char_starts, char_ends = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    word_base = words.offsets[text_ids]
    spans = pa.StructArray.from_arrays(
        [
            char_starts - char_base,
            char_ends - char_base,
            starts - word_base,
            ends - word_base,
        ],
        ["start", "end", "first_word", "end_word"],
    )
    return grouped(spans, np.searchsorted(text_ids, np.arange(len(words.offsets))))


class _BenchmarkBlock:
    """A subset of benchmark items to match against each document shard."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), _SEPARATORS)
        self._ids = items["id"].combine_chunks()
        self._words = words.values.dictionary_encode()
        self._offsets = words.offsets
        self._window = window

    @cached_property
    def _windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The end word offset, length and item index of each n-gram."""
        counts = np.diff(self._offsets)
        lengths = np.minimum(counts, self._window)
        ends, item_indices = _expand_ranges(
            self._offsets[:-1] + lengths, (counts - lengths + 1) * (counts > 0)
        )
        return ends, lengths[item_indices], item_indices

    def _search(self, index: FmIndex, vocabulary: pa.Array) -> np.ndarray:
        """Return one column per distinct match: (first index row, row count, length, item index)."""
        vocab_ids = (
            pc.index_in(self._words.dictionary, vocabulary).fill_null(-1).to_numpy()
        )
        symbols = vocab_ids[self._words.indices.to_numpy()]
        ends, lengths, item_indices = self._windows
        oov_cumsum = sizes_to_offsets(symbols < 0)
        in_vocab = oov_cumsum[ends] == oov_cumsum[ends - lengths]
        rows, row_counts = index.search(
            symbols + _FIRST_WORD, ends[in_vocab], lengths[in_vocab]
        )
        matches = np.stack(
            [rows, row_counts, lengths[in_vocab], item_indices[in_vocab]]
        )[:, row_counts > 0]
        return np.unique(matches, axis=1)

    def find_in(self, shard: pa.Array) -> tuple:
        words = split_words(shard, _SEPARATORS)
        encoded = words.values.dictionary_encode()
        symbols = encoded.indices.to_numpy() + _FIRST_WORD
        index = FmIndex(np.insert(symbols, words.offsets[1:], _END_OF_TEXT))
        matches = self._search(index, encoded.dictionary)

        # Deduplicate n-grams shared by multiple items so that each is located only once.
        (rows, row_counts, lengths), match_starts, item_counts = np.unique(
            matches[:3], axis=1, return_index=True, return_counts=True
        )
        rows, ngram_ids = _expand_ranges(rows, row_counts)
        positions = index.locate(rows)
        text_ids = (
            np.searchsorted(
                words.offsets + np.arange(len(shard) + 1), positions, "right"
            )
            - 1
        )
        spans = _build_merged_spans(
            words, positions - text_ids, positions - text_ids + lengths[ngram_ids]
        )

        text_ids, ngram_ids = np.unique(np.stack([text_ids, ngram_ids]), axis=1)
        match_indices, pair_indices = _expand_ranges(
            match_starts[ngram_ids], item_counts[ngram_ids]
        )
        text_ids, item_indices = np.unique(
            np.stack([text_ids[pair_indices], matches[3, match_indices]]), axis=1
        )
        item_ids = grouped(
            self._ids.take(item_indices),
            np.searchsorted(text_ids, np.arange(len(shard) + 1)),
        )
        return words.counts, item_ids, spans


def _merge_block_spans(spans: Column) -> Column:
    """Merge sorted spans from different benchmark blocks whose word ranges overlap or touch."""

    def merge_spans(max_ends: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            has_gap = F.get(spans, i).first_word > F.get(max_ends, i - 1).end_word
            return F.coalesce(has_gap, F.lit(True))

        return F.zip_with(
            F.filter(spans, lambda _, i: has_gap_before(i)),
            F.filter(max_ends, lambda _, i: has_gap_before(i + 1)),
            lambda first, last: first.withField("end", last.end).withField(
                "end_word", last.end_word
            ),
        )

    ends = F.transform(spans, lambda s: make_struct(end_word=s.end_word, end=s.end))
    return let(prefix_scan(ends, F.greatest), merge_spans)


def _hash_text(text: str) -> Column:
    return F.unhex(F.sha2(sanitize_text(text), 256))


def _materialize_hits(
    df: DataFrame, text: str, search_udf: Callable[[Column], Column]
) -> DataFrame:
    """Materialize one block's hits: a row per distinct matching text, identified only by its hash."""
    results_df = add_fields(
        df.select(sanitize_text(text).alias("text")), search_udf(F.col("text"))
    )
    hits_df = results_df.filter(F.size("spans") > 0).withColumn(
        "key", _hash_text("text")
    )
    return materialize(
        hits_df.select("key", "item_ids", "spans").distinct(), "benchmark-hits"
    )


def _merge_hits(results_df: DataFrame, text: str, hits_df: DataFrame) -> DataFrame:
    """Merge the materialized hits of additional blocks into the first block's results.

    `hits_df` has at most one row per text and block.
    """
    key_column = unique_column_name(results_df, "key")
    hits_column = unique_column_name(results_df, "more")
    agg_exprs = (
        f"flatten(collect_list({name})) AS {name}" for name in ("item_ids", "spans")
    )
    hits_by_text_df = aggregate_by_keys(
        hits_df, ["key"], f"struct({', '.join(agg_exprs)}) AS more"
    ).toDF(key_column, hits_column)
    joined_df = results_df.withColumn(key_column, _hash_text(text)).join(
        hits_by_text_df, key_column, "left"
    )

    def concat_hits(name: str) -> Column:
        return F.concat(name, F.coalesce(F.col(hits_column)[name], F.array()))

    merged = make_struct(
        item_ids=concat_hits("item_ids"),
        spans=let(sort_by_start(concat_hits("spans")), _merge_block_spans),
    )
    return add_fields(joined_df, merged).drop(key_column, hits_column)


def find_contamination(
    df: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    shard_bytes: int = 2 * 2**20,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add columns describing each document's n-gram overlap with a benchmark.

    Text is split into words on ASCII punctuation, whitespace and control characters, and ASCII
    letters are lowercased. An n-gram is `window` consecutive words of a benchmark item, or the
    whole item if it is shorter.

    - `n_words`, `n_hit`: the total word count, and the number of words inside a matching n-gram.
    - `item_ids`: the distinct IDs of the matching items, sorted as strings.
    - `spans`: the matched spans, with fields `start`, `end`, `first_word` and `end_word`.
    - `contaminated`: true if there are matches and they cover at least 5% of the words.

    The benchmark's size is computed up front, and it is sent to the tasks in blocks of about
    `block_bytes`. Each block requires one scan of the documents. Null or empty texts and items have
    no words. A long text gets its own shard, and matches never cross document boundaries. Items
    with a null ID still match but are omitted from `item_ids`. Duplicate rows get identical
    results, and result columns replace input columns of the same name. Empty input returns no rows,
    and an empty benchmark matches nothing.
    """
    items_df = benchmark.select(
        quoted_col(item_id).cast("string"), sanitize_text(item_text)
    )
    items_df = items_df.toDF("id", "text").distinct()
    total_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "id", "text")))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def build_search_udf(block_id: int) -> Callable[[Column], Column]:
        block_items = items_df.filter(
            F.pmod(F.xxhash64("id", "text"), num_blocks) == block_id
        ).toArrow()
        return chunked_udf(
            _BenchmarkBlock(block_items, window).find_in, _RESULT_SCHEMA, shard_bytes
        )

    results_df = add_fields(df, build_search_udf(0)(sanitize_text(text)))
    if num_blocks > 1:
        hits_df = union_by_name(
            _materialize_hits(df, text, build_search_udf(i))
            for i in range(1, num_blocks)
        )
        results_df = _merge_hits(results_df, text, hits_df)

    num_hit_words = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, s: acc + s.end_word - s.first_word
    )
    summary = make_struct(
        n_hit=num_hit_words,
        item_ids=F.array_sort(F.array_distinct(F.array_compact("item_ids"))),
        contaminated=(num_hit_words > 0)
        & (WORDS_PER_HIT * num_hit_words >= F.col("n_words")),
    )
    return add_fields(results_df, summary)


def remove_overlap(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace each span found by `find_contamination` with a newline."""
    return df.withColumn(
        text, mask_spans(quoted_col(text), F.col("spans"), lambda _: F.lit("\n"))
    )
