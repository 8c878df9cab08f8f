import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightbook.llm.decontamination import find_contamination, remove_overlap
from flightbook.llm.fm_index import FmIndex, build_suffix_array
from tests.llm import plain
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_and_verify,
)

ADDED_COLUMNS = ("n_words", "n_hit", "item_ids", "spans", "contaminated")
LONG_ITEM_WORDS = generate_text("item", 40, "south").split()
BENCHMARK_ITEMS = [
    (10, " ".join(LONG_ITEM_WORDS)),
    (10, " ".join(LONG_ITEM_WORDS)),
    (9, " ".join(LONG_ITEM_WORDS[20:] + ["more", "words"])),
    (2, "Qué pasa?"),
    (3, "qué, pasa"),
    (7, "solo"),
    (None, "ha ha ha"),
    (4, None),
    (5, "?!"),
]


def create_benchmark_df(spark, items):
    schema = pa.schema([("item_id", pa.int64()), ("text", pa.string())])
    records = [dict(zip(schema.names, item, strict=True)) for item in items]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


@given(
    st.lists(st.sampled_from([1, 2, 2, 2, 70_000]), min_size=1, max_size=150),
    st.integers(1, 5),
)
@settings(deadline=None, max_examples=60)
def test_fm_index_locates_all_ngram_occurrences(sequence, length):
    symbols = np.array(sequence)
    terminated = [*sequence, 0]
    expected_suffix_array = sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    assert list(build_suffix_array(np.array(terminated))) == expected_suffix_array
    index = FmIndex(symbols)
    ends = np.arange(length, len(symbols) + 1)
    positions = index.locate(np.arange(len(terminated)))
    for end, row, size in zip(
        ends, *index.search(symbols, ends, ends * 0 + length), strict=True
    ):
        ngram = sequence[end - length : end]
        expected = [
            i for i in range(len(sequence)) if sequence[i : i + length] == ngram
        ]
        assert sorted(positions[row : row + size]) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 150}])
def test_contamination_matches_reference_across_shard_and_block_sizes(spark, sizes):
    texts = [
        " ".join(LONG_ITEM_WORDS[:12]),
        " ".join(LONG_ITEM_WORDS[12:24]),
        "😀 " + "_".join(LONG_ITEM_WORDS[5:18]) + ". É",
        f"{generate_text(1, 900)} {' '.join(LONG_ITEM_WORDS[15:])} more words QUé PASA solo x ha ha ha ha",
        generate_text(2, 19) + " solo",
        "solo " + generate_text(2, 20),
        "solo",
        "solo",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, BENCHMARK_ITEMS),
        **sizes,
    )
    for row in collect_and_verify(result_df, rows, *ADDED_COLUMNS):
        words, hits, item_ids = plain.find_overlap(row["text"], BENCHMARK_ITEMS)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            len(hits),
            item_ids,
        )
        assert row["contaminated"] == (bool(hits) and 20 * len(hits) >= len(words))
        starts = [words[i].start() for i in sorted(hits) if i - 1 not in hits]
        ends = [words[i].end() for i in sorted(hits) if i + 1 not in hits]
        assert [[s[field] for s in row["spans"]] for field in ("start", "end")] == [
            starts,
            ends,
        ]


def test_multi_block_search_persists_deduplicated_matches_without_text(spark):
    items = [(n, generate_text(n, 20, "south")) for n in range(8)]
    leaked_text = " ".join(text for _, text in items)
    rows = [
        *((n, leaked_text) for n in range(30)),
        *((n, generate_text(n, 50)) for n in range(30, 60)),
    ]
    two_block_options = {"block_bytes": len(leaked_text) * 3 // 4}
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        **two_block_options,
    )
    persisted_df = spark.read.parquet(*result_df.inputFiles())
    assert (persisted_df.columns, persisted_df.count()) == (
        ["key", "item_ids", "spans"],
        1,
    )
    for row in collect_and_verify(result_df, rows, *ADDED_COLUMNS):
        expected = (160, 8, 1) if row["text"] == leaked_text else (0, 0, 0)
        assert (row["n_hit"], len(row["item_ids"]), len(row["spans"])) == expected


def test_remove_overlap_removes_only_matched_spans(spark):
    docs_df = create_documents_df(
        spark, [(1, "Él dijo: ¡hola! Qué pasa, solo... fin"), (2, None)]
    )
    cleaned_df = remove_overlap(
        find_contamination(docs_df, create_benchmark_df(spark, BENCHMARK_ITEMS))
    )
    assert [row.text for row in cleaned_df.collect()] == [
        "Él dijo: ¡hola! \n... fin",
        None,
    ]


def test_empty_documents_or_benchmark_produce_no_matches(spark):
    result_df = find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert collect_and_verify(result_df, [], *ADDED_COLUMNS) == []
    row = find_contamination(
        create_documents_df(spark, [(1, "solo")]), create_benchmark_df(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (1, 0, False)
