import random
from itertools import combinations

import pyarrow as pa
import pytest

from flightbook.llm.simhash import (
    find_near_duplicate_edges,
    build_covering_masks,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm import plain
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text

UINT64_MASK = 2**64 - 1


def close(a, b):
    return ((a ^ b) & UINT64_MASK).bit_count() <= 3


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_masks_cover_all_combinations_of_differing_bits(distance):
    masks = build_covering_masks(distance)
    for bits in combinations([1 << bit for bit in range(64)], distance):
        assert any(not mask & sum(bits) for mask in masks)


def test_splitting_skewed_buckets_preserves_connected_components(spark):
    rng = random.Random(1)
    flip_masks = (sum(1 << bit for bit in rng.sample(range(30), 5)) for _ in range(500))
    fingerprints = sorted({-123456789 ^ mask for mask in flip_masks})
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = {
        frozenset(edge)
        for edge in find_near_duplicate_edges(
            fingerprints_df, 3, block_size=6
        ).collect()
    }
    expected = plain.groups(fingerprints, close)
    assert 1 < len(expected) < len(fingerprints)
    assert plain.groups(fingerprints, lambda a, b: {a, b} in edges) == expected


@pytest.fixture(scope="module")
def rows():
    sliding_window_rows = [
        (n, " ".join(generate_text(1, 900).split()[3 * n :][:600])) for n in range(60)
    ]
    return [
        *sliding_window_rows,
        *((100 + n, generate_text(2, 30).upper()) for n in range(40)),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    """Return (doc_id, fingerprint, minimum doc_id in the group, group) for each row."""
    fingerprinted_rows = [(doc_id, plain.fingerprint(text)) for doc_id, text in rows]
    expected_rows = []
    for group in plain.groups(
        [fingerprint for _, fingerprint in fingerprinted_rows], close
    ):
        members = [row for row in fingerprinted_rows if row[1] in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected_rows += [(*row, min_doc_id, group) for row in members]
    return expected_rows


def test_groups_match_brute_force_pairwise_comparison(spark, rows, expected):
    result_rows = group_near_duplicates(create_documents_df(spark, rows)).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint & UINT64_MASK, row.component_id)
        for row in result_rows
    ]
    assert sorted(unsigned_rows, key=repr) == sorted(
        (row[:3] for row in expected), key=repr
    )
    assert any(len(row[3]) > 2 for row in expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, rows, expected
):
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [min_doc_id for min_doc_id, _ in {row[2:] for row in expected}]
    assert sorted(
        (row.doc_id for row in deduplicated_df.collect()), key=repr
    ) == sorted(expected_ids, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).count() == 0
