from bisect import bisect_left
from collections import Counter

from pyspark.sql import functions as F

from flightbook.llm.sharding import (
    assign_shards,
    compute_shard_capacities,
    build_hash_ring,
    write_shards,
)
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    collect_and_verify,
)

ADDED_COLUMNS = ("shard", "slot", "hops")


def test_shards_are_balanced_with_contiguous_slots_despite_key_skew(spark):
    rows = [
        *((n, "x") for n in range(200)),
        *((7, str(n % 3)) for n in range(101)),
        *make_edge_case_rows(),
    ]
    assigned_rows = collect_and_verify(
        assign_shards(create_documents_df(spark, rows), 8), rows, *ADDED_COLUMNS
    )
    expected = [
        (shard, slot)
        for shard, capacity in enumerate(compute_shard_capacities(len(rows), 8, 0))
        for slot in range(capacity)
    ]
    assert sorted((row["shard"], row["slot"]) for row in assigned_rows) == expected


def test_hash_ring_probing_skips_only_full_shards(spark):
    ring_positions, shard_ids = zip(*build_hash_ring(5, 8), strict=True)
    assigned_df = assign_shards(spark.range(1000), 5, "id", virtual_nodes=8, slack=0.05)
    rows = assigned_df.withColumn("place", F.xxhash64("id")).collect()
    shard_sizes = Counter(row.shard for row in rows)
    assert max(shard_sizes.values()) == 210 and any(row.hops for row in rows)
    for row in rows:
        start_index = bisect_left(ring_positions, row.place)
        *skipped_shards, final_shard = (
            shard_ids[(start_index + hop) % len(shard_ids)]
            for hop in range(row.hops + 1)
        )
        assert final_shard == row.shard and all(
            shard_sizes[shard] == 210 for shard in skipped_shards
        )


def test_adding_shard_reassigns_few_rows_and_repartitioning_reassigns_none(spark):
    def get_shard_assignments(num_shards, num_partitions):
        assigned_df = assign_shards(
            spark.range(0, 9000, 1, num_partitions), num_shards, "id"
        )
        return assigned_df.toArrow().sort_by("id")["shard"].to_numpy()

    baseline = get_shard_assignments(8, 2)
    assert (baseline == get_shard_assignments(8, 5)).all()
    assert 1 / 9 <= (baseline != get_shard_assignments(9, 2)).mean() < 0.18


def test_write_shards_sorts_rows_by_slot(spark, tmp_path):
    write_shards(assign_shards(spark.range(50), 2, "id"), str(tmp_path / "shards"))
    shard_df = spark.read.parquet(str(tmp_path / "shards" / "shard=1"))
    assert [row.slot for row in shard_df.collect()] == list(range(25))


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_and_verify(
            assign_shards(create_documents_df(spark, []), 8), [], *ADDED_COLUMNS
        )
        == []
    )
