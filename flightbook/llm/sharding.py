"""Shard assignment using consistent hashing with bounded loads.

Each shard owns many virtual nodes on a hash ring. A row is assigned to the next node clockwise from
its hash; if that shard is full, it overflows to the next one with capacity (Mirrokni, Thorup and
Zadimoghaddam, 2018). This guarantees balance, and adding shards or rows reassigns few existing rows.

All rows in an arc share a probe sequence, so routing is planned from per-arc row counts alone. Each
row's shard is then determined by its rank within the arc.
"""

import json
import math
from collections.abc import Mapping, Sequence
from hashlib import blake2b

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightbook.llm.columns import quoted_col
from flightbook.operators.ranking import with_rank_and_total

_ROUTES_SCHEMA = "array<struct<arc: int, first: long, last: long, shard: int, shift: long, hops: int>>"
_OUTPUT_COLUMNS = ("shard", "slot", "hops")


def build_hash_ring(num_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return virtual nodes as sorted (position, shard) pairs, each independent of other shards."""

    def hash_node(name: str) -> int:
        return int.from_bytes(
            blake2b(name.encode(), digest_size=8).digest(), signed=True
        )

    return sorted(
        (hash_node(f"{s}:{v}"), s)
        for s in range(num_shards)
        for v in range(virtual_nodes)
    )


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return the maximum row count of each shard: an even split plus the `slack` fraction."""
    base_sizes = (
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    )
    return [size + math.ceil(size * slack) for size in base_sizes]


def _find_arc_index(position: Column, node_positions: Sequence[int]) -> Column:
    """Binary search for the index of the first node at or after `position`, wrapping around."""
    ring = F.from_json(F.lit(json.dumps(node_positions)), "array<long>")
    strides = F.lit(
        [2**power for power in reversed(range(len(node_positions).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return index + F.when(
            F.get(ring, index + stride - 1) < position, stride
        ).otherwise(0)

    return F.aggregate(strides, F.lit(0), advance) % len(node_positions)


def _plan_routes(
    node_shards: Sequence[int], arc_counts: Mapping[int, int], capacities: Sequence[int]
) -> list[dict]:
    """Map each arc's rank ranges to shards, with the offset that converts a rank to a slot.

    All arcs advance one hop per round, so a shard takes its own rows before any overflow.
    Each route exhausts an arc or fills a shard, which bounds the number of routes.
    """
    routes, loads, hops = [], [0] * len(capacities), 0
    unassigned = dict(sorted(arc_counts.items()))
    while unassigned:
        for arc, num_rows in unassigned.items():
            shard = node_shards[(arc + hops) % len(node_shards)]
            if num_assigned := min(num_rows, capacities[shard] - loads[shard]):
                first_rank = arc_counts[arc] - num_rows + 1
                ranks = {
                    "first": first_rank,
                    "last": first_rank + num_assigned - 1,
                    "shift": loads[shard] - first_rank,
                }
                routes.append({"arc": arc, "shard": shard, "hops": hops, **ranks})
                loads[shard] += num_assigned
                unassigned[arc] -= num_assigned
        unassigned = {arc: num_rows for arc, num_rows in unassigned.items() if num_rows}
        hops += 1
    return routes


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key_col: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add `shard`, `slot` (contiguous from 0 within each shard) and `hops` (full nodes skipped).

    Without slack, shard sizes differ by at most one row. A slack of 0.1 lets a shard exceed an even
    split by 10%, so fewer rows overflow. Null and duplicate keys share a ring position and overflow
    normally, ordered by content hash; exact duplicate rows each get their own slot. Existing columns
    with the output names are overwritten. Empty input returns an empty DataFrame. All columns go
    through one distributed sort, so pass only those that are needed.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual nodes must be positive, and the slack not negative"
        )
    node_positions, node_shards = zip(
        *build_hash_ring(num_shards, virtual_nodes), strict=True
    )
    hashed_df = df.select(
        F.struct("*").alias("row"), F.xxhash64(quoted_col(key_col)).alias("place")
    )
    hashed_df = hashed_df.select(
        "*",
        _find_arc_index(F.col("place"), node_positions).alias("arc"),
        F.xxhash64(F.col("row").cast("string")).alias("contents"),
        F.spark_partition_id().alias("origin"),
    )
    ranked_df = with_rank_and_total(hashed_df, ["arc"], ["place", "contents", "origin"])
    arc_counts = dict(ranked_df.groupBy("arc").count().collect())
    routes = _plan_routes(
        node_shards,
        arc_counts,
        compute_shard_capacities(sum(arc_counts.values()), num_shards, slack),
    )
    exploded_routes = F.inline(F.from_json(F.lit(json.dumps(routes)), _ROUTES_SCHEMA))
    routes_df = F.broadcast(df.sparkSession.range(1).select(exploded_routes))
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in _OUTPUT_COLUMNS
    )
    return (
        ranked_df.join(routes_df, "arc")
        .filter("rank BETWEEN first AND last")
        .select(*passthrough_cols, "shard", F.expr("rank + shift AS slot"), "hops")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table, partitioned by shard and sorted by slot.

    Large shards are written by multiple tasks and span multiple files.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
