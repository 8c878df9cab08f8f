"""Scalable join helpers: size-checked broadcasts and skew handling.

Adaptive query execution splits a skewed join key across tasks only if both sides of the join come
directly from a shuffle and the next step does not require partitioning by that key.
`aggregate_by_keys` and `build_key_set` are aggregations that satisfy both conditions, on either
side of a join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightbook.functions.sql_text import exprs

# Minimum row count for a hot key. The list is capped at the MAX_HOT_KEYS most frequent keys, so any
# key cut from it holds less than 1 / MAX_HOT_KEYS of all rows.
HOT_KEY_ROWS = 5_000
MAX_HOT_KEYS = 10_000
# Fraction of rows sampled to detect hot keys. A key at the threshold is sampled about 50 times.
_SAMPLE_FRACTION = 0.01


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether Spark's file-based size estimate is within the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def find_hot_keys(rows: DataFrame, key: str) -> list[str]:
    """Return the values of `key` that have too many rows for a single task.

    Exact counts could shuffle about as many rows as the table has, so they are estimated from a
    sample with a wide margin. The list only selects a key's execution path, not its results.
    """
    counts = (
        rows.select(key).dropna().sample(_SAMPLE_FRACTION, seed=1).groupBy(key).count()
    )
    hot_keys = counts.filter(F.col("count") >= HOT_KEY_ROWS * _SAMPLE_FRACTION / 2)
    return [row[key] for row in hot_keys.orderBy(F.desc("count")).take(MAX_HOT_KEYS)]


def aggregate_by_keys(
    rows: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Compute `groupBy(keys).agg(aggregates)` for use next to a join on the same keys.

    A plain aggregation would share its shuffle with the join, which prevents Spark from splitting
    skewed keys. Grouping on a struct of the keys forces separate shuffles, at the cost of shuffling
    one extra row per key.
    """
    grouped = rows.groupBy(F.expr(f"struct({', '.join(keys)}) AS group_key"))
    return grouped.agg(*exprs(*aggregates)).selectExpr(
        "group_key.*", "* EXCEPT (group_key)"
    )


def build_key_set(rows: DataFrame, *keys: str) -> DataFrame:
    """Select the keys for a semi or anti join: broadcast if small, otherwise deduplicated."""
    keys_df = rows.selectExpr(*keys)
    if fits_broadcast(keys_df):
        return F.broadcast(keys_df)
    return aggregate_by_keys(keys_df, keys, "count(*) AS uses").drop("uses")


def prefilter_by_keys(rows: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows whose keys are not in `lookup_df` at scan time, if its keys can be broadcast.

    This is only an optimization to reduce downstream shuffles. If `lookup_df` is too large, all
    rows are kept, so the caller must still join against it.
    """
    keys_df = lookup_df.selectExpr(*keys)
    if not fits_broadcast(keys_df):
        return rows
    return rows.join(F.broadcast(keys_df), list(keys), "left_semi")
