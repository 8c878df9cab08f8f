"""Distributed sorting and ranking for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from flightbook.functions.sql_text import exprs
from flightbook.sources.scratch import materialize

# Spark's built-in top-k allocates a k-row buffer per task and merges them all in a single task.
MAX_TOP_K = 10_000


def sort_result(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Apply `orderBy` without recomputing an expensive input.

    A sort runs its upstream stage twice, first to sample the range bounds. Inserting a shuffle
    before the sort means the second run only reads the shuffle output.
    """
    return df.hint("rebalance").orderBy(*order_by)


def with_rank_and_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amount: str = "1",
) -> DataFrame:
    """Add `rank`, the 1-based row number in the group, and `total`, the group's sum of `amount`.

    A window would sort each group in a single task. Instead, rows are range-partitioned and sorted,
    so a large group spans many partitions and only one summary row per group and partition goes
    through a window. The sorted rows are materialized first because range bounds are sampled and
    would change on recomputation. `order_by` should not produce ties.
    """
    sorted_df = materialize(
        sort_result(df, *group_by, *order_by).selectExpr(
            "*",
            "spark_partition_id() AS slice",
            "monotonically_increasing_id() AS position",
        ),
        "ranking",
    ).selectExpr("*", f"struct({', '.join(group_by)}) AS group_key")
    partition_offsets = (
        sorted_df.groupBy("group_key", "slice")
        .agg(
            *exprs(
                "min(position) AS first",
                "count(*) AS size",
                f"sum({amount}) AS subtotal",
            )
        )
        .selectExpr(
            "group_key",
            "slice",
            "sum(size) OVER (PARTITION BY group_key ORDER BY slice) - size - first + 1 AS shift",
            "sum(subtotal) OVER (PARTITION BY group_key) AS total",
        )
    )
    return sorted_df.join(partition_offsets, ["group_key", "slice"]).selectExpr(
        *df.columns, "position + shift AS rank", "total"
    )


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows in sort order, using distributed ranking for large limits."""
    if limit <= MAX_TOP_K:
        return df.orderBy(*order_by).limit(limit)
    ranked = with_rank_and_total(df.selectExpr("*", "0 AS whole"), ["whole"], order_by)
    return ranked.filter(f"rank <= {limit}").select(*df.columns).orderBy(*order_by)


def with_offset_value(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    offset: int,
    expr: str,
) -> DataFrame:
    """Add `rank` and the value of `expr` from the row `offset` positions later in the same group.

    Equivalent to `lead` (or `lag` for a negative offset), but uses a self-join on rank to support
    groups of any size. The grouping columns must not be null.
    """
    ranked = with_rank_and_total(df, group_by, order_by).drop("total")
    shifted = ranked.selectExpr(*group_by, f"rank - ({offset}) AS rank", expr)
    return ranked.join(shifted, [*group_by, "rank"], "left")
