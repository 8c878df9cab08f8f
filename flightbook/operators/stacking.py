"""Union many DataFrames and filter on columns that are expensive to compute."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A balanced tree keeps planning fast: sequential unions re-analyse all earlier inputs each time.
    """
    dfs = list(frames)
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter rows like `where`, but prevent predicate pushdown.

    Spark pushes a filter down by inlining column expressions once per reference, so a condition on
    parsed text would parse each line many times. Generators are not pushed down.
    """
    return df.selectExpr(
        "*", f"explode(IF({condition}, array(true), NULL)) AS kept"
    ).drop("kept")
