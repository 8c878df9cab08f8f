"""Rollups with labelled subtotals and a grand total."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from flightbook.functions.sql_text import exprs, literal


def with_subtotals(
    df: DataFrame, labels: Mapping[str, str], *aggregates: str
) -> DataFrame:
    """Roll up by the columns in `labels`, producing detail rows, subtotals and a grand total.

    Rolled-up columns are set to their label, and `total_level` counts them. Use the level to
    identify totals, since a detail value may equal a label. Unlike plain `rollup`, this returns a
    grand total even for empty input. The aggregates must ignore nulls.
    """
    keys = list(labels)
    placeholder = df.sparkSession.sql("SELECT false AS has_rows")
    rollup_df = (
        df.selectExpr("*", "true AS has_rows")
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup(*keys)
        .agg(
            *exprs(
                "bit_count(grouping_id()) AS total_level",
                *aggregates,
                "any(has_rows) AS occurs",
            )
        )
        .filter(f"occurs OR total_level = {len(keys)}")
    )
    label_exprs = [
        f"IF(total_level >= {len(keys) - i}, {literal(labels[key])}, {key}) AS {key}"
        for i, key in enumerate(keys)
    ]
    return rollup_df.selectExpr(*label_exprs, f"* EXCEPT (occurs, {', '.join(keys)})")
