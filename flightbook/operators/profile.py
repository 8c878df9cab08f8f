"""Summary statistics for every column of a table, in one pass and constant memory."""

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructField

from flightbook.functions.sketches import distinct_sketch, quantiles
from flightbook.functions.sql_text import literal


def _column_stats_sql(name: str, field: StructField) -> str:
    """Build a SQL struct of aggregates over `name` and, if numeric, its double `<name>_number`."""
    text_stats = numeric_stats = quartiles = "NULL"
    if isinstance(field.dataType, NumericType):
        value = f"{name}_number"
        numeric_stats = (
            f"array(min({value}), max({value}), avg({value}), stddev_samp({value}))"
        )
        quartiles = quantiles(value, 0.25, 0.5, 0.75)
    else:
        text_stats = f"array(min({name}), max({name}))"
    return f"""named_struct(
        'column_name', {literal(field.name)},
        'value_count', count({name}),
        'approx_distinct', hll_sketch_estimate({distinct_sketch(name)}),
        'texts', CAST({text_stats} AS ARRAY<STRING>),
        'numbers', CAST({numeric_stats} AS ARRAY<DOUBLE>),
        'quartiles', CAST({quartiles} AS ARRAY<DOUBLE>))"""


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column. Only distinct counts and quartiles are approximate.

    Numeric columns report min, max, mean, sample standard deviation and quartiles. Other types
    report min and max as strings.
    """
    # Use positional aliases, since a user query may return arbitrary or duplicate column names.
    fields = {f"column_{i}": field for i, field in enumerate(df.schema)}
    numeric_casts = [
        f"double({name}) AS {name}_number"
        for name, field in fields.items()
        if isinstance(field.dataType, NumericType)
    ]
    statistics = ", ".join(
        _column_stats_sql(name, field) for name, field in fields.items()
    )
    return (
        df.toDF(*fields)
        .selectExpr("*", *numeric_casts)
        .selectExpr("count(*) AS row_count", f"array({statistics}) AS statistics")
        .selectExpr("row_count", "inline(statistics)")
        .selectExpr(
            "column_name",
            "row_count",
            "row_count - value_count AS null_count",
            "approx_distinct",
            "texts[0] AS min_text",
            "texts[1] AS max_text",
            "numbers[0] AS min_value",
            "numbers[1] AS max_value",
            "numbers[2] AS mean",
            "numbers[3] AS stddev",
            "quartiles[0] AS q25",
            "quartiles[1] AS q50",
            "quartiles[2] AS q75",
        )
    )
