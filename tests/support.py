"""Test helpers for comparing Spark results with DuckDB."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from flightbook.crosscheck import build_crosscheck_sql
from flightbook.functions.periods import DEFAULT_AS_OF
from flightbook.sources.schemas import SCHEMAS
from flightbook.warehouse.book import Book
from tests import books

# Each job's output schema (column names and types), which downstream consumers depend on.
_RESULT_COLUMN_LINES = (
    Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)
RESULT_COLUMNS = dict(line.split(": ") for line in _RESULT_COLUMN_LINES)


def create_book(spark, as_of=DEFAULT_AS_OF, **tables):
    """Create a Book from in-memory rows. Omitted tables are empty."""
    dataframes = {
        name: spark.createDataFrame(books.table(name, tables.get(name, [])))
        for name in SCHEMAS
    }
    return Book(spark, dataframes, as_of)


def connect_duckdb(input_dir, **result_dfs):
    """Return a DuckDB connection with the input tables and given DataFrames registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
    for name, df in result_dfs.items():
        connection.register(name, df.toArrow())
    return connection


def _sorted_rows(table):
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_matches_sql(result, job_name, input_dir):
    """Assert that an Arrow table matches the job's declared schema and cross-check SQL result."""
    column_defs = (
        f"{c.name} {c.dataType.simpleString()}"
        for c in from_arrow_schema(result.schema)
    )
    assert ", ".join(column_defs) == RESULT_COLUMNS[job_name]
    expected = (
        connect_duckdb(input_dir).sql(build_crosscheck_sql(job_name)).to_arrow_table()
    )
    assert result.column_names == expected.column_names
    assert _sorted_rows(result) == [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-6) if isinstance(v, float) else v
            for v in row
        )
        for row in _sorted_rows(expected)
    ]


def collect_sorted_rows(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return _sorted_rows(df.toArrow())


def get_final_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
