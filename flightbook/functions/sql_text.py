"""Helpers for writing Spark SQL expressions."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: str | int | date) -> str:
    """Format a value as a SQL literal. Also escapes `$` to prevent `${...}` substitution."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, int):
        return str(value)
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def is_in(expression: str, values: Iterable[str | int | date]) -> str:
    """Build an IN predicate, or `false` if `values` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({expression} IN ({in_list}))" if in_list else "false"


def array_of(values: Iterable[str | int | date]) -> str:
    return f"array({', '.join(map(literal, values))})"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for DataFrame methods that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]
