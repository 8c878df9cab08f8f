"""Column helpers for text operators implemented as a single Spark expression."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(quoted_col(name)), F.lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key by hashing the document's ID and text."""
    composite_key = F.concat_ws(
        ":", F.md5(sanitize_text(text_column)), quoted_col(id_column).cast("string")
    )
    return F.unhex(F.md5(composite_key))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def make_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than at each use inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    Uses the Hillis-Steele algorithm, which doubles the stride on each pass. Appending to an
    accumulator instead would copy it for every element, which takes quadratic time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda v, i: F.when(i < stride, v).otherwise(combine(acc[i - stride], v)),
        )

    def scan(items: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))
        return F.aggregate(exponents, items, scan_step)

    return let(values, scan)


def add_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    Expanding with a generator stops downstream filters and projections from recomputing the struct.
    """
    expanded = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(expanded).columns}
    return df.select(
        *(quoted_col(c) for c in df.columns if c.lower() not in field_names), expanded
    )
