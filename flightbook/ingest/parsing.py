"""Strict parsing and type casting of CSV lines.

Invalid values are never repaired or silently nulled: a line that does not match the schema is kept
with an error code in `fault`. The codes are `bad_form` (broken quoting or a line break),
`field_count`, and `bad_number` or `bad_date` with the offending field in `fault_column`.
"""

from pyspark.sql import DataFrame

from flightbook.functions.sql_text import is_in, literal
from flightbook.operators.stacking import filter_without_pushdown
from flightbook.sources.schemas import ENTITIES, SCHEMAS

SOURCE_LINE_COLUMNS = ("file_name", "line_no", "line_text")
IS_SKIPPED = "(line_no = 1 OR coalesce(line_text, '') = '')"
IS_KNOWN_ENTITY = is_in("entity", ENTITIES)

# A field is either fully quoted, with inner quotes doubled, or has no quotes. The quantifiers are
# possessive to avoid backtracking and stack overflows on long fields.
_FIELD = r'"[^"\r\n]*+(?:""[^"\r\n]*+)*+"|[^",\r\n]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
# Matches a field and its trailing comma, capturing the text without its enclosing quotes. Assumes
# a well-formed record.
_FIELD_CONTENT = r'"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^,]*+)"?+,'
_NUMBER = r"\A *-?[0-9]+(?:\.[0-9]+)? *\z"
_DATE = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
# Fast-path patterns for fields that are always valid: no quotes or padding, too few digits to
# overflow any declared type, and only dates that exist in every year.
_PLAIN_TEXT = r'[^",\r\n]*+'
_PLAIN_NUMBER = r"(?:-?[0-9]{1,12}+(?:\.[0-9]{1,12}+)?+)?+"
_PLAIN_DATE = r"(?:[1-9][0-9]{3}-(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01]))?"

_SPLIT_FIELDS_EXPR = rf"""CASE
    WHEN NOT (contains(line_text, '"') OR contains(line_text, '\r') OR contains(line_text, '\n'))
    THEN split(line_text, ',')
    WHEN line_text RLIKE {literal(_RECORD)}
    THEN regexp_extract_all(line_text || ',', {literal(_FIELD_CONTENT)}, 1)
END AS fields"""


def _format_error_expr(field_count: int | str) -> str:
    return f"""CASE
        WHEN fields IS NULL THEN 'bad_form'
        WHEN size(fields) <> {field_count} THEN 'field_count'
    END"""


def _field_text_expr(index: int) -> str:
    return f"""replace(nullif(get(fields, {index}), ''), '""', '"')"""


def _try_cast_expr(column: str, dtype: str) -> str:
    """Build a date or numeric cast, rounded to the type's scale; null on bad input or overflow."""
    if dtype == "date":
        return f"IF({column} RLIKE {literal(_DATE)}, try_cast({column} AS DATE), NULL)"
    number_expr = (
        f"try_cast({column} AS DECIMAL(19,0))" if dtype == "bigint" else column
    )
    return f"IF({column} RLIKE {literal(_NUMBER)}, try_cast({number_expr} AS {dtype}), NULL)"


def _cast_error_expr(entities: tuple[str, ...]) -> str:
    date_columns = [
        name for e in entities for name, dtype in SCHEMAS[e].items() if dtype == "date"
    ]
    return f"""CASE
        WHEN {is_in("fault_column", date_columns)} THEN 'bad_date'
        WHEN fault_column IS NOT NULL THEN 'bad_number'
    END"""


def _passes_fast_validation(entity: str) -> str:
    """Build a cheap predicate that matches most of an entity's valid lines and no invalid ones."""
    type_patterns = {"string": _PLAIN_TEXT, "date": _PLAIN_DATE}
    record_pattern = ",".join(
        type_patterns.get(dtype, _PLAIN_NUMBER) for dtype in SCHEMAS[entity].values()
    )
    return f"entity = '{entity}' AND line_text RLIKE " + literal(
        rf"\A{record_pattern}\z"
    )


def split_records(lines: DataFrame, entity: str) -> DataFrame:
    """Parse each line into the entity's columns as strings, with its source location and `fault`.

    Headers and empty lines are flagged as `skipped`. Empty fields, quoted or not, become null.
    """
    columns = list(SCHEMAS[entity])
    return lines.selectExpr(*SOURCE_LINE_COLUMNS, _SPLIT_FIELDS_EXPR).selectExpr(
        *SOURCE_LINE_COLUMNS,
        f"IF({IS_SKIPPED}, 'skipped', {_format_error_expr(len(columns))}) AS fault",
        "CAST(NULL AS STRING) AS fault_column",
        *(f"{_field_text_expr(index)} AS {name}" for index, name in enumerate(columns)),
    )


def cast_records(records: DataFrame, entity: str) -> DataFrame:
    """Cast the output of `split_records` to the schema types, flagging failures in `fault`."""
    schema = SCHEMAS[entity]
    cast_columns = [name for name, dtype in schema.items() if dtype != "string"]
    if not cast_columns:
        return records
    failure_cases = " ".join(
        f"WHEN {n} IS NOT NULL AND typed_{n} IS NULL THEN '{n}'" for n in cast_columns
    )
    return (
        records.selectExpr(
            "* EXCEPT (fault_column)",
            *(f"{_try_cast_expr(n, schema[n])} AS typed_{n}" for n in cast_columns),
        )
        .selectExpr(
            "*",
            f"CASE WHEN fault IS NOT NULL THEN NULL {failure_cases} END AS fault_column",
        )
        .selectExpr(
            *SOURCE_LINE_COLUMNS,
            f"coalesce(fault, {_cast_error_expr((entity,))}) AS fault",
            "fault_column",
            *(
                f"typed_{name} AS {name}" if name in cast_columns else name
                for name in schema
            ),
        )
    )


def get_valid_records(lines: DataFrame, entity: str) -> DataFrame:
    """Return an entity's successfully parsed and cast records, with its schema columns."""
    typed = cast_records(
        split_records(lines.filter(is_in("entity", [entity])), entity), entity
    )
    return filter_without_pushdown(typed, "fault IS NULL").selectExpr(*SCHEMAS[entity])


def get_rejected_lines(
    lines: DataFrame, entities: tuple[str, ...] = ENTITIES
) -> DataFrame:
    """Return the lines of `entities` that fail parsing or casting, with the reason, in one scan."""
    field_counts = ", ".join(
        f"'{entity}', {len(SCHEMAS[entity])}" for entity in entities
    )
    cast_columns = [
        (entity, index, name, dtype)
        for entity in entities
        for index, (name, dtype) in enumerate(SCHEMAS[entity].items())
        if dtype != "string"
    ]
    failure_cases = " ".join(
        f"WHEN entity = '{entity}' AND field_{index} IS NOT NULL"
        f" AND {_try_cast_expr(f'field_{index}', dtype)} IS NULL THEN '{name}'"
        for entity, index, name, dtype in cast_columns
    )
    flagged = (
        lines.filter(f"{is_in('entity', entities)} AND NOT {IS_SKIPPED}")
        .filter(f"NOT ({' OR '.join(map(_passes_fast_validation, entities))})")
        .selectExpr("*", _SPLIT_FIELDS_EXPR)
        .selectExpr(
            "*",
            f"{_format_error_expr(f'decode(entity, {field_counts})')} AS fault",
            *(
                f"{_field_text_expr(index)} AS field_{index}"
                for index in sorted({c[1] for c in cast_columns})
            ),
            f"string(CASE WHEN fault IS NOT NULL THEN NULL {failure_cases} END) AS fault_column",
        )
        .selectExpr(
            *lines.columns,
            f"coalesce(fault, {_cast_error_expr(entities)}) AS reason",
            "fault_column AS column_name",
        )
    )
    return filter_without_pushdown(flagged, "reason IS NOT NULL")
