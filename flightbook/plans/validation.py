"""Validating a table of saved questions with array functions.

These are the rules of `resolve` for any number of rows at once. `resolve` serves the single request
from which a query is about to be composed, and the tests hold the two together.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from flightbook.functions.sql_text import array_of, literal
from flightbook.plans.model import MetricModel


def _string_array_sql(values: Iterable[str]) -> str:
    return f"CAST({array_of(values)} AS ARRAY<STRING>)"


def _map_literal_sql(entries: Mapping[str, Iterable[str]]) -> str:
    return f"map({', '.join(f'{literal(key)}, {_string_array_sql(names)}' for key, names in entries.items())})"


def _distinct_non_null_sql(values: str) -> str:
    return f"array_distinct(array_compact(coalesce({values}, array())))"


def _model_literal_columns(model: MetricModel) -> dict[str, str]:
    """The model as constant columns."""
    dimensions = model.dimensions.values()
    measures = model.measures.values()
    patterns = {d.name: [rf"\A(?:{d.label_pattern or '(?s).*'})\z"] for d in dimensions}
    return {
        "all_sources": _string_array_sql(model.sources),
        "all_dimensions": _string_array_sql(model.dimensions),
        "all_measures": _string_array_sql(model.measures),
        "entities": _string_array_sql(d.name for d in dimensions if d.is_entity),
        "low_first": _string_array_sql(m.name for m in measures if m.always_ascending),
        "carriers": _map_literal_sql({d.name: d.sources for d in dimensions}),
        "displaces": _map_literal_sql({d.name: d.displaces for d in dimensions}),
        "patterns": _map_literal_sql(patterns),
        "bases": _map_literal_sql({m.name: m.bases for m in measures}),
        "sources_of": _map_literal_sql(
            {m.name: model.sources_of([m.name]) for m in measures}
        ),
    }


# Each step adds columns from those of the steps before it.
_RESOLUTION_STEPS = (
    {
        "asked_measures": _distinct_non_null_sql("measures"),
        "asked_dimensions": _distinct_non_null_sql("dimensions"),
        "given": f"""filter(
            transform(filters, f -> struct(f.dimension AS name, {_distinct_non_null_sql("f.allowed")} AS labels)),
            f -> f.name <> '' AND size(f.labels) > 0)""",
    },
    {
        "strange": f"array_except(asked_dimensions || {_distinct_non_null_sql('given.name')}, all_dimensions)",
        "offered": f"""transform(all_dimensions, d -> struct(d AS name, coalesce(
            try_element_at(filter(given, f -> f.name = d), -1).labels,
            IF(d = 'month', {_distinct_non_null_sql("month_list")}, array())) AS labels))""",
        "asked": "array_intersect(all_dimensions, asked_dimensions)",
        "wanted": """array_intersect(all_measures, asked_measures
            || flatten(transform(asked_measures, m -> coalesce(bases[m], array()))))""",
    },
    {
        "kept_filters": "filter(offered, f -> exists(f.labels, l -> l RLIKE patterns[f.name][0]))",
        "undisplaced": "array_except(asked, flatten(transform(asked, d -> displaces[d])))",
    },
    {"subject": "try_element_at(array_intersect(undisplaced, entities), -1)"},
    {
        "kept_measures": """filter(wanted,
            m -> subject IS NULL OR size(array_except(sources_of[m], carriers[subject])) = 0)"""
    },
    {
        "used": "array_intersect(all_sources, flatten(transform(kept_measures, m -> sources_of[m])))"
    },
    {
        "unshared": "filter(all_dimensions, d -> size(array_except(used, carriers[d])) > 0)",
        "accepted": "size(strange) = 0 AND size(kept_measures) > 0",
    },
)

_UNSUPPORTED_SOURCES_SQL = "array_join(array_except(used, carriers[d]), ' and ')"
_NOTE_EXPRS = (
    """flatten(transform(offered, f -> transform(
        filter(f.labels, l -> l NOT RLIKE patterns[f.name][0]),
        l -> 'Filter value \\'' || l || '\\' is ignored: it is not a ' || f.name || '.')))""",
    """transform(array_except(asked, undisplaced), d -> 'Dimension ' || d || ' is dropped: '
        || element_at(filter(asked, c -> array_contains(displaces[c], d)), -1)
        || ' rolls it up.')""",
    """transform(array_except(asked_measures, all_measures),
        m -> 'Measure ' || m || ' is ignored: it is unknown.')""",
    """transform(array_except(wanted, kept_measures),
        m -> 'Measure ' || m || ' is dropped: there is no ' || subject || ' in '
            || array_join(array_except(sources_of[m], carriers[subject]), ' and ') || '.')""",
    f"""transform(array_intersect(undisplaced, unshared), d -> 'Dimension ' || d
        || ' is dropped: there is no ' || d || ' in ' || {_UNSUPPORTED_SOURCES_SQL} || '.')""",
    f"""transform(array_intersect(kept_filters.name, unshared), d -> 'Filter ' || d
        || ' is not applied to ' || {_UNSUPPORTED_SOURCES_SQL} || ': there is no ' || d || ' there.')""",
    """array_compact(array(CASE
        WHEN NOT accepted THEN 'No measure is left to answer with.'
        WHEN order_by <> '' AND NOT array_contains(kept_measures, order_by)
        THEN 'Ranking by ' || order_by || ' is ignored: it is not among the measures.'
        WHEN descending IS NOT FALSE AND array_contains(low_first, order_by)
        THEN 'Ranking by ' || order_by || ' starts at the lowest value, which is the worst.'
    END))""",
)


def _with_columns(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return rows.selectExpr(
        "*", *(f"{value} AS {name}" for name, value in columns.items())
    )


def validate_saved_plans(saved: DataFrame, model: MetricModel) -> DataFrame:
    """Per saved plan: whether it is accepted, what it resolves to, and `notes` that say why."""
    rows = _with_columns(saved, _model_literal_columns(model))
    for step in _RESOLUTION_STEPS:
        rows = _with_columns(rows, step)
    return rows.selectExpr(
        "plan_id",
        "accepted",
        "IF(accepted, array_join(array_except(undisplaced, unshared), ','), NULL) AS dimensions",
        "IF(accepted, array_join(array_sort(kept_measures), ','), NULL) AS measures",
        "IF(accepted, array_join(kept_filters.name, ','), NULL) AS filters",
        f"""IF(size(strange) > 0,
            array('There is no dimension ' || array_join(strange, ', ') || '.'),
            concat({", ".join(_NOTE_EXPRS)})) AS notes""",
    )
