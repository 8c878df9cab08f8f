"""Resolve the client, campaign and line item names mentioned in questions."""

import re
from collections.abc import Collection

from flightbook.explore.wording import UnclearQuestionError
from flightbook.functions.sql_text import literal
from flightbook.operators.stacking import filter_without_pushdown, union_by_name
from flightbook.plans.layer import MetricLayer

# Questions that need more labels than this are declined rather than answered from a partial list.
MAX_LABELS = 10_000

_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]"


def _normalize_phrase(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def get_dimension_labels(layer: MetricLayer, name: str) -> list[str]:
    """Return the distinct labels in the marts for a categorical dimension, such as market.

    The list is empty for entity dimensions and those with no lookup or over `MAX_LABELS` labels.
    """
    dimension = layer.model.dimensions[name]
    if dimension.is_entity or not dimension.lookup:
        return []
    labels_df = layer.book.select(*dimension.lookup.split("."))
    rows = labels_df.dropna().distinct().take(MAX_LABELS + 1)
    return sorted(label for (label,) in rows) if len(rows) <= MAX_LABELS else []


def resolve_names(
    layer: MetricLayer, phrases: Collection[str]
) -> dict[str, dict[str, list[str]]]:
    """Map each phrase that names an entity in the marts to its labels by dimension, coarsest first.

    Names are entered manually, so matching ignores case, whitespace and punctuation, and a phrase
    maps to every spelling variant. The search runs in Spark; only matches are collected.
    """
    if not phrases:
        return {}
    alternatives = "|".join(
        sorted(
            {
                _normalize_phrase(phrase).replace(" ", f"{_SEPARATOR_PATTERN}+")
                for phrase in phrases
            }
        )
    )
    pattern_sql = literal(
        rf"(?iu)\A{_SEPARATOR_PATTERN}*(?:{alternatives}){_SEPARATOR_PATTERN}*\z"
    )
    entity_dims = [
        dimension
        for dimension in layer.model.dimensions.values()
        if dimension.is_entity
    ]
    label_dfs = []
    for index, dimension in enumerate(entity_dims):
        if lookup_column := dimension.lookup or dimension.listed_in:
            df = layer.book.select(*lookup_column.split(".")).toDF("label")
            label_dfs.append(df.selectExpr(f"{index} AS place", "label"))
    matches_df = filter_without_pushdown(
        union_by_name(label_dfs), f"label RLIKE {pattern_sql}"
    ).distinct()

    matched_rows = matches_df.take(MAX_LABELS + 1)
    if len(matched_rows) > MAX_LABELS:
        raise UnclearQuestionError(
            f"The names mentioned have more than {MAX_LABELS} spellings."
        )
    labels_by_name: dict[str, dict[str, list[str]]] = {}
    for index, label in sorted(matched_rows):
        labels_by_name.setdefault(_normalize_phrase(label), {}).setdefault(
            entity_dims[index].name, []
        ).append(label)
    return {
        phrase: labels_by_name[_normalize_phrase(phrase)]
        for phrase in phrases
        if _normalize_phrase(phrase) in labels_by_name
    }
