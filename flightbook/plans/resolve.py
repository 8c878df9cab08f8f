"""Resolve a plan to the measures, dimensions and filters that the metric model supports."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from flightbook.plans.model import MetricModel


class PlanRejectedError(ValueError):
    """The plan cannot be resolved without changing its meaning."""


@dataclass(frozen=True)
class Plan:
    """A request for measures grouped by dimensions.

    `filters` maps a dimension to its allowed labels, and `months` is shorthand for a month filter.
    `totals` enables subtotals. `limit` caps the number of groups, ranked by `order_by`.
    """

    measures: Sequence[str]
    dimensions: Sequence[str] = ()
    filters: Mapping[str, Sequence[str]] = field(default_factory=dict)
    months: Sequence[str] = ()
    totals: bool = False
    order_by: str | None = None
    descending: bool = True
    limit: int | None = None

    @classmethod
    def from_saved(cls, row: Mapping) -> "Plan":
        """Build a plan from a `metric_plans` row, in which any field may be null."""
        filters = {
            entry["dimension"]: _distinct_non_null(entry["allowed"])
            for entry in row["filters"] or ()
            if entry and entry["dimension"] and _distinct_non_null(entry["allowed"])
        }
        return cls(
            measures=_distinct_non_null(row["measures"]),
            dimensions=_distinct_non_null(row["dimensions"]),
            filters=filters,
            months=_distinct_non_null(row["month_list"]),
            totals=bool(row["totals"]),
            order_by=row["order_by"],
            descending=row["descending"] is not False,
            limit=row["row_limit"],
        )


@dataclass(frozen=True)
class ResolvedPlan:
    """A plan limited to what the model supports, in declaration order, with a note per change."""

    measures: Sequence[str]
    dimensions: Sequence[str]
    filters: Mapping[str, Sequence[str]]
    sources: Sequence[str]
    totals: bool
    order_by: str | None
    descending: bool
    limit: int | None
    notes: Sequence[str]


def _distinct_non_null(values: Iterable[str | None] | None) -> list[str]:
    return [value for value in dict.fromkeys(values or ()) if value is not None]


def _resolve_filters(
    model: MetricModel, plan: Plan, notes: list[str]
) -> dict[str, list[str]]:
    requested = {"month": plan.months} | {
        name: labels for name, labels in plan.filters.items() if labels
    }
    valid_filters: dict[str, list[str]] = {}
    for name, dimension in model.dimensions.items():
        for label in _distinct_non_null(requested.get(name)):
            if dimension.label_pattern and not re.fullmatch(
                dimension.label_pattern, label
            ):
                notes.append(f"Filter value {label!r} is ignored: it is not a {name}.")
            else:
                valid_filters.setdefault(name, []).append(label)
    return valid_filters


def _describe_unsupported_sources(
    model: MetricModel, dimension: str, measures: Sequence[str]
) -> str:
    """Return the measures' sources that lack the dimension, as text; empty if there are none."""
    supported_sources = model.dimensions[dimension].sources
    return " and ".join(
        source
        for source in model.sources_of(measures)
        if source not in supported_sources
    )


def _drop_superseded_dimensions(
    model: MetricModel, plan: Plan, notes: list[str]
) -> list[str]:
    requested = [name for name in model.dimensions if name in plan.dimensions]
    superseded_by = {
        finer: name for name in requested for finer in model.dimensions[name].displaces
    }
    for name in requested:
        if name in superseded_by:
            notes.append(
                f"Dimension {name} is dropped: {superseded_by[name]} rolls it up."
            )
    return [name for name in requested if name not in superseded_by]


def _resolve_measures(
    model: MetricModel, plan: Plan, dimensions: Sequence[str], notes: list[str]
) -> list[str]:
    """Return the requested measures and their bases that can be grouped by the finest entity."""
    entities = [name for name in dimensions if model.dimensions[name].is_entity]
    candidates = set()
    for name in plan.measures:
        if name in model.measures:
            candidates.update([name, *model.measures[name].bases])
        else:
            notes.append(f"Measure {name} is ignored: it is unknown.")
    supported_measures = []
    for name in model.measures:
        if name not in candidates:
            continue
        if entities and (
            sources := _describe_unsupported_sources(model, entities[-1], [name])
        ):
            notes.append(
                f"Measure {name} is dropped: there is no {entities[-1]} in {sources}."
            )
        else:
            supported_measures.append(name)
    return supported_measures


def _resolve_shared_dimensions(
    model: MetricModel,
    dimensions: Sequence[str],
    measures: Sequence[str],
    notes: list[str],
) -> list[str]:
    shared_dimensions = []
    for name in dimensions:
        if sources := _describe_unsupported_sources(model, name, measures):
            notes.append(
                f"Dimension {name} is dropped: there is no {name} in {sources}."
            )
        else:
            shared_dimensions.append(name)
    return shared_dimensions


def _ranking(
    model: MetricModel, plan: Plan, measures: Sequence[str], notes: list[str]
) -> tuple[str | None, bool]:
    """Return the measure to rank by, if any, and whether to sort descending."""
    if plan.order_by not in measures:
        if plan.order_by:
            notes.append(
                f"Ranking by {plan.order_by} is ignored: it is not among the measures."
            )
        return None, plan.descending
    if plan.descending and model.measures[plan.order_by].always_ascending:
        notes.append(
            f"Ranking by {plan.order_by} starts at the lowest value, which is the worst."
        )
        return plan.order_by, False
    return plan.order_by, plan.descending


def resolve(model: MetricModel, plan: Plan) -> ResolvedPlan:
    """Resolve a plan against the model, or raise `PlanRejectedError`.

    The finest requested entity is the primary entity and is always kept, so measures that cannot
    be grouped by it are dropped. Any other dimension is dropped if a remaining measure cannot be
    grouped by it. An unknown dimension rejects the plan, as dropping it would change the meaning.
    """
    referenced = [
        *plan.dimensions,
        *(name for name, labels in plan.filters.items() if labels),
    ]
    if unknown := [
        name for name in _distinct_non_null(referenced) if name not in model.dimensions
    ]:
        raise PlanRejectedError(f"There is no dimension {', '.join(unknown)}.")

    notes: list[str] = []
    filters = _resolve_filters(model, plan, notes)
    candidate_dimensions = _drop_superseded_dimensions(model, plan, notes)
    measures = _resolve_measures(model, plan, candidate_dimensions, notes)
    if not measures:
        raise PlanRejectedError(
            " ".join([*notes, "No measure is left to answer with."])
        )
    dimensions = _resolve_shared_dimensions(
        model, candidate_dimensions, measures, notes
    )
    for name in filters:
        if sources := _describe_unsupported_sources(model, name, measures):
            notes.append(
                f"Filter {name} is not applied to {sources}: there is no {name} there."
            )
    order_by, descending = _ranking(model, plan, measures, notes)
    return ResolvedPlan(
        measures=measures,
        dimensions=dimensions,
        filters=filters,
        sources=model.sources_of(measures),
        totals=plan.totals,
        order_by=order_by,
        descending=descending,
        limit=plan.limit if plan.limit and plan.limit > 0 else None,
        notes=notes,
    )
