"""Evaluate any number of resolved plans using shared scans of the fact tables.

Fact tables are never joined to each other, which would double-count rows. Each is pre-aggregated
by its own keys, joined to its dimension labels and unioned with the others; one final aggregation
by label then computes every measure. Pre-aggregating also avoids key skew in the lookup joins.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from flightbook.functions import labels
from flightbook.functions.decimals import ratio
from flightbook.functions.sql_text import array_of, exprs, is_in, literal
from flightbook.operators.joins import fits_broadcast, prefilter_by_keys
from flightbook.operators.stacking import union_by_name
from flightbook.plans.model import Dimension, Measure, MetricModel
from flightbook.plans.resolve import ResolvedPlan
from flightbook.warehouse.book import Book


@dataclass(frozen=True)
class _GroupingSet:
    """One grouping set of a plan: the detail level (0) or a subtotal level."""

    number: int
    plan_id: int
    plan: ResolvedPlan
    level: int

    @property
    def grouped(self) -> Sequence[str]:
        return self.plan.dimensions[: len(self.plan.dimensions) - self.level]


def _build_grouping_sets(plans: Mapping[int, ResolvedPlan]) -> list[_GroupingSet]:
    levels = [
        (plan_id, plan, level)
        for plan_id, plan in plans.items()
        for level in range(len(plan.dimensions) + 1 if plan.totals else 1)
    ]
    return [_GroupingSet(number, *level) for number, level in enumerate(levels)]


def _in_grouping_sets(grouping_sets: Iterable[_GroupingSet]) -> str:
    return is_in("cut", (gs.number for gs in grouping_sets))


def _get_required_measures(
    model: MetricModel, grouping_sets: Sequence[_GroupingSet]
) -> list[Measure]:
    return [
        m
        for m in model.measures.values()
        if any(m.name in gs.plan.measures for gs in grouping_sets)
    ]


def _source_bitmask(model: MetricModel, sources: Iterable[str]) -> int:
    return sum(1 << list(model.sources).index(source) for source in sources)


def _partial_aggregates(measure: Measure) -> dict[str, str]:
    """Return the partial aggregates needed to compute the measure at any coarser grain."""
    name, column = measure.name, measure.column
    match measure.aggregate:
        case "mean":
            return {name: f"sum({column})", f"{name}_values": f"count({column})"}
        case "count_distinct":
            return {name: column}
        case function:
            return {name: f"{function}({column})"}


def _final_aggregate(measure: Measure) -> str:
    name = measure.name
    match measure.aggregate:
        case "mean":
            return ratio(f"sum({name})", f"sum({name}_values)", measure.places)
        case "count_distinct":
            return f"count(DISTINCT {name})"
        case "count":
            return f"coalesce(sum({name}), 0)"
        case function:
            return f"{function}({name})"


def _build_filter_predicate(plan: ResolvedPlan, dimensions: Sequence[Dimension]) -> str:
    filtered = [d.name for d in dimensions if d.name in plan.filters]
    return (
        " AND ".join(is_in(f"{name}_label", plan.filters[name]) for name in filtered)
        or "true"
    )


def _build_shared_filters(
    grouping_sets: Sequence[_GroupingSet], dimensions: Sequence[Dimension]
) -> dict[str, str]:
    """Return predicates, by label column, that a row must satisfy to match any grouping set."""
    return {
        f"{d.name}_label": is_in(
            f"{d.name}_label",
            sorted(
                {label for gs in grouping_sets for label in gs.plan.filters[d.name]}
            ),
        )
        for d in dimensions
        if all(d.name in gs.plan.filters for gs in grouping_sets)
    }


def _build_dimension_lookups(
    book: Book, source: str, dimensions: Sequence[Dimension]
) -> list[DataFrame]:
    """Return one DataFrame per lookup table: the join key, then its `<dimension>_label` columns."""
    columns_by_lookup = defaultdict(dict)
    for dimension in dimensions:
        if dimension.lookup:
            table, _, label = dimension.lookup.partition(".")
            columns_by_lookup[table, dimension.column, dimension.column_of(source)][
                dimension.name
            ] = label
    return [
        book.select(table, *sorted({key, *columns.values()}))
        .filter(" OR ".join(f"{label} IS NOT NULL" for label in columns.values()))
        .selectExpr(
            f"{key} AS {fact_key}",
            *(f"string({label}) AS {name}_label" for name, label in columns.items()),
        )
        for (table, key, fact_key), columns in columns_by_lookup.items()
    ]


def _preaggregate_fact(
    book: Book,
    table: str,
    dimensions: Sequence[Dimension],
    measures: Sequence[Measure],
    filters: Mapping[str, str],
) -> DataFrame:
    """Pre-aggregate a fact table into `<measure>_partial` and `<dimension>_label` columns.

    Lookups are joined after aggregation, when there are fewer rows. The exception is when a
    row-level dimension is present: grouping by keys would barely reduce the row count, so
    broadcastable lookups are joined first. Rows whose labels would fail `filters` are dropped
    up front where this requires no shuffle.
    """
    source = measures[0].source
    group_keys = {d.column_of(source) for d in dimensions if not d.lookup}
    group_keys |= {m.column for m in measures if m.aggregate == "count_distinct"}
    columns = {d.column_of(source) for d in dimensions} | {m.column for m in measures}
    df = book.select(table, *sorted(columns - {"*"}))
    deferred_lookups = []
    for lookup_df in _build_dimension_lookups(book, source, dimensions):
        join_key, *label_columns = lookup_df.columns
        if any(d.is_row_level for d in dimensions) and fits_broadcast(lookup_df):
            df = df.join(lookup_df, join_key, "left")
            group_keys.update(label_columns)
        else:
            deferred_lookups.append(lookup_df)
            group_keys.add(join_key)
            if conditions := [
                filters[label] for label in label_columns if label in filters
            ]:
                df = prefilter_by_keys(
                    df, lookup_df.filter(" AND ".join(conditions)), join_key
                )
    partial_exprs = [
        f"{sql} AS {name}_partial"
        for m in measures
        for name, sql in _partial_aggregates(m).items()
    ]
    df = df.groupBy(*sorted(group_keys)).agg(*exprs(*partial_exprs))
    for lookup_df in deferred_lookups:
        df = df.join(lookup_df, lookup_df.columns[0], "left")
    fact_label_exprs = [
        f"string({d.column_of(source)}) AS {d.name}_label"
        for d in dimensions
        if not d.lookup
    ]
    return df.selectExpr("*", *fact_label_exprs)


def _expand_source_partials(
    book: Book, model: MetricModel, source: str, grouping_sets: Sequence[_GroupingSet]
) -> DataFrame:
    """Replicate a source's partial aggregates for each grouping set whose filters they match."""
    dimensions = [
        d
        for d in model.dimensions.values()
        if source in d.sources
        and any(
            d.name in gs.plan.dimensions or d.name in gs.plan.filters
            for gs in grouping_sets
        )
    ]
    measures = [
        m for m in _get_required_measures(model, grouping_sets) if m.source == source
    ]
    plan_predicates = {
        gs.plan_id: _build_filter_predicate(gs.plan, dimensions) for gs in grouping_sets
    }
    shared_filters = _build_shared_filters(grouping_sets, dimensions)
    set_ids_sql = ", ".join(
        f"IF({plan_predicates[gs.plan_id]}, {gs.number}, NULL)" for gs in grouping_sets
    )
    group_labels = [
        f"IF({_in_grouping_sets(gs for gs in grouping_sets if d.name in gs.grouped)},"
        f" coalesce({d.name}_label, {literal(d.if_missing) if d.if_missing else 'NULL'}), NULL)"
        f" AS {d.name}"
        for d in dimensions
    ]
    return (
        _preaggregate_fact(
            book, model.sources[source], dimensions, measures, shared_filters
        )
        .filter(" OR ".join(plan_predicates.values()))
        .selectExpr("*", f"explode(array({set_ids_sql})) AS cut")
        .filter("cut IS NOT NULL")
        .selectExpr(
            "cut",
            f"{_source_bitmask(model, [source])} AS sources",
            *group_labels,
            *(
                f"{name}_partial AS {name}"
                for measure in measures
                for name in _partial_aggregates(measure)
            ),
        )
    )


def _union_source_partials(
    book: Book, model: MetricModel, grouping_sets: Sequence[_GroupingSet]
) -> DataFrame:
    sets_by_scan = defaultdict(list)
    for gs in grouping_sets:
        used_dimensions = [
            model.dimensions[name] for name in (*gs.plan.dimensions, *gs.plan.filters)
        ]
        for source in gs.plan.sources:
            sets_by_scan[
                source,
                any(d.is_row_level and source in d.sources for d in used_dimensions),
            ].append(gs)
    partial_dfs = [
        _expand_source_partials(book, model, source, scan_sets)
        for (source, _), scan_sets in sets_by_scan.items()
    ]

    # In a plan without dimensions, every source has one global group, even if no rows match.
    global_rows = [
        f"({gs.number}, {_source_bitmask(model, gs.plan.sources)})"
        for gs in grouping_sets
        if not gs.plan.dimensions
    ]
    if global_rows:
        partial_dfs.append(
            book.spark.sql(
                f"VALUES {', '.join(global_rows)} AS whole_book(cut, sources)"
            )
        )
    return union_by_name(partial_dfs)


def _measure_output_sql(model: MetricModel, measure: Measure) -> str:
    """Return the SQL expression for a measure's final value, rounded only once."""

    def base_measure_sql(name: str) -> str:
        # An empty sum is 0 if the group exists in another fact table, and null otherwise.
        if model.measures[name].aggregate != "sum":
            return name
        source_mask = _source_bitmask(model, [model.measures[name].source])
        return f"coalesce({name}, IF(sources = {source_mask}, NULL, 0))"

    if measure.source:
        value = base_measure_sql(measure.name)
    else:
        terms = " - ".join(
            [
                " + ".join(map(base_measure_sql, measure.add)),
                *map(base_measure_sql, measure.subtract),
            ]
        )
        value = f"({terms}) * {measure.times}"
    if measure.per:
        return ratio(value, base_measure_sql(measure.per), measure.places)
    return (
        value
        if measure.places is None
        else f"CAST({value} AS DECIMAL(38,{measure.places}))"
    )


def evaluate(
    book: Book, model: MetricModel, plans: Mapping[int, ResolvedPlan]
) -> DataFrame:
    """Return the unranked groups of all plans: `plan_id`, `total_level`, dimensions and measures.

    A dimension is 'ALL' where a subtotal rolls it up, and null for plans that do not group by it.
    A measure is only meaningful in the rows of plans that request it.
    """
    grouping_sets = _build_grouping_sets(plans)
    dimensions = [
        d for d in model.dimensions if any(d in p.dimensions for p in plans.values())
    ]
    measures = _get_required_measures(model, grouping_sets)
    final_exprs = [f"{_final_aggregate(m)} AS {m.name}" for m in measures if m.source]
    groups_df = (
        _union_source_partials(book, model, grouping_sets)
        .groupBy("cut", *dimensions)
        .agg(*exprs("bit_or(sources) AS sources", *final_exprs))
    )

    def is_rolled_up_sql(name: str) -> str:
        return _in_grouping_sets(
            gs
            for gs in grouping_sets
            if name in gs.plan.dimensions and name not in gs.grouped
        )

    return groups_df.selectExpr(
        f"bigint({array_of(gs.plan_id for gs in grouping_sets)}[cut]) AS plan_id",
        f"{array_of(gs.level for gs in grouping_sets)}[cut] AS total_level",
        *(
            f"IF({is_rolled_up_sql(d)}, {literal(labels.ALL)}, {d}) AS {d}"
            for d in dimensions
        ),
        *(f"{_measure_output_sql(model, m)} AS {m.name}" for m in measures),
    )
