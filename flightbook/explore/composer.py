"""Compile requests that the metric model cannot express into single SQL queries over the marts."""

from collections.abc import Mapping, Sequence
from datetime import date

from flightbook.explore.wording import Request, UnclearQuestionError
from flightbook.functions.periods import date_range_filter, whole_months
from flightbook.functions.sql_text import is_in, literal
from flightbook.plans.model import MetricModel
from flightbook.warehouse.star import MART_COLUMNS, foreign_keys


class _StarJoinBuilder:
    """Builds a star join from a mart to the dimension tables that the requested columns need."""

    def __init__(self, model: MetricModel, root: str, source: str | None):
        self.model = model
        self.root = root
        self.source = source
        self._keys = {fk.end: fk.key for fk in foreign_keys() if fk.start == root}
        self._joined: set[str] = set()

    def column(self, name: str, table: str | None = None) -> str:
        for candidate in (self.root, *self._keys):
            if name in MART_COLUMNS[candidate] and table in (None, candidate):
                self._joined.add(candidate)
                return f"{candidate}.{name}"
        raise UnclearQuestionError(f"There is no {name} for {self.root}.")

    def label(self, name: str) -> str:
        """Return the SQL expression for a metric-layer dimension, falling back to a plain column."""
        dimension = self.model.dimensions.get(name)
        if dimension is None:
            return self.column(name)
        if dimension.lookup:
            table, _, column = dimension.lookup.partition(".")
            qualified_name = self.column(column, table)
        else:
            qualified_name = self.column(dimension.column_of(self.source), self.root)
        default = dimension.if_missing
        return (
            f"coalesce({qualified_name}, {literal(default)})"
            if default
            else qualified_name
        )

    def tables(self) -> str:
        joins = (
            f" LEFT JOIN mart.{table} ON {table}.{join_key} = {self.root}.{join_key}"
            for table, join_key in self._keys.items()
            if table in self._joined
        )
        return f"mart.{self.root}{''.join(joins)}"


def _build_aggregates(
    model: MetricModel, request: Request
) -> tuple[_StarJoinBuilder, dict[str, str]]:
    if request.counted:
        dimension = model.dimensions[request.counted]
        if not dimension.is_entity:
            raise UnclearQuestionError(
                f"There is no list of each {request.counted} to count."
            )
        root = (dimension.lookup or dimension.listed_in).partition(".")[0]
        return _StarJoinBuilder(model, root, None), {f"{request.counted}s": "count(*)"}
    measures = [model.measures[name] for name in request.measures]
    source = measures[0].source
    if not source or any(m.source != source or m.aggregate != "sum" for m in measures):
        raise UnclearQuestionError(
            "Only plain sums of one fact can be split by other mart columns."
        )
    builder = _StarJoinBuilder(model, model.sources[source], source)
    return builder, {m.name: f"sum({builder.column(m.column)})" for m in measures}


def _build_period_filter(
    builder: _StarJoinBuilder, column: str, days: Sequence[date]
) -> str:
    if not column.endswith("_month"):
        return date_range_filter(builder.column(column), days)
    if months := whole_months(days):
        return is_in(builder.column(column), months)
    raise UnclearQuestionError(f"A {column} is a whole month.")


def build_query(
    model: MetricModel,
    request: Request,
    filters: Mapping[str, Sequence[str]],
    descending: bool,
    as_of: date,
) -> str:
    """Build SQL that sums one fact table's measures or counts one dimension table's rows.

    Applies the requested filters, grouping and ranking.
    """
    builder, aggregates = _build_aggregates(model, request)
    group_keys = {name: builder.label(name) for name in request.breakdowns}
    conditions = [
        *(is_in(builder.label(name), labels) for name, labels in filters.items()),
        *(
            _build_period_filter(builder, column, days)
            for column, days in request.periods.items()
            if column
        ),
        *(
            f"{builder.column(column)} {op} {value}"
            for column, op, value in request.thresholds
        ),
    ]
    if "pacing_as_of_date" in MART_COLUMNS[builder.root]:
        conditions.append(f"pacing_as_of_date = {literal(as_of)}")

    group_by = ", ".join(group_keys.values())
    order_by = list(group_keys)
    if request.end or request.limit:
        sort_column = request.ranked[0] if request.ranked else next(iter(aggregates))
        order_by.insert(
            0, f"{sort_column} {'DESC' if descending else 'ASC'} NULLS LAST"
        )
    elif request.totals and group_keys:
        group_by, aggregates = f"ROLLUP ({group_by})", aggregates | {
            "total_level": "grouping_id()"
        }
    select_list = ", ".join(
        f"{expr} AS {name}" for name, expr in (group_keys | aggregates).items()
    )
    clauses = {
        "SELECT": select_list,
        "FROM": builder.tables(),
        "WHERE": " AND ".join(conditions),
        "GROUP BY": group_by,
        "ORDER BY": ", ".join(order_by),
        "LIMIT": request.limit,
    }
    return " ".join(
        f"{keyword} {clause}" for keyword, clause in clauses.items() if clause
    )
