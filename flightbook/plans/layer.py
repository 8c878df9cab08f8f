"""The entry point of the metric layer."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightbook.functions.sql_text import is_in, literal
from flightbook.operators.ranking import get_top_rows
from flightbook.operators.stacking import union_by_name
from flightbook.plans.evaluate import evaluate
from flightbook.plans.model import MetricModel
from flightbook.plans.resolve import Plan, ResolvedPlan, resolve
from flightbook.sources.scratch import materialize
from flightbook.sources.tables import create_literal_table
from flightbook.warehouse.book import Book

# Plans are evaluated in batches of this size to keep each query's generated code small.
_PLANS_PER_PASS = 50


class StaleModelError(RuntimeError):
    """The metric model references tables, columns or measures that do not exist."""


def _rank_groups(groups_df: DataFrame, plan: ResolvedPlan) -> DataFrame:
    sort_keys = [F.asc_nulls_last(name) for name in ("total_level", *plan.dimensions)]
    if plan.order_by:
        direction = F.desc_nulls_last if plan.descending else F.asc_nulls_last
        sort_keys.insert(0, direction(plan.order_by))
    return (
        get_top_rows(groups_df, sort_keys, plan.limit)
        if plan.limit
        else groups_df.orderBy(*sort_keys)
    )


@dataclass(frozen=True)
class PlanResult:
    """The result of one plan. `groups` contains its dimensions, `total_level` and its measures."""

    plan: ResolvedPlan
    groups: DataFrame

    @property
    def notes(self) -> Sequence[str]:
        """Messages explaining which parts of the request were dropped or not applied."""
        return self.plan.notes

    def table(self) -> DataFrame:
        """Return groups sorted by ranking measure, level and labels, up to the plan's limit."""
        ranked_df = _rank_groups(self.groups, self.plan)
        return ranked_df if self.plan.totals else ranked_df.drop("total_level")

    def series(self, time_dimension: str) -> DataFrame:
        """Return the table's detail rows sorted by a time dimension, ready to plot."""
        groups_df = (
            _rank_groups(self.groups, self.plan) if self.plan.limit else self.groups
        )
        return (
            groups_df.filter("total_level = 0")
            .drop("total_level")
            .orderBy(time_dimension)
        )


class MetricLayer:
    """Executes plans against a `Book` after validating the model against the mart schemas."""

    def __init__(self, book: Book, model: MetricModel | None = None):
        self.book = book
        self.model = model or MetricModel.load()
        if errors := self.model.problems(book.columns):
            raise StaleModelError("; ".join(errors))

    def answer(self, plan: Plan | ResolvedPlan) -> PlanResult:
        """Execute one plan, or raise `PlanRejectedError`."""
        resolved = resolve(self.model, plan) if isinstance(plan, Plan) else plan
        groups_df = evaluate(self.book, self.model, {0: resolved})
        return PlanResult(
            resolved,
            groups_df.selectExpr(
                *resolved.dimensions, "total_level", *resolved.measures
            ),
        )

    def answer_all(self, plans: Mapping[int, ResolvedPlan]) -> DataFrame:
        """Execute plans keyed by ID and apply their limits.

        The result is in long format: one row per plan, group and measure.
        """
        if not plans:
            string_fields = ", ".join(
                f"{name} string" for name in (*self.model.dimensions, "measure")
            )
            schema = (
                f"plan_id bigint, total_level int, {string_fields}, value decimal(38,4)"
            )
            return create_literal_table(self.book.spark, [], schema)
        batches = batched(plans.items(), _PLANS_PER_PASS)
        return union_by_name(self._long_form(dict(batch)) for batch in batches)

    def _kept_groups(self, plans: Mapping[int, ResolvedPlan]) -> DataFrame:
        groups_df = evaluate(self.book, self.model, plans)
        limited_ids = [plan_id for plan_id, plan in plans.items() if plan.limit]
        if not limited_ids:
            return groups_df
        # Run a distributed top-k per plan; a window would sort all of a plan's rows in one task.
        groups_df = materialize(groups_df, "metrics")
        top_k_dfs = [
            _rank_groups(groups_df.filter(f"plan_id = {plan_id}"), plans[plan_id])
            for plan_id in limited_ids
        ]
        return union_by_name(
            [groups_df.filter("NOT " + is_in("plan_id", limited_ids)), *top_k_dfs]
        )

    def _long_form(self, plans: Mapping[int, ResolvedPlan]) -> DataFrame:
        groups_df = self._kept_groups(plans)
        measure_exprs = []
        for name in self.model.measures:
            if plan_ids := [
                plan_id for plan_id, plan in plans.items() if name in plan.measures
            ]:
                struct_expr = f"struct({literal(name)} AS measure, CAST({name} AS DECIMAL(38,4)) AS value)"
                measure_exprs.append(
                    f"IF({is_in('plan_id', plan_ids)}, {struct_expr}, NULL)"
                )
        dimension_exprs = [
            name if name in groups_df.columns else f"string(NULL) AS {name}"
            for name in self.model.dimensions
        ]
        return groups_df.selectExpr(
            "plan_id",
            "total_level",
            *dimension_exprs,
            f"inline(array({', '.join(measure_exprs)}))",
        ).filter("measure IS NOT NULL")
