"""Predefined reporting jobs that run through the metric layer.

`folder` holds input tables or a published warehouse. Notes about the parts of a request that were
dropped or ignored are logged; `MetricLayer.answer` also returns them.
"""

import logging
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from flightbook.functions.periods import DEFAULT_QUARTER, Quarter
from flightbook.plans.dimension_values import count_dimension_values
from flightbook.plans.layer import PlanResult, MetricLayer
from flightbook.plans.model import MetricModel
from flightbook.plans.resolve import Plan
from flightbook.plans.saved import execute_saved_plans
from flightbook.plans.validation import validate_saved_plans
from flightbook.sources.scratch import scratch_folder
from flightbook.sources.tables import read_table
from flightbook.sources.versioned import VersionedTable
from flightbook.warehouse.store import open_book

log = logging.getLogger(__name__)

_CPM_FILTER = {"pricing_model": ["CPM"]}


def execute_plan(
    spark: SparkSession, folder: str, plan: Plan, model: MetricModel | None = None
) -> PlanResult:
    """Execute a single plan and log its resolution notes."""
    result = MetricLayer(open_book(spark, folder), model).answer(plan)
    for note in result.notes:
        log.info(note)
    return result


def _get_detail_rows(spark: SparkSession, folder: str, plan: Plan) -> DataFrame:
    """Return all groups of a plan that has no totals, in no particular order."""
    return execute_plan(spark, folder, plan).groups.drop("total_level")


def metric_plan_resolve(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate the saved plans and return their resolved dimensions, measures and filters.

    The table at `output` has the same rows plus `notes`: the reason for each rejection and for
    each dropped dimension, measure or filter value. No fact tables are read.
    """
    results_table = VersionedTable(
        spark, output or scratch_folder(spark, "plan-verdicts")
    )
    results_table.replace(
        validate_saved_plans(
            read_table(spark, folder, "metric_plans"), MetricModel.load()
        )
    )
    log.info(
        "the causes of rejections and cuts are in the table %s", results_table.path
    )
    return results_table.read().drop("notes")


def metric_plan_batch(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Execute all accepted saved plans, returning one row per group and measure.

    The plans share scans of the fact tables, which are read from `warehouse` if one is given.
    A rejected plan is logged with the reason and does not stop the others.
    """
    layer = MetricLayer(open_book(spark, warehouse or folder))
    return execute_saved_plans(read_table(spark, folder, "metric_plans"), layer)


def metric_dimension_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct labels of each dimension in each fact table, with row counts.

    Filters match labels exactly, so use this to check their spelling.
    """
    return count_dimension_values(MetricLayer(open_book(spark, folder)))


def metric_global_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return the grand total of every measure.

    Fact tables are aggregated separately before they are combined to avoid double counting.
    """
    return _get_detail_rows(spark, folder, Plan(list(MetricModel.load().measures)))


def metric_subtotal_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """Return billed revenue by brand, market and month, with subtotals at every level.

    `total_level` is the number of dimensions rolled up in a row; those are labelled 'ALL'.
    """
    plan = Plan(["billed_revenue"], ["month", "market", "brand"], totals=True)
    return execute_plan(spark, folder, plan).table()


def metric_revenue_by_brand_month_totals(
    spark: SparkSession, folder: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Return a quarter's gross revenue, discounts and billed revenue by brand and month.

    Includes brand and grand totals, and shows that the metric layer reproduces the hand-written
    quarterly report.
    """
    measures = ["gross_revenue", "discounts", "billed_revenue"]
    plan = Plan(measures, ["brand", "month"], months=quarter.months, totals=True)
    return execute_plan(spark, folder, plan).table()


def metric_filters_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return June's CPM revenue and the revenue at risk per brand, outside the US.

    Each fact table applies only the filters it supports: adjustments have no pricing model and
    pacing has no month. The notes report this, and that the date passed as a month is ignored.
    """
    plan = Plan(
        ["billed_revenue", "revenue_at_risk"],
        ["brand"],
        filters={"market": ["EMEA", "APAC"], **_CPM_FILTER},
        months=["2026-06", "2026-06-30"],
    )
    return _get_detail_rows(spark, folder, plan)


def metric_trim_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return billed revenue and revenue at risk by brand and campaign, dropping extra dimensions.

    Month is dropped because pacing has none, and advertiser because brand rolls it up. Both are
    reported in the notes.
    """
    plan = Plan(
        ["billed_revenue", "revenue_at_risk"],
        ["month", "advertiser", "campaign", "brand"],
    )
    return _get_detail_rows(spark, folder, plan)


def market_trend(spark: SparkSession, folder: str) -> PlanResult:
    """Return net revenue by market and day.

    Use `table()` for ranked rows with subtotals, or `series("day")` for plotting.
    """
    plan = Plan(["net_revenue"], ["market", "day"], totals=True, order_by="net_revenue")
    return execute_plan(spark, folder, plan)


def metric_trend_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily net revenue as one time series per market.

    These are the detail rows of `market_trend` in date order; subtotals would dwarf them in a plot.
    """
    return market_trend(spark, folder).series("day")


def metric_worst_pacing_line_items(
    spark: SparkSession, folder: str, top: int = 25
) -> DataFrame:
    """Return the CPM line items that are furthest behind their contracted delivery.

    The pacing ratio is always ranked ascending, since only low values need follow-up.
    """
    measures = ["pacing_ratio", "revenue_at_risk"]
    plan = Plan(
        measures, ["line_item"], _CPM_FILTER, order_by="pacing_ratio", limit=top
    )
    return execute_plan(spark, folder, plan).table()


def metric_pacing_ratio_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Return pacing, shortfalls and revenue at risk for each brand's CPM bookings.

    Pacing is a ratio of sums, so large contracts carry more weight. Shortfalls are computed per
    booking and then summed, so overdelivery on one does not offset underdelivery on another.
    """
    measures = [
        "impressions_to_date",
        "expected_impressions",
        "shortfall_to_date",
        "shortfall_full_contract",
        "revenue_at_risk",
        "pacing_ratio",
    ]
    plan = Plan(measures, ["brand"], _CPM_FILTER)
    return _get_detail_rows(spark, folder, plan).select("brand", *measures)


def metric_added_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts, min/max, mean, click-through rate and margin by market and month.

    The measures are declared in `delivery_statistics.toml`, which shows how to extend the model
    with custom measures.
    """
    model = MetricModel.load(files("flightbook.plans") / "delivery_statistics.toml")
    standard_measures = MetricModel.load().measures
    plan = Plan(
        [name for name in model.measures if name not in standard_measures],
        ["market", "month"],
    )
    return execute_plan(spark, folder, plan, model).groups.select(
        *plan.dimensions, *plan.measures
    )


def metric_daily_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Return impressions per day, in date order.

    Days are in each campaign's local time zone; `delivery_by_utc_day` normalizes them to UTC.
    """
    return execute_plan(spark, folder, Plan(["impressions"], ["day"])).table()


def metric_top_brands_by_spend(
    spark: SparkSession, folder: str, top: int = 10
) -> DataFrame:
    """Return the brands with the highest media cost.

    Subsidiaries roll up to their brand, and unattributed cost is ranked under its own label.
    """
    plan = Plan(["media_cost"], ["brand"], order_by="media_cost", limit=top)
    return execute_plan(spark, folder, plan).table()


def metric_risk_top_line_items(
    spark: SparkSession, folder: str, top: int = 50
) -> DataFrame:
    """Return the CPM line items with the most revenue at risk, with brand and campaign.

    This is a priority list for account managers, with the pacing metrics behind each amount.
    """
    dimensions = ["brand", "campaign", "line_item"]
    measures = [
        "revenue_at_risk",
        "impressions_to_date",
        "expected_impressions",
        "pacing_ratio",
    ]
    plan = Plan(
        measures, dimensions, _CPM_FILTER, order_by="revenue_at_risk", limit=top
    )
    return execute_plan(spark, folder, plan).table().select(*dimensions, *measures)


def metric_spend_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return media cost per market.

    Cost without a known campaign gets its own label, so the rows sum to the total cost.
    """
    return _get_detail_rows(spark, folder, Plan(["media_cost"], ["market"]))


def metric_clicks_impressions_by_campaign(
    spark: SparkSession, folder: str
) -> DataFrame:
    """Return clicks and impressions per campaign name.

    Values are as reported; `campaign_efficiency` excludes invalid rows.
    """
    plan = Plan(["clicks", "impressions"], ["campaign"])
    return _get_detail_rows(spark, folder, plan).select(
        *plan.dimensions, *plan.measures
    )


def metric_adjustments_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Return billing adjustments grouped by raw reason text.

    Shows why credits and additional charges were issued. Credits are negative.
    """
    return _get_detail_rows(spark, folder, Plan(["adjustments"], ["reason"]))
