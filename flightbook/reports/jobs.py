"""Report jobs that run on a folder of input tables or a published warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightbook.functions.periods import (
    DEFAULT_AS_OF,
    DEFAULT_QUARTER,
    Quarter,
    months_through,
)
from flightbook.reports import from_sources, outlook, revenue, risk
from flightbook.reports.tie_out import tie_out
from flightbook.warehouse.store import open_book


def report_revenue_mart(
    spark: SparkSession, folder: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Report quarterly revenue by brand and month, with totals, from the marts.

    Covers gross revenue, discounts, net revenue, adjustments and billed revenue. Revenue with no
    brand is reported as unattributed, so the grand total covers the whole quarter.
    """
    return revenue.revenue_by_brand(open_book(spark, folder), quarter)


def report_revenue_raw(
    spark: SparkSession, folder: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Report quarterly revenue by brand and month, with totals, from the source tables.

    Used to validate the mart report. Flat fees are derived from flight dates rather than delivery,
    so the reports differ when a flat-fee day has no delivery row.
    """
    return from_sources.revenue_by_brand(open_book(spark, folder), quarter)


def report_risk_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Rank impression contracts by revenue at risk, using the marts.

    Revenue at risk is the amount lost if the remaining volume is never delivered. The report uses
    the as-of date of the pacing fact table.
    """
    return risk.delivery_risk(open_book(spark, folder))


def report_risk_raw(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank impression contracts by revenue at risk, using the source tables.

    Used to validate the mart report. It can be run for any date without a rebuild.
    """
    return from_sources.delivery_risk(open_book(spark, folder), as_of)


def report_tie_out(
    spark: SparkSession, folder: str, quarter: Quarter = DEFAULT_QUARTER
) -> DataFrame:
    """Reconcile the mart and source versions of the revenue and risk reports.

    Returns one row per report with the unmatched rows on each side and the difference in dollars.
    """
    return tie_out(open_book(spark, folder), quarter)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Report gross revenue, discounts and net revenue per delivery month.

    Revenue is recognised in the month of delivery, regardless of the source's billing month.
    Adjustments are not included.
    """
    return revenue.revenue_by_month(open_book(spark, folder))


def campaign_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Report billed revenue (net revenue plus adjustments) per campaign and month.

    Months with only revenue or only adjustments are included, and the total may be negative.
    """
    return revenue.billing_by_campaign(open_book(spark, folder))


def headline_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single row of overall totals, from gross to billed revenue.

    Revenue with no campaign cannot be invoiced, so it is reported separately and excluded from
    billed revenue.
    """
    return revenue.compute_headline_totals(open_book(spark, folder))


def pivot_revenue_by_month(
    spark: SparkSession, folder: str, months: int = 6
) -> DataFrame:
    """Pivot net revenue per brand into one column per month, up to the as-of date.

    The wide format suits spreadsheets. A month without revenue is null, not 0.
    """
    book = open_book(spark, folder)
    return revenue.pivot_net_revenue(book, months_through(book.as_of, months))


def unpivot_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot delivery measures into one row per campaign, month and measure.

    The long format suits charting tools. Sums are not rounded.
    """
    return revenue.unpivot_delivery_measures(open_book(spark, folder))


def spend_by_billing_month(spark: SparkSession, folder: str) -> DataFrame:
    """Report media cost by the source's billing month.

    Use it to reconcile with the source's own statements. Malformed months are kept as is.
    """
    return revenue.media_cost_by_billing_month(open_book(spark, folder))


def revenue_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the month-over-month change in each brand's net revenue.

    The change is split by line items that started, grew, shrank and ended, which separates new and
    churned business from changes in volume.
    """
    return outlook.compute_monthly_movement(open_book(spark, folder))


def invoice_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Report invoice amounts per campaign and month, carrying excess credits forward.

    Billed revenue can be negative, but an invoice cannot. Each row shows the opening credit
    balance, the amount to invoice and the closing credit balance.
    """
    return outlook.build_invoice_schedule(open_book(spark, folder))


def revenue_backlog(spark: SparkSession, folder: str, months: int = 6) -> DataFrame:
    """Report revenue that is booked but not yet recognised, by brand and future month.

    Assumes that every contract is delivered in full and no new contracts are added.
    """
    return outlook.compute_backlog(open_book(spark, folder), months)


def pacing_list(spark: SparkSession, folder: str) -> DataFrame:
    """List impression contracts with their expected and delivered volume, worst pacing first.

    This is the daily worklist for ad operations. A ratio below 1 indicates underdelivery.
    """
    return risk.rank_by_pacing(open_book(spark, folder))


def risk_escalation(spark: SparkSession, folder: str) -> DataFrame:
    """Group contracts with revenue at risk into ranked work queues per brand.

    Each contract gets one action: `fix_mapping` if it has no brand, `escalate` if its flight has
    ended, `watch` if it is behind schedule, and `on_track` otherwise.
    """
    return risk.build_escalation_queues(open_book(spark, folder))
