"""Analysis jobs that read a folder of input tables or a published warehouse."""

from pyspark.sql import DataFrame, SparkSession

from flightbook.analysis import delivery, flights, recognition
from flightbook.warehouse.store import open_book


def over_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Find over-delivered contracts, with the date first exceeded and the value of the excess.

    Excess volume may not be billable, and could have been sold to another advertiser.
    """
    return open_book(spark, folder).by_line_item(flights.over_delivered)


def flight_delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive flight days without delivery.

    A gap indicates an outage for an impression contract, or unrecognised revenue for a flat fee.
    """
    return flights.find_delivery_gaps(open_book(spark, folder))


def flights_outside_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Find flights that extend outside their campaign's dates, with their out-of-range delivery.

    A client may dispute impressions served before their campaign began or after it ended.
    """
    return open_book(spark, folder).by_line_item(flights.outside_campaign_dates)


def pacing_daily_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily pacing for each impression contract over its flight to date.

    `days_behind` counts consecutive days behind pace, which distinguishes a brief dip from
    sustained under-delivery.
    """
    return open_book(spark, folder).by_line_item(flights.pacing_by_day)


def catch_up_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each active contract's required daily volume and projected loss at its recent rate.

    This separates contracts that are on track to deliver from those that need more inventory.
    """
    return open_book(spark, folder).by_line_item(flights.catch_up_rates)


def campaign_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute click-through rate and CPM by campaign and month, excluding invalid rows.

    Excluded rows are counted, so that ratios based on few valid rows can be identified.
    """
    return delivery.compute_campaign_efficiency(open_book(spark, folder))


def approx_active_line_items(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active line items, campaigns and advertisers by market and month.

    An id that is active in several months counts once in a total, so counts are not additive. The
    estimates are typically within 1%.
    """
    return delivery.estimate_active_entities(open_book(spark, folder))


def approx_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of cost per thousand impressions by market and month.

    The median shows the typical inventory cost, and the upper tail highlights expensive buys.
    """
    return delivery.estimate_cpm_quantiles(open_book(spark, folder))


def delivery_by_utc_day(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate impressions from all time zones by UTC date.

    The same local date covers different hours in each time zone, so each local day is prorated
    across the UTC days that it overlaps.
    """
    return delivery.allocate_impressions_to_utc_days(open_book(spark, folder))


def delivery_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a line item's volume deviates sharply from its baseline.

    Detects spikes, outages and large corrections. The baseline is the median, which is robust to
    outliers.
    """
    return open_book(spark, folder).by_line_item(delivery.volume_anomalies)


def cleaning_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly net revenue as reported, and with one cleaning rule changed at a time.

    Quantifies the dollar impact of deduplicating rows, normalizing discount units and keeping
    negative corrections.
    """
    return recognition.compute_cleaning_rule_impact(open_book(spark, folder))


def billing_month_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each campaign's revenue by delivery month with its revenue by billing month.

    Booked revenue equals recognised revenue, minus amounts moved out to other months, plus amounts
    moved in from other months.
    """
    return recognition.build_billing_month_bridge(open_book(spark, folder))


def flat_fee_true_up(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the true-up entries that adjust each closed flat-fee month to the fee due.

    Unlike `dq_flat_fee`, this also covers months with no delivery rows.
    """
    return recognition.compute_flat_fee_true_ups(open_book(spark, folder))
