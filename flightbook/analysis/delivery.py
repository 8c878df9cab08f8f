"""Delivery analyses: efficiency, reach, unit cost, time zones and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from flightbook.functions import labels
from flightbook.functions.decimals import round_to_cents, ratio
from flightbook.functions.sketches import distinct_sketch, quantiles
from flightbook.functions.sql_text import exprs, is_in, literal
from flightbook.operators.delivery import sum_daily_impressions
from flightbook.operators.subtotals import with_subtotals
from flightbook.warehouse.book import Book

HAS_PLAUSIBLE_CLICKS = "impressions > 0 AND clicks BETWEEN 0 AND impressions"

_MARKET = f"coalesce(market, {literal(labels.UNATTRIBUTED)}) AS market"
_SECONDS_PER_DAY = 86400
_EFFICIENCY_MEASURES = ("impressions", "clicks", "media_cost_usd")


def _build_campaign_lookup(book: Book, *columns: str) -> DataFrame:
    """Build a lookup from `line_item_id` to `campaign_id` and the given campaign columns."""
    line_items = book.select("line_items", "line_item_id", "campaign_id")
    campaigns = book.select("campaigns", "campaign_id", *columns)
    return book.lookup(line_items.join(campaigns, "campaign_id", "left"))


def _join_campaign_attribute(book: Book, attribute: str, *columns: str) -> DataFrame:
    """Select columns from the delivery fact and left join a campaign attribute."""
    return book.by_line_item(
        lambda subset: subset.select(
            "fct_delivery_daily", "line_item_id", *columns
        ).join(_build_campaign_lookup(subset, attribute), "line_item_id", "left")
    )


def _aggregate_valid_delivery(book: Book) -> DataFrame:
    """Return campaign, valid and excluded row counts, and valid-row sums by line item and month."""
    is_valid = f"({HAS_PLAUSIBLE_CLICKS} AND media_cost_usd IS NOT NULL) IS TRUE"
    return (
        book.select(
            "fct_delivery_daily",
            "line_item_id",
            "reporting_month",
            *_EFFICIENCY_MEASURES,
        )
        .selectExpr("*", f"{is_valid} AS valid")
        .groupBy("line_item_id", "reporting_month")
        .agg(
            *exprs(
                "count_if(valid) AS valid_rows",
                "count_if(NOT valid) AS excluded_rows",
                *(
                    f"sum(IF(valid, {name}, 0)) AS {name}"
                    for name in _EFFICIENCY_MEASURES
                ),
            )
        )
        .join(book.lookup(book["line_items"]), "line_item_id", "left")
    )


def compute_campaign_efficiency(book: Book) -> DataFrame:
    """Compute click-through rate and CPM by campaign and month, as ratios of valid-row sums.

    A row is valid if it has impressions, no more clicks than impressions, and a cost. Corrections
    and other invalid rows would distort the ratios, so they are only counted.
    """
    sum_columns = ("valid_rows", "excluded_rows", *_EFFICIENCY_MEASURES)
    return (
        book.by_line_item(_aggregate_valid_delivery)
        .groupBy("campaign_id", "reporting_month")
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in sum_columns)))
        .selectExpr(
            "* EXCEPT (media_cost_usd)",
            f"{round_to_cents('media_cost_usd')} AS media_cost_usd",
            f"{ratio('clicks', 'impressions', 6, 18)} AS click_rate",
            f"{ratio('1000 * media_cost_usd', 'impressions', 4, 18)} AS cost_per_thousand_usd",
        )
    )


def _get_active_months(book: Book) -> DataFrame:
    """Count rows with impressions by line item and month; join campaign, market and advertiser."""
    return (
        book.select(
            "fct_delivery_daily", "line_item_id", "reporting_month", "impressions"
        )
        .filter("impressions > 0")
        .groupBy("line_item_id", "reporting_month")
        .agg(*exprs("count(*) AS delivery_rows"))
        .join(
            _build_campaign_lookup(book, "market", "advertiser_id"),
            "line_item_id",
            "left",
        )
    )


def estimate_active_entities(book: Book) -> DataFrame:
    """Estimate distinct line items, campaigns and advertisers by market and month, with totals.

    Distinct counts are not additive, so totals merge the HyperLogLog sketches of the detail rows.
    """
    id_columns = {
        "line_items": "line_item_id",
        "campaigns": "campaign_id",
        "advertisers": "advertiser_id",
    }
    sketches = [
        f"{distinct_sketch(column)} AS {name}" for name, column in id_columns.items()
    ]
    details = (
        book.by_line_item(_get_active_months)
        .groupBy(*exprs(_MARKET, "reporting_month"))
        .agg(*exprs("sum(delivery_rows) AS delivery_rows", *sketches))
    )
    return with_subtotals(
        details,
        {"market": labels.ALL, "reporting_month": labels.ALL},
        "coalesce(sum(delivery_rows), 0) AS delivery_rows",
        *(
            f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
            for name in id_columns
        ),
    )


def estimate_cpm_quantiles(book: Book) -> DataFrame:
    """Estimate the p50, p90 and p99 cost per thousand impressions by market and month."""
    unit_cost = "1000 * double(media_cost_usd) / impressions"
    cost_quantiles = quantiles("unit_cost", 0.5, 0.9, 0.99)
    return (
        _join_campaign_attribute(
            book, "market", "reporting_month", "impressions", "media_cost_usd"
        )
        .filter("impressions > 0 AND media_cost_usd IS NOT NULL")
        .selectExpr(_MARKET, "reporting_month", f"{unit_cost} AS unit_cost")
        .groupBy("market", "reporting_month")
        .agg(*exprs("count(*) AS delivery_rows", f"{cost_quantiles} AS costs"))
        .selectExpr(
            "* EXCEPT (costs)", "costs[0] AS p50", "costs[1] AS p90", "costs[2] AS p99"
        )
    )


def _get_supported_timezones(spark: SparkSession) -> list[str]:
    """Return the IANA Area/Location zones that Spark supports, excluding Java's SystemV ids."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    return sorted(
        zone for zone in zone_ids if "/" in zone and not zone.startswith("SystemV/")
    )


def allocate_impressions_to_utc_days(book: Book) -> DataFrame:
    """Allocate impressions to UTC dates, prorating each local day over its actual duration.

    Delivery whose campaign has no valid time zone keeps its local date, with `zone_known` false.
    """

    def day_start_seconds(day: str) -> str:
        midnight = (
            f"make_timestamp_ltz(year({day}), month({day}), day({day}), 0, 0, 0, zone)"
        )
        return f"unix_seconds({midnight})"

    zone_known = is_in("timezone", _get_supported_timezones(book.spark))
    utc_days = f"sequence(floor(begins / {_SECONDS_PER_DAY}), floor((ends - 1) / {_SECONDS_PER_DAY}))"
    overlap = f"least(ends, (day + 1) * {_SECONDS_PER_DAY}) - greatest(begins, day * {_SECONDS_PER_DAY})"
    return (
        _join_campaign_attribute(book, "timezone", "event_date_local", "impressions")
        .filter("impressions IS NOT NULL")
        .groupBy("timezone", "event_date_local")
        .agg(*exprs("sum(impressions) AS impressions"))
        .selectExpr(
            "impressions",
            f"{zone_known} IS TRUE AS zone_known",
            "IF(zone_known, timezone, 'UTC') AS zone",
            f"{day_start_seconds('event_date_local')} AS begins",
            # A date skipped by a time zone has zero duration; use one second to keep its impressions.
            f"greatest({day_start_seconds('event_date_local + 1')}, begins + 1) AS ends",
        )
        .selectExpr("*", f"explode({utc_days}) AS day")
        .groupBy(*exprs("date_from_unix_date(day) AS utc_date", "zone_known"))
        .agg(
            *exprs(f"sum(impressions * (({overlap}) / (ends - begins))) AS impressions")
        )
    )


def _median(sorted_array: str) -> str:
    return f"({sorted_array}[(days - 1) div 2] / 2 + {sorted_array}[days div 2] / 2)"


def volume_anomalies(
    book: Book, min_days: int = 14, mad_threshold: float = 6
) -> DataFrame:
    """Detect daily volume outliers per line item using the median absolute deviation (MAD).

    An outlier is more than `mad_threshold` MADs from the median. Medians are exact: each line
    item's daily series is collected into one row, bounded by the number of calendar days.
    """
    return (
        sum_daily_impressions(book["delivery_daily"])
        .groupBy("line_item_id")
        .agg(*exprs("collect_list(struct(event_date_local, impressions)) AS series"))
        .filter(f"size(series) >= {min_days}")
        .selectExpr(
            "*",
            "size(series) AS days",
            "sort_array(series.impressions) AS volumes",
            f"{_median('volumes')} AS median",
        )
        .selectExpr(
            "*", "sort_array(transform(volumes, v -> abs(v - median))) AS distances"
        )
        .selectExpr("*", f"{_median('distances')} AS deviation")
        .selectExpr("line_item_id", "inline(series)", "median", "deviation")
        .filter(f"abs(impressions - median) > {mad_threshold} * nullif(deviation, 0)")
        .selectExpr("*", "IF(impressions > median, 'high', 'low') AS direction")
    )
