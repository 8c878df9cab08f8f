"""Analyses of line item delivery against flight dates and contract terms.

Each function processes line items independently, so it can run through `Book.by_line_item`.
Windows run over one row per line item and day, so their size is bounded by the number of calendar
days regardless of data skew.
"""

from pyspark.sql import DataFrame

from flightbook.functions.decimals import round_to_cents, exact_total
from flightbook.functions.pacing import (
    IS_IMPRESSION_CONTRACT,
    net_value,
    pacing_columns,
)
from flightbook.functions.pricing import REVENUE_COLUMNS
from flightbook.functions.sql_text import exprs, literal
from flightbook.operators.delivery import (
    normalize_contract_terms,
    sum_daily_impressions,
)
from flightbook.operators.joins import prefilter_by_keys
from flightbook.warehouse.book import Book

_BY_DAY = "PARTITION BY line_item_id ORDER BY event_date_local"
_RUNNING_TOTAL = f"sum(impressions) OVER ({_BY_DAY} ROWS UNBOUNDED PRECEDING)"
_MAX_EPOCH_DAY = 2**31 - 1


def _get_started_flights(book: Book) -> DataFrame:
    """Return terms of started flights, with `last_due_day`: flight end capped at the as-of date."""
    return (
        normalize_contract_terms(book["line_items"])
        .selectExpr("*", f"least(flight_end, {literal(book.as_of)}) AS last_due_day")
        .filter("flight_start <= last_due_day")
    )


def _get_daily_impressions_to_date(book: Book, contracts: DataFrame) -> DataFrame:
    delivery = book["delivery_daily"].filter(
        f"event_date_local <= {literal(book.as_of)}"
    )
    return sum_daily_impressions(prefilter_by_keys(delivery, contracts, "line_item_id"))


def over_delivered(book: Book) -> DataFrame:
    """Find over-delivered impression contracts, with the date first exceeded and excess value."""
    contracts = normalize_contract_terms(book["line_items"]).filter(
        "pricing_model = 'CPM' AND contracted_impressions > 0"
    )
    over_delivery_date = "IF(served > contracted_impressions, event_date_local, NULL)"
    return (
        _get_daily_impressions_to_date(book, contracts)
        .selectExpr("*", f"{_RUNNING_TOTAL} AS served")
        .join(contracts, "line_item_id")
        .groupBy("line_item_id", "contracted_impressions", "rate", "discount_rate")
        .agg(
            *exprs(
                "sum(impressions) AS delivered_impressions",
                f"min({over_delivery_date}) AS first_over_date",
            )
        )
        .filter("delivered_impressions > contracted_impressions")
        .selectExpr(
            "line_item_id",
            "contracted_impressions",
            "delivered_impressions",
            "delivered_impressions - contracted_impressions AS excess_impressions",
            "first_over_date",
            f"{round_to_cents(net_value('excess_impressions'))} AS excess_value_usd",
        )
    )


def _find_delivery_islands(delivery: DataFrame) -> DataFrame:
    """Return islands of consecutive delivery days: `line_item_id`, `first_day`, `last_day`.

    Dates are epoch days. They are aggregated into 64-bit bitmaps, one bit per day, before the
    shuffle, so hot line items cause no skew. Islands are split at 64-day word boundaries.
    """

    def boundary_days(shift_func: str) -> str:
        edge_mask = f"present & ~{shift_func}(present, 1)"
        return f"filter(sequence(word * 64, word * 64 + 63), day -> getbit({edge_mask}, day & 63) = 1)"

    epoch_day = "unix_date(event_date_local)"
    start_days, end_days = map(boundary_days, ("shiftleft", "shiftrightunsigned"))
    return (
        delivery.groupBy(*exprs("line_item_id", f"shiftright({epoch_day}, 6) AS word"))
        .agg(*exprs(f"bit_or(shiftleft(1L, {epoch_day} & 63)) AS present"))
        .selectExpr("line_item_id", f"inline(arrays_zip({start_days}, {end_days}))")
        .toDF("line_item_id", "first_day", "last_day")
    )


def find_delivery_gaps(book: Book) -> DataFrame:
    """Find maximal runs of elapsed flight days with no delivery rows.

    A gap is the range between two delivery islands, clipped to the elapsed flight days. A sentinel
    island at the maximum epoch day closes each flight's final gap. Missing days are never
    enumerated, so a flight with a mistyped year is still cheap to process.
    """
    flights = _get_started_flights(book)
    sentinels = flights.selectExpr(
        "line_item_id", f"{_MAX_EPOCH_DAY} AS first_day", "NULL AS last_day"
    )
    previous_end = "lag(last_day) OVER (PARTITION BY line_item_id ORDER BY first_day)"
    return (
        _find_delivery_islands(book["delivery_daily"])
        .union(sentinels)
        .selectExpr("*", f"{previous_end} AS previous_end")
        .join(flights, "line_item_id")
        .selectExpr(
            "line_item_id",
            "pricing_model",
            "greatest(date_from_unix_date(previous_end + 1), flight_start) AS gap_start",
            "least(date_from_unix_date(first_day - 1), last_due_day) AS gap_end",
            "datediff(gap_end, gap_start) + 1L AS gap_days",
        )
        .filter("gap_days > 0")
    )


def outside_campaign_dates(book: Book) -> DataFrame:
    """Find flights that extend outside their campaign's dates, with their out-of-range delivery."""
    out_of_range_flights = (
        normalize_contract_terms(book["line_items"])
        .join(
            book.select("campaigns", "campaign_id", "start_date", "end_date"),
            "campaign_id",
        )
        .filter("flight_start < start_date OR flight_end > end_date")
    )
    out_of_range_delivery = (
        book["delivery_daily"]
        .join(book.lookup(out_of_range_flights), "line_item_id")
        .filter("event_date_local < start_date OR event_date_local > end_date")
        .distinct()
        .selectExpr("*", *REVENUE_COLUMNS)
        .groupBy("line_item_id")
        .agg(
            *exprs(
                "count(*) AS row_count",
                "sum(impressions) AS impressions",
                f"{exact_total('net_revenue_usd')} AS revenue",
            )
        )
    )
    return out_of_range_flights.join(
        out_of_range_delivery, "line_item_id", "left"
    ).selectExpr(
        "line_item_id",
        "campaign_id",
        "greatest(datediff(start_date, flight_start), 0L) AS days_before",
        "greatest(datediff(flight_end, end_date), 0L) AS days_after",
        "coalesce(row_count, 0) AS outside_rows",
        "coalesce(impressions, 0) AS outside_impressions",
        f"{round_to_cents('coalesce(revenue, 0)')} AS outside_net_revenue_usd",
    )


def pacing_by_day(book: Book) -> DataFrame:
    """Compute pacing and consecutive days behind per impression contract and elapsed flight day.

    Running totals are forward-filled over days without delivery. A zero row on the first flight
    day seeds contracts that have no delivery by then.
    """
    flights = _get_started_flights(book).filter(
        f"{IS_IMPRESSION_CONTRACT} AND flight_end IS NOT NULL"
    )
    daily_pacing = (
        _get_daily_impressions_to_date(book, flights)
        .union(flights.selectExpr("line_item_id", "flight_start", "0"))
        .selectExpr(
            "line_item_id",
            "event_date_local",
            f"{_RUNNING_TOTAL} AS delivered_impressions_to_date",
            f"lead(event_date_local) OVER ({_BY_DAY}) - 1 AS holds_until",
        )
        .join(flights, "line_item_id")
        .selectExpr(
            "*",
            "greatest(event_date_local, flight_start) AS first",
            "least(holds_until, last_due_day) AS last",
        )
        .filter("first <= last")
        .selectExpr("*", "explode(sequence(0, datediff(last, first))) AS step")
        .selectExpr(
            "*",
            "first + step AS pacing_as_of_date",
            *pacing_columns("pacing_as_of_date"),
        )
    )
    last_day_on_pace = """max(
        IF(delivered_impressions_to_date < expected_impressions_to_date, 0, elapsed_days)
    ) OVER (PARTITION BY line_item_id ORDER BY pacing_as_of_date ROWS UNBOUNDED PRECEDING)"""
    return daily_pacing.selectExpr(
        "line_item_id",
        "pacing_as_of_date",
        "expected_impressions_to_date",
        "delivered_impressions_to_date",
        "pacing_ratio",
        f"elapsed_days - {last_day_on_pace} AS days_behind",
    )


def catch_up_rates(book: Book, lookback_days: int = 7) -> DataFrame:
    """Compare required and recent daily rates for active contracts with undelivered volume.

    Revenue at risk counts all undelivered volume, which overstates the risk for a flight with time
    left. `projected_loss_usd` values only the shortfall projected at the recent rate.
    """
    as_of = literal(book.as_of)
    active_contracts = normalize_contract_terms(book["line_items"]).filter(
        f"{IS_IMPRESSION_CONTRACT} AND flight_start <= {as_of} AND flight_end > {as_of}"
    )
    lookback_start = f"greatest({as_of} - {lookback_days - 1}, flight_start)"
    observed_days = f"(datediff({as_of}, {lookback_start}) + 1)"
    recent_impressions = f"IF(event_date_local >= {lookback_start}, impressions, 0)"
    delivery_totals = (
        prefilter_by_keys(book["delivery_daily"], active_contracts, "line_item_id")
        .filter(f"event_date_local <= {as_of}")
        .distinct()
        .join(book.lookup(active_contracts), "line_item_id")
        .groupBy("line_item_id")
        .agg(
            *exprs("sum(impressions) AS served", f"sum({recent_impressions}) AS recent")
        )
    )
    return (
        active_contracts.join(delivery_totals, "line_item_id", "left")
        .selectExpr(
            "line_item_id",
            f"bigint(datediff(flight_end, {as_of})) AS days_left",
            "contracted_impressions - coalesce(served, 0) AS impressions_owed",
            "(impressions_owed + days_left - 1) div days_left AS needed_per_day",
            f"greatest(recent, 0) div {observed_days} AS recent_per_day",
            f"greatest(impressions_owed - greatest(recent, 0) * days_left div {observed_days}, 0)"
            " AS projected_shortfall",
            f"{round_to_cents(net_value('projected_shortfall'))} AS projected_loss_usd",
        )
        .filter("impressions_owed > 0")
    )
