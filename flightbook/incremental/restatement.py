"""Restate closed-month revenue for late-arriving delivery data and contract changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightbook.functions.decimals import exact_total
from flightbook.functions.periods import month_end
from flightbook.functions.pricing import REVENUE_COLUMNS
from flightbook.functions.sql_text import exprs, literal
from flightbook.incremental.contracts import get_latest_updates
from flightbook.operators.delivery import normalize_contract_terms
from flightbook.operators.joins import fits_broadcast, aggregate_by_keys
from flightbook.operators.restatements import get_latest_reports
from flightbook.sources.schemas import DELIVERY_DAY_KEYS
from flightbook.warehouse.book import Book

_TERMS = "struct(campaign_id, pricing_model, rate_units, discount_ppm, flight_start, flight_end)"


def _price_with_terms(df: DataFrame, terms_column: str) -> DataFrame:
    """Price rows using a terms struct, adding `<terms_column>_campaign` and `<terms_column>_net`."""
    priced = df.selectExpr("*", f"{terms_column}.*").selectExpr("*", *REVENUE_COLUMNS)
    return priced.selectExpr(
        *df.columns,
        "reporting_month",
        f"campaign_id AS {terms_column}_campaign",
        f"net_revenue_usd AS {terms_column}_net",
    )


def _price_with_old_and_new_terms(book: Book, last_closed_month: str) -> DataFrame:
    """Price existing and incoming delivery rows under both the old and the new terms.

    `counted` flags rows included in the reported totals, and `counts` those in the restated totals.
    """
    closed_period_filter = (
        f"event_date_local <= {literal(month_end(last_closed_month))}"
    )
    feed = book["delivery_feed"].filter(closed_period_filter)
    line_items = book["line_items"]
    updates = book["line_item_updates"]
    old_terms = normalize_contract_terms(line_items).selectExpr(
        "line_item_id", f"{_TERMS} AS old"
    )
    new_terms = normalize_contract_terms(get_latest_updates(updates)).selectExpr(
        "line_item_id", f"{_TERMS} AS new"
    )
    terms = old_terms.join(new_terms, "line_item_id", "full").selectExpr(
        "line_item_id", "old", "coalesce(new, old) AS new"
    )
    replaced_keys = aggregate_by_keys(
        feed, DELIVERY_DAY_KEYS, "count(*) > 0 AS replaced"
    )
    existing = (
        book["int_delivery_daily_deduplicated"]
        .filter(closed_period_filter)
        .join(
            F.broadcast(replaced_keys) if fits_broadcast(feed) else replaced_keys,
            DELIVERY_DAY_KEYS,
            "left",
        )
        .selectExpr(
            *DELIVERY_DAY_KEYS,
            "impressions",
            "true AS counted",
            "replaced IS NULL AS counts",
        )
    )
    incoming = get_latest_reports(feed).selectExpr(
        *DELIVERY_DAY_KEYS, "impressions", "false", "true"
    )
    delivery = existing.union(incoming).join(
        book.lookup(terms, updates), "line_item_id", "left"
    )
    return _price_with_terms(
        _price_with_terms(delivery, "old").drop("reporting_month"), "new"
    )


def compute_restated_revenue(book: Book, last_closed_month: str) -> DataFrame:
    """Return reported revenue, changes by cause and restated revenue per campaign and closed month.

    Unchanged campaign months are omitted. The delivery change is measured under the old terms and
    the terms change on the new delivery, so the two sum to the total change. Each row is priced
    under both sets of terms in a single pass.
    """
    revenue_totals = (
        book.by_line_item(
            lambda part: _price_with_old_and_new_terms(part, last_closed_month)
        )
        .groupBy("old_campaign", "new_campaign", "reporting_month")
        .agg(
            *exprs(
                "sum(IF(counted, old_net, NULL)) AS reported",
                "sum(IF(counts, old_net, NULL)) AS redelivered",
                "sum(IF(counts, new_net, NULL)) AS restated",
            )
        )
    )
    reported, redelivered, restated = map(
        exact_total, ("reported", "redelivered", "restated")
    )
    return (
        revenue_totals.selectExpr(
            "reporting_month",
            """stack(2,
                old_campaign, reported, redelivered, NULL,
                new_campaign, NULL, NULL, restated
            ) AS (campaign_id, reported, redelivered, restated)""",
        )
        .groupBy("campaign_id", "reporting_month")
        .agg(
            *exprs(
                f"{reported} AS reported_usd",
                f"{redelivered} - {reported} AS delivery_change_usd",
                f"{restated} - {redelivered} AS terms_change_usd",
                f"{restated} AS restated_usd",
            )
        )
        .filter("delivery_change_usd <> 0 OR terms_change_usd <> 0")
    )
