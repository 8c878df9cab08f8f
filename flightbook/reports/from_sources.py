"""Revenue and risk reports computed directly from the source tables to validate the warehouse.

This module deliberately avoids the models and the shared pricing and pacing rules. Only the final
report formatting is shared, so a bug in a rule shows up during reconciliation.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from flightbook.functions.labels import UNATTRIBUTED
from flightbook.functions.periods import Quarter, month_end, month_of, month_start
from flightbook.functions.sql_text import array_of, exprs, is_in, literal
from flightbook.operators.joins import prefilter_by_keys
from flightbook.reports.revenue import build_quarterly_statement
from flightbook.reports.risk import rank_by_risk
from flightbook.sources.scratch import materialize
from flightbook.warehouse.book import Book

_DISCOUNT_RATE_SQL = """CAST(CASE
    WHEN discount_pct IS NULL THEN 0
    WHEN discount_pct <= 1 THEN discount_pct
    ELSE discount_pct / 100
END AS DECIMAL(14,6))"""


def with_distinct_delivery(book: Book) -> Book:
    """Return the book with deduplicated delivery materialized once for reuse by both reports."""
    distinct_df = materialize(book["delivery_daily"].distinct(), "delivery")
    return book.with_tables(distinct_rows=distinct_df)


def _deduplicate_delivery(
    book: Book, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    if book.columns("distinct_rows"):
        return filter_fn(book["distinct_rows"])
    return filter_fn(book["delivery_daily"]).distinct()


def _compute_monthly_gross(book: Book, quarter: Quarter) -> DataFrame:
    """Return `campaign_id`, `discount` rate and `gross` revenue per line item and month."""
    terms_df = book["line_items"].selectExpr("*", f"{_DISCOUNT_RATE_SQL} AS discount")
    start_date = month_start(quarter.months[0])
    end_date = month_end(quarter.months[-1])
    in_quarter = (
        f"event_date_local BETWEEN {literal(start_date)} AND {literal(end_date)}"
    )
    cpm_df = (
        _deduplicate_delivery(book, lambda df: df.filter(in_quarter))
        .join(book.lookup(terms_df.filter("pricing_model = 'CPM'")), "line_item_id")
        .selectExpr("*", f"{month_of('event_date_local')} AS reporting_month")
        .groupBy("line_item_id", "campaign_id", "discount", "reporting_month")
        .agg(
            *exprs(
                "sum(round(CAST(impressions AS DECIMAL(19,0)) * rate * 0.001, 6)) AS gross"
            )
        )
        .drop("line_item_id")
    )
    flat_fee_df = (
        terms_df.filter("pricing_model = 'FLAT_FEE'")
        .selectExpr("*", f"explode({array_of(quarter.months)}) AS reporting_month")
        .filter(
            f"reporting_month BETWEEN {month_of('flight_start')} AND {month_of('flight_end')}"
        )
        .selectExpr("campaign_id", "discount", "reporting_month", "rate")
    )
    return cpm_df.union(flat_fee_df)


def revenue_by_brand(book: Book, quarter: Quarter) -> DataFrame:
    """Compute quarterly revenue by brand, recognising flat fees in full for each flight month."""
    revenue_df = book.by_line_item(
        lambda partition: _compute_monthly_gross(partition, quarter)
    ).selectExpr(
        "campaign_id",
        "reporting_month",
        "gross AS gross_revenue_usd",
        "round(CAST(gross AS DECIMAL(23,6)) * discount, 6) AS discount_usd",
        "gross - discount_usd AS net_revenue_usd",
        "0 AS adjustments_usd",
    )
    adjustments_df = (
        book["billing_adjustments"]
        .filter(is_in("billing_month", quarter.months))
        .selectExpr("campaign_id", "billing_month", "0", "0", "0", "adjustment_usd")
    )
    advertisers_df = book["advertisers"]
    parents_df = advertisers_df.selectExpr(
        "advertiser_id AS parent_advertiser_id", "advertiser_name AS name"
    )
    amounts_df = (
        revenue_df.union(adjustments_df)
        .groupBy("campaign_id", "reporting_month")
        .agg(
            *exprs(*(f"sum({amount}) AS {amount}" for amount in revenue_df.columns[2:]))
        )
        .join(book["campaigns"], "campaign_id", "left")
        .join(advertisers_df, "advertiser_id", "left")
        .join(parents_df, "parent_advertiser_id", "left")
        .selectExpr(
            f"coalesce(name, {literal(UNATTRIBUTED)}) AS brand", *revenue_df.columns[1:]
        )
    )
    return build_quarterly_statement(amounts_df, quarter)


def _contracts_with_delivery(book: Book, as_of: date) -> DataFrame:
    """Return impression contracts with their `delivered` volume up to and including `as_of`."""
    contracts_df = book["line_items"].filter(
        "pricing_model = 'CPM' AND contracted_impressions IS NOT NULL"
    )
    delivered_df = (
        _deduplicate_delivery(
            book, lambda df: prefilter_by_keys(df, contracts_df, "line_item_id")
        )
        .filter(f"event_date_local <= {literal(as_of)}")
        .groupBy("line_item_id")
        .agg(*exprs("sum(impressions) AS served"))
    )
    return contracts_df.join(delivered_df, "line_item_id", "left").selectExpr(
        "*", "coalesce(served, 0) AS delivered"
    )


def delivery_risk(book: Book, as_of: date) -> DataFrame:
    """Rank impression contracts by revenue at risk at the end of the `as_of` date."""
    as_of_sql = literal(as_of)
    pacing_df = (
        book.by_line_item(lambda partition: _contracts_with_delivery(partition, as_of))
        .join(book["campaigns"], "campaign_id", "left")
        .selectExpr(
            "*",
            "datediff(flight_end, flight_start) + 1 AS days",
            f"""CASE
                WHEN coalesce(days, 0) = 0 THEN 1
                WHEN days < 0 OR flight_start > {as_of_sql} THEN 0
                WHEN flight_end <= {as_of_sql} THEN 1
                ELSE round(CAST(datediff({as_of_sql}, flight_start) + 1 AS DECIMAL(18,10)) / days, 10)
            END AS share""",
            "bigint(round(contracted_impressions * CAST(share AS DECIMAL(11,10)))) AS expected",
            "greatest(contracted_impressions - delivered, 0) AS owed",
            f"CAST(rate * (1 - {_DISCOUNT_RATE_SQL}) AS DECIMAL(30,10)) * 0.001 AS impression_price",
        )
    )
    return rank_by_risk(
        pacing_df.selectExpr(
            "line_item_id",
            "campaign_name",
            "contracted_impressions",
            f"{as_of_sql} AS pacing_as_of_date",
            "share AS elapsed_share",
            "expected AS expected_impressions_to_date",
            "delivered AS delivered_impressions_to_date",
            "round(try_divide(CAST(delivered AS DECIMAL(19,0)), expected), 6) AS pacing_ratio",
            "greatest(expected - delivered, 0) AS shortfall_to_date_impressions",
            "owed AS shortfall_full_contract_impressions",
            "round(owed * impression_price, 6) AS revenue_at_risk_usd",
        )
    )
