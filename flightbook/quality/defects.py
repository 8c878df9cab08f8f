"""Data quality metrics for known defects in the delivery and billing sources."""

from pyspark.sql import DataFrame

from flightbook.functions.decimals import round_to_cents, exact_total, rounded_total
from flightbook.functions.periods import is_month
from flightbook.functions.pricing import REPORTING_MONTH
from flightbook.functions.sql_text import exprs
from flightbook.operators.delivery import deduplicate_with_counts
from flightbook.warehouse.book import Book

# Predicates on delivery rows enriched with `reporting_month` and line item terms. `is_booked` is
# null for an unknown line item ID. A row is counted under every defect it matches.
DEFECTS = {
    "negative_impressions": "impressions < 0",
    "clicks_over_impressions": "clicks > impressions",
    "null_measures": "impressions IS NULL OR clicks IS NULL OR media_cost_usd IS NULL",
    "null_billing_month": "billing_month IS NULL",
    "month_drift": "billing_month <> reporting_month",
    "unmapped": "is_booked IS NULL",
    "no_campaign": "is_booked AND campaign_id IS NULL",
    "out_of_flight": "event_date_local < flight_start OR event_date_local > flight_end",
}


def join_line_item_terms(delivery_df: DataFrame, line_items_df: DataFrame) -> DataFrame:
    """Left join delivery to line items and add the columns required by `DEFECTS`."""
    terms_df = line_items_df.selectExpr("*", "true AS is_booked")
    return delivery_df.join(terms_df, "line_item_id", "left").selectExpr(
        "*", f"{REPORTING_MONTH} AS reporting_month"
    )


def count_defects_by_month(book: Book) -> DataFrame:
    """Count source rows, duplicates and distinct rows with each defect per delivery month."""
    return (
        book.by_line_item(
            lambda partition: join_line_item_terms(
                deduplicate_with_counts(partition["delivery_daily"]),
                partition.lookup(partition["line_items"]),
            )
        )
        .groupBy("reporting_month")
        .agg(
            *exprs(
                "sum(copies) AS source_rows",
                "sum(copies) - count(*) AS repeated_rows",
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in DEFECTS.items()
                ),
            )
        )
    )


def delivery_without_contract(book: Book) -> DataFrame:
    """Aggregate volume and cost per line item ID with no contract. These rows earn no revenue."""
    return (
        book["delivery_daily"]
        .join(book.lookup(book["line_items"]), "line_item_id", "left_anti")
        .distinct()
        .groupBy("line_item_id")
        .agg(
            *exprs(
                "count(*) AS delivery_rows",
                "min(event_date_local) AS first_date",
                "max(event_date_local) AS last_date",
                "sum(impressions) AS impressions",
                f"{rounded_total('media_cost_usd')} AS media_cost_usd",
            )
        )
    )


def find_suspect_adjustments(book: Book) -> DataFrame:
    """Return campaign months whose adjustments need review before invoicing.

    `finding` is the first rule that matches. Adjustments have no primary key, so the warehouse
    cannot deduplicate them; `repeated_usd` is the amount added by duplicates after the first
    occurrence. Net revenue is null for a month without delivery.
    """
    keys = ["campaign_id", "billing_month"]
    adjustments_df = (
        book["billing_adjustments"]
        .groupBy(*keys, "adjustment_usd", "reason")
        .agg(*exprs("count(*) AS copies"))
        .groupBy(*keys)
        .agg(
            *exprs(
                "sum(copies) AS adjustment_rows",
                f"{round_to_cents('sum(adjustment_usd * copies)')} AS adjustments_usd",
                f"{round_to_cents('sum(adjustment_usd * (copies - 1))')} AS repeated_usd",
                "max(copies) > 1 AS has_repeats",
            )
        )
    )
    revenue_df = (
        book.select(
            "fct_delivery_daily", "campaign_id", "reporting_month", "net_revenue_usd"
        )
        .toDF(*keys, "net")
        .groupBy(*keys)
        .agg(*exprs(f"{exact_total('net')} AS net"))
    )
    campaigns_df = book["campaigns"].selectExpr("campaign_id", "true AS is_known")
    return (
        adjustments_df.join(revenue_df, keys, "left")
        .join(campaigns_df, "campaign_id", "left")
        .selectExpr(
            "* EXCEPT (has_repeats, net, is_known)",
            f"{round_to_cents('net')} AS net_revenue_usd",
            f"""CASE
                WHEN is_known IS NULL THEN 'unknown_campaign'
                WHEN NOT {is_month("billing_month")} THEN 'malformed_month'
                WHEN has_repeats THEN 'repeated_entry'
                WHEN net IS NULL THEN 'no_delivery'
                WHEN adjustments_usd < least(-net, 0) THEN 'credit_exceeds_revenue'
            END AS finding""",
        )
        .filter("finding IS NOT NULL")
    )
