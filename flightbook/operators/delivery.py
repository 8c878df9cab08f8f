"""Deduplicate, aggregate and price delivery rows."""

from pyspark.sql import DataFrame

from flightbook.functions.pricing import DISCOUNT_RATE, PRICE_COLUMNS, REVENUE_COLUMNS
from flightbook.functions.sql_text import exprs
from flightbook.sources.schemas import DELIVERY_COLUMNS, DELIVERY_DAY_KEYS


def deduplicate_with_counts(delivery: DataFrame) -> DataFrame:
    """Return each distinct delivery row with its occurrence count in `copies`.

    Rows for the same day are all kept if they differ in any column. Grouping on all columns spreads
    a hot line item across partitions, and partial aggregation merges duplicates before the shuffle.
    """
    return delivery.groupBy(*DELIVERY_COLUMNS).agg(*exprs("count(*) AS copies"))


def sum_daily_impressions(delivery: DataFrame) -> DataFrame:
    """Sum impressions per line item and day over distinct rows with non-null impressions.

    The output has at most one row per line item and calendar day, so it is safe to window or
    collect by line item downstream.
    """
    return (
        delivery.filter("impressions IS NOT NULL")
        .distinct()
        .groupBy(*DELIVERY_DAY_KEYS)
        .agg(*exprs("sum(impressions) AS impressions"))
    )


def normalize_contract_terms(line_items: DataFrame) -> DataFrame:
    """Add `discount_rate` (the discount as a fraction) and `PRICE_COLUMNS` to line items."""
    return line_items.selectExpr(
        "*", f"{DISCOUNT_RATE} AS discount_rate", *PRICE_COLUMNS
    )


def price_delivery(delivery: DataFrame, line_items: DataFrame) -> DataFrame:
    """Add contract terms and revenue to delivery. Unmatched rows are kept with null revenue."""
    terms = normalize_contract_terms(line_items)
    return delivery.join(terms, "line_item_id", "left").selectExpr(
        "*", *REVENUE_COLUMNS
    )
