"""Reconcile reports built from the marts against the same reports built from source tables."""

from functools import partial

from pyspark.sql import DataFrame

from flightbook.functions.decimals import round_to_cents, exact_total
from flightbook.functions.periods import Quarter
from flightbook.functions.sql_text import exprs, literal
from flightbook.reports import from_sources, revenue, risk
from flightbook.session import run_concurrently
from flightbook.warehouse.book import Book


def compare_reports(
    report_name: str, mart_df: DataFrame, raw_df: DataFrame, amount_expr: str
) -> DataFrame:
    """Return a one-row summary of row counts, unmatched rows and the difference in an amount."""
    combined_df = mart_df.selectExpr("*", "1 AS in_mart", "0 AS in_raw").union(
        raw_df.selectExpr("*", "0", "1")
    )
    return (
        combined_df.groupBy(*mart_df.columns)
        .agg(*exprs("sum(in_mart) AS in_mart", "sum(in_raw) AS in_raw"))
        .selectExpr(
            f"{literal(report_name)} AS report",
            "coalesce(sum(in_mart), 0) AS mart_rows",
            "coalesce(sum(in_raw), 0) AS raw_rows",
            "coalesce(sum(in_mart) FILTER (WHERE in_raw = 0), 0) AS only_in_mart",
            "coalesce(sum(in_raw) FILTER (WHERE in_mart = 0), 0) AS only_in_raw",
            f"{round_to_cents(exact_total(f'({amount_expr}) * (in_mart - in_raw)'))} AS gap_usd",
        )
        .selectExpr("*", "only_in_mart + only_in_raw = 0 AS ties")
    )


def tie_out(book: Book, quarter: Quarter) -> DataFrame:
    """Reconcile the revenue and risk reports.

    Risk must match exactly. Revenue may differ because the marts recognise flat fees only on days
    with delivery, round discounts daily, and resolve brands only one level up the hierarchy. Each
    side deduplicates delivery once, independently of the other.
    """
    mart_book, source_tables = run_concurrently(
        book.spark,
        [book.deduplicated, partial(from_sources.with_distinct_delivery, book)],
    )
    revenue_diff_df = compare_reports(
        "revenue",
        revenue.revenue_by_brand(mart_book, quarter),
        from_sources.revenue_by_brand(source_tables, quarter),
        "IF(total_level = 2, billed_revenue_usd, NULL)",
    )
    risk_diff_df = compare_reports(
        "risk",
        risk.delivery_risk(mart_book),
        from_sources.delivery_risk(source_tables, book.as_of),
        "revenue_at_risk_usd",
    )
    return revenue_diff_df.union(risk_diff_df)
