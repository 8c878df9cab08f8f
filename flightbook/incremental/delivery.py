"""Incrementally merge new, late-arriving and restated reports into the stored revenue fact."""

from pyspark.sql import DataFrame, SparkSession

from flightbook.incremental.batches import Span
from flightbook.operators.delivery import price_delivery
from flightbook.operators.restatements import (
    REPORT_COLUMNS,
    get_latest_reports,
    get_reported_days,
)
from flightbook.sources.schemas import DELIVERY_COLUMNS, DELIVERY_DAY_KEYS
from flightbook.sources.versioned import VersionedTable
from flightbook.warehouse.book import Book

_FACT_COLUMNS = (
    *DELIVERY_COLUMNS,
    "campaign_id",
    "reporting_month",
    "revenue_basis",
    "gross_revenue_usd",
    "discount_usd",
    "net_revenue_usd",
)


class MergedDelivery:
    """Priced delivery partitioned by month, with the source report's `received_at` on each row.

    Conflicts between reports are resolved by this timestamp, so merges are idempotent and batches
    can arrive out of order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, partition_by="reporting_month")

    def start_from(self, book: Book) -> "MergedDelivery":
        """Initialize the table from the book's delivery fact if it does not already exist."""
        if not self.table.exists():
            fact = book.select("fct_delivery_daily", *_FACT_COLUMNS)
            self.table.replace(fact.selectExpr("*", "timestamp(NULL) AS received_at"))
        return self

    def merge(self, reports: DataFrame, line_items: DataFrame) -> None:
        """Merge a batch in a single commit, overwriting only the affected month partitions."""
        months = Span.of(reports).months
        if not months:
            return
        existing = self.table.read(months)
        batch_keys = get_reported_days(reports)
        matched = existing.filter("received_at IS NOT NULL").join(
            batch_keys, DELIVERY_DAY_KEYS, "left_semi"
        )
        candidates = reports.selectExpr(*REPORT_COLUMNS).union(
            matched.selectExpr(*REPORT_COLUMNS)
        )
        upserts = price_delivery(get_latest_reports(candidates), line_items).selectExpr(
            *existing.columns
        )
        unchanged = existing.join(batch_keys, DELIVERY_DAY_KEYS, "left_anti")
        self.table.replace_partitions(upserts.unionByName(unchanged), months)
