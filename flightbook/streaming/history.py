"""Delivery history, partitioned and sorted so each batch reads only the dates it needs."""

from pyspark.sql import DataFrame, SparkSession

from flightbook.functions.pricing import REPORTING_MONTH
from flightbook.incremental.batches import Span
from flightbook.sources.versioned import VersionedTable

# Measures are trailing sort keys, so even rows for one line item and day can span many files.
_SORT_COLUMNS = (
    "reporting_month",
    "event_date_local",
    "line_item_id",
    "impressions",
    "media_cost_usd",
)


class DeliveryHistory:
    """Deduplicated delivery rows, written once, partitioned by month and sorted by date and ID."""

    def __init__(self, spark: SparkSession, path: str, delivery_df: DataFrame):
        self.table = VersionedTable(spark, path, "reporting_month")
        if not self.table.exists():
            deduplicated_df = delivery_df.distinct().selectExpr(
                "*", f"{REPORTING_MONTH} AS reporting_month"
            )
            self.table.replace(deduplicated_df.orderBy(*_SORT_COLUMNS))

    def read(self, span: Span | None = None) -> DataFrame:
        history_df = (
            self.table.read(span.months).filter(span.dates)
            if span
            else self.table.read()
        )
        return history_df.drop("reporting_month")
