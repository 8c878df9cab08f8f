"""Convert a stream of restated delivery reports into additive deltas."""

from pyspark.sql import DataFrame, SparkSession

from flightbook.functions.pricing import REPORTING_MONTH
from flightbook.incremental.batches import Span
from flightbook.operators.restatements import compute_report_deltas
from flightbook.sources.schemas import get_schema_ddl
from flightbook.sources.versioned import VersionedTable
from flightbook.streaming.history import DeliveryHistory


class ReportLedger:
    """An append-only changelog of delivery row insertions (sign 1) and retractions (sign -1).

    `history` holds previously stored delivery, which stays valid until a report supersedes it.
    """

    def __init__(
        self, spark: SparkSession, path: str, history: DeliveryHistory | None = None
    ):
        self.history = history
        self.entries = VersionedTable(spark, path, "reporting_month").create_if_missing(
            f"{get_schema_ddl('delivery_daily')}, received_at timestamp, sign int, reporting_month string"
        )

    def post(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's deltas and return them. A retried batch returns the same deltas."""
        if not self.entries.has_batch(batch_id):
            span = Span.of(batch_df)
            existing_df = self.entries.read(span.months).filter("sign = 1")
            if self.history is not None:
                existing_df = existing_df.unionByName(
                    self.history.read(span), allowMissingColumns=True
                )
            deltas_df = compute_report_deltas(existing_df.filter(span.dates), batch_df)
            self.entries.append(
                deltas_df.selectExpr("*", f"{REPORTING_MONTH} AS reporting_month"),
                batch_id,
            )
        return self.entries.read_last_write().drop("reporting_month")

    def months_changed(self) -> list[str]:
        """Return the reporting months changed by the latest batch."""
        return self.entries.last_write().partitions
