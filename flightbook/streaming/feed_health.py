"""Hourly health metrics for the delivery feed."""

from pyspark.sql import DataFrame, SparkSession

from flightbook.functions.sql_text import exprs
from flightbook.incremental.batches import Span
from flightbook.operators.joins import build_key_set
from flightbook.quality.defects import DEFECTS, join_line_item_terms
from flightbook.sources.versioned import VersionedTable

LATE_AFTER_DAYS = 2

# Computed from epoch seconds, so results do not depend on the session time zone.
_UTC_HOUR = "timestamp_seconds(floor(unix_seconds(received_at) / 3600) * 3600)"
_UTC_DAY = "floor(unix_seconds(received_at) / 86400)"

_ISSUE_CONDITIONS = {
    "late": f"{_UTC_DAY} - unix_date(event_date_local) > {LATE_AFTER_DAYS}",
    **{
        name: DEFECTS[name]
        for name in (
            "negative_impressions",
            "clicks_over_impressions",
            "month_drift",
            "unmapped",
        )
    },
}
_COUNT_COLUMNS = ("messages", "redeliveries", *_ISSUE_CONDITIONS)


class FeedHealth:
    """Counts messages, redeliveries and defects by the hour in which they were received.

    `sightings` stores each message's contribution to the hourly counts, per batch. A redelivery is
    an exact duplicate, so the original is in the same month partition.
    """

    def __init__(self, spark: SparkSession, path: str, line_items: DataFrame):
        self.path = path
        self.line_items = line_items
        hourly_schema = "hour_start timestamp, " + ", ".join(
            f"{name} bigint" for name in _COUNT_COLUMNS
        )
        self.hours = VersionedTable(spark, f"{path}/hours").create_if_missing(
            hourly_schema
        )
        self.sightings = VersionedTable(spark, f"{path}/sightings", "reporting_month")
        self.sightings.create_if_missing(
            f"message_id bigint, reporting_month string, {hourly_schema}"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.sightings.has_batch(batch_id):
            self.sightings.append(self._sighted(batch_df), batch_id)
        if not self.hours.has_batch(batch_id):
            new_counts_df = self.sightings.read_last_write().selectExpr(
                "hour_start", *_COUNT_COLUMNS
            )
            sum_exprs = exprs(*(f"sum({name}) AS {name}" for name in _COUNT_COLUMNS))
            self.hours.replace(
                self.read().union(new_counts_df).groupBy("hour_start").agg(*sum_exprs),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self.hours.read()

    def _sighted(self, batch_df: DataFrame) -> DataFrame:
        seen_ids_df = (
            self.sightings.read(Span.of(batch_df).months)
            .filter("messages = 1")
            .join(build_key_set(batch_df, "message_id"), "message_id", "left_semi")
            .selectExpr("message_id", "true AS was_seen")
        )
        deduplicated_df = batch_df.groupBy(*batch_df.columns).agg(
            *exprs("count(*) AS copies")
        )
        messages_df = deduplicated_df.join(seen_ids_df, "message_id", "left")
        return join_line_item_terms(messages_df, self.line_items).selectExpr(
            "message_id",
            "reporting_month",
            f"{_UTC_HOUR} AS hour_start",
            "bigint(was_seen IS NULL) AS messages",
            "copies - messages AS redeliveries",
            *(
                f"IF({condition}, messages, 0) AS {name}"
                for name, condition in _ISSUE_CONDITIONS.items()
            ),
        )
