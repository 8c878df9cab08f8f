"""Alerts for delivery messages whose contract record is overdue."""

from pyspark.sql import DataFrame, SparkSession

from flightbook.operators.joins import build_key_set, aggregate_by_keys
from flightbook.operators.stacking import union_by_name
from flightbook.sources.scratch import materialize_with_metric
from flightbook.sources.versioned import VersionedTable

GRACE_HOURS = 24

_MAPPING_DELAY_MICROS = "unix_micros(mapped_at) - unix_micros(received_at)"
_IS_OVERDUE = (
    f"mapped_at IS NULL OR {_MAPPING_DELAY_MICROS} > {GRACE_HOURS * 3600 * 10**6}"
)
_ALERT_AGGREGATES = (
    "sum(overdue_messages) AS overdue_messages",
    "min(first_received_at) AS first_received_at",
    "max(last_received_at) AS last_received_at",
    "min(mapped_at) AS mapped_at",
)


def _utc_day(timestamp_expr: str) -> str:
    return f"string(date_from_unix_date(int(floor(unix_seconds({timestamp_expr}) / 86400))))"


def union_event_streams(feed_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Union the delivery and contract streams. Contract records have a null `message_id`."""
    messages_df = feed_df.select("line_item_id", "received_at", "message_id")
    return messages_df.union(
        updates_df.selectExpr("line_item_id", "received_at", "NULL")
    )


class UnmappedAlerts:
    """Maintains one alert per unmapped line item with no contract within a day of its delivery.

    Either stream may lag the other, and a late contract record can retract an alert. Messages for
    unmapped IDs are therefore stored, partitioned by received date, alongside running totals per
    ID. Each batch adds its new messages to the totals. Earlier messages are reprocessed only when
    a batch contains the earliest contract record for an ID that already has an alert.
    """

    def __init__(self, spark: SparkSession, path: str, line_items: DataFrame):
        self.path = path
        self.line_items = line_items
        self.messages = VersionedTable(
            spark, f"{path}/messages", "day"
        ).create_if_missing(
            "line_item_id string, received_at timestamp, message_id bigint, day string"
        )
        self.tallies = VersionedTable(spark, f"{path}/tallies").create_if_missing(
            "line_item_id string, overdue_messages bigint, first_received_at timestamp,"
            " last_received_at timestamp, mapped_at timestamp"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        unmapped_df = batch_df.join(self.line_items, "line_item_id", "left_anti")
        if not self.messages.has_batch(batch_id):
            self.messages.append(
                self._unseen(unmapped_df.filter("message_id IS NOT NULL")), batch_id
            )
        if not self.tallies.has_batch(batch_id):
            self.tallies.replace(
                self._tallied(unmapped_df.filter("message_id IS NULL")), batch_id
            )

    def read(self) -> DataFrame:
        return self.tallies.read().filter("overdue_messages > 0")

    def _unseen(self, messages_df: DataFrame) -> DataFrame:
        """Deduplicate messages within the batch and against those already stored.

        A redelivery is an exact duplicate, so the original is in the same day partition.
        """
        dated_df = messages_df.distinct().selectExpr(
            "*", f"{_utc_day('received_at')} AS day"
        )
        incoming_df, days = materialize_with_metric(
            dated_df, "alerts", "collect_set(day)"
        )
        existing_df = self.messages.read(list(days))
        return incoming_df.join(existing_df, "message_id", "left_anti").selectExpr(
            *incoming_df.columns
        )

    def _tallied(self, contracts_df: DataFrame) -> DataFrame:
        previous_df = self.tallies.read().selectExpr("*", "mapped_at AS was_mapped_at")
        combined_df = union_by_name(
            [
                previous_df,
                contracts_df.selectExpr("line_item_id", "received_at AS mapped_at"),
            ]
        )
        recompute_condition = (
            "sum(overdue_messages) > 0 AND NOT min(mapped_at) <=> min(was_mapped_at)"
        )
        state_df, (start_day, end_day) = materialize_with_metric(
            aggregate_by_keys(
                combined_df,
                ["line_item_id"],
                *_ALERT_AGGREGATES,
                f"({recompute_condition}) IS TRUE AS is_moved",
            ),
            "alerts",
            f"""array(
                min(IF(is_moved, {_utc_day("first_received_at")}, NULL)),
                max(IF(is_moved, {_utc_day("least(last_received_at, mapped_at)")}, NULL)))""",
        )
        affected_days = [
            day
            for day in self.messages.current().partitions
            if start_day and start_day <= day <= end_day
        ]
        changed_mappings_df = state_df.filter("is_moved").select(
            "line_item_id", "mapped_at"
        )
        overdue_df = (
            self.messages.read(affected_days)
            .join(
                build_key_set(changed_mappings_df, "line_item_id"),
                "line_item_id",
                "left_semi",
            )
            .unionByName(self.messages.read_last_write())
            .distinct()
            .join(state_df.select("line_item_id", "mapped_at"), "line_item_id", "left")
            .filter(_IS_OVERDUE)
            .selectExpr(
                "line_item_id",
                "1 AS overdue_messages",
                "received_at AS first_received_at",
                "received_at AS last_received_at",
            )
        )
        partial_aggregates = [
            state_df.filter("NOT is_moved"),
            changed_mappings_df,
            overdue_df,
        ]
        return aggregate_by_keys(
            union_by_name(partial_aggregates), ["line_item_id"], *_ALERT_AGGREGATES
        )
