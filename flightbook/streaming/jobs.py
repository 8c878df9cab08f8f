"""Backfills that replay an input directory's stored feeds through the streaming jobs.

Each job writes its feed as files under `output` (by default a new scratch directory), processes
them in several micro-batches, and returns the resulting table. Rerunning with the same output
resumes the job. To consume a live landing directory, use the sinks with `runner.start`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightbook.functions.decimals import rounded_total
from flightbook.functions.sql_text import exprs
from flightbook.streaming.alerts import UnmappedAlerts, union_event_streams
from flightbook.streaming.csv_ingest import CsvIngest
from flightbook.streaming.feed_health import FeedHealth
from flightbook.streaming.new_rows import DeliveryDeduplicator
from flightbook.streaming.pacing import LivePacing
from flightbook.streaming.replay import Replay
from flightbook.streaming.revenue import LiveRevenue
from flightbook.streaming.runner import process_available

# The first month end after the cutoff of the delivery history.
LIVE_AS_OF = date(2026, 7, 31)


def stream_extract_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the export's delivery files incrementally and return daily totals.

    Valid records are cast and appended, rejected lines are quarantined, and no file is loaded
    twice.
    """
    replay = Replay(spark, folder, output)
    sink = CsvIngest(spark, replay.output, "delivery_daily")
    records_df = process_available(replay.csv_files("delivery_daily"), sink)
    return records_df.groupBy("event_date_local").agg(
        *exprs(
            "count(*) AS records",
            "count(DISTINCT line_item_id) AS line_items",
            "sum(impressions) AS impressions",
            "sum(clicks) AS clicks",
            f"{rounded_total('media_cost_usd')} AS media_cost_usd",
        )
    )


def stream_delivery_dedup(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the feed's delivery rows against the history and earlier messages.

    A row resent with a new message ID is dropped no matter how late it arrives.
    """
    replay = Replay(spark, folder, output)
    sink = DeliveryDeduplicator(spark, replay.output, replay.book["delivery_daily"])
    return process_available(replay.feed("delivery_feed"), sink)


def stream_revenue_by_campaign_month(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute revenue per campaign and month from the feed's latest reports.

    Totals are updated after every batch. Restating a day retracts its previously counted revenue.
    """
    replay = Replay(spark, folder, output)
    sink = LiveRevenue(spark, replay.output, replay.book["line_items"])
    return process_available(replay.feed("delivery_feed"), sink)


def stream_pacing(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = LIVE_AS_OF,
) -> DataFrame:
    """Compute pacing for every impression contract after applying the feed to the history.

    The table is updated after every batch, so under-delivering contracts are visible before the
    next warehouse build.
    """
    replay = Replay(spark, folder, output)
    line_items_df = replay.book["line_items"]
    history_df = replay.book["delivery_daily"]
    sink = LivePacing(spark, replay.output, line_items_df, history_df, as_of)
    return process_available(replay.feed("delivery_feed"), sink)


def stream_feed_health(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count the feed's redeliveries, late messages and source defects per hour.

    Each message is counted in its `received_at` hour, even if it is processed days later.
    """
    replay = Replay(spark, folder, output)
    sink = FeedHealth(spark, replay.output, replay.book["line_items"])
    return process_available(replay.feed("delivery_feed"), sink)


def stream_unmapped_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return alerts for unmapped line items with no contract record within a day of delivery.

    Either the delivery or the contract stream may lag, so an alert is retracted if a contract
    record received within the grace period is processed later.
    """
    replay = Replay(spark, folder, output)
    sink = UnmappedAlerts(spark, replay.output, replay.book["line_items"])
    return process_available(
        union_event_streams(
            replay.feed("delivery_feed"), replay.feed("line_item_updates")
        ),
        sink,
    )
