"""Streaming deduplication of delivery rows."""

from pyspark.sql import DataFrame, SparkSession

from flightbook.functions.pricing import REPORTING_MONTH
from flightbook.functions.sql_text import exprs
from flightbook.incremental.batches import Span
from flightbook.operators.joins import prefilter_by_keys
from flightbook.sources.schemas import (
    DELIVERY_COLUMNS,
    DELIVERY_DAY_KEYS,
    get_schema_ddl,
)
from flightbook.sources.versioned import VersionedTable
from flightbook.streaming.history import DeliveryHistory


class DeliveryDeduplicator:
    """Appends each distinct delivery row once, unless the stored history already has it."""

    def __init__(self, spark: SparkSession, path: str, history_df: DataFrame):
        self.path = path
        self.history = DeliveryHistory(spark, f"{path}/history", history_df)
        self.rows = VersionedTable(
            spark, f"{path}/rows", "reporting_month"
        ).create_if_missing(
            f"{get_schema_ddl('delivery_daily')}, reporting_month string"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.rows.has_batch(batch_id):
            return
        span = Span.of(batch_df)
        streamed_df = (
            self.rows.read(span.months).filter(span.dates).drop("reporting_month")
        )
        existing_df = prefilter_by_keys(
            streamed_df.unionByName(self.history.read(span)),
            batch_df,
            *DELIVERY_DAY_KEYS,
        )
        new_df = (
            batch_df.selectExpr(*DELIVERY_COLUMNS, "true AS is_new")
            .union(existing_df.selectExpr(*DELIVERY_COLUMNS, "false"))
            .groupBy(*DELIVERY_COLUMNS)
            .agg(*exprs("every(is_new) AS is_new"))
            .filter("is_new")
            .selectExpr(*DELIVERY_COLUMNS, f"{REPORTING_MONTH} AS reporting_month")
        )
        self.rows.append(new_df, batch_id)

    def read(self) -> DataFrame:
        return self.rows.read().drop("reporting_month")
