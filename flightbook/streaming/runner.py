"""Read file streams and write them to a sink."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from flightbook.sources.csv_files import with_split_metadata
from flightbook.sources.schemas import get_schema_ddl


class Sink(Protocol):
    """A `foreachBatch` sink that stores its tables under one directory."""

    path: str

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Must be idempotent when the latest batch is retried."""

    def read(self) -> DataFrame:
        """Return the current result."""


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in a landing directory using the table's declared schema."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(get_schema_ddl(table))
        .parquet(landing_dir)
    )


def read_text_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the CSV files in a landing directory as raw lines."""
    return with_split_metadata(
        _create_stream_reader(spark, files_per_batch).text(landing_dir)
    )


def start(
    stream_df: DataFrame, sink: Sink, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query into a sink, triggered at `interval` or else with `availableNow`.

    The checkpoint is stored with the sink's tables because their batch ids must stay in sync.
    """
    writer = stream_df.writeStream.foreachBatch(sink.apply)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{sink.path}/_checkpoint").start()


def process_available(stream_df: DataFrame, sink: Sink) -> DataFrame:
    """Process all data that has arrived since the last run and return the sink's result."""
    query = start(stream_df, sink)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return sink.read()
