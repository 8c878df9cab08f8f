"""Replay stored feeds as file streams for backfills."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flightbook.functions.sql_text import is_in
from flightbook.incremental.batches import DEFAULT_BATCHES, with_batch_number
from flightbook.operators.joins import aggregate_by_keys
from flightbook.sources.csv_files import write_export
from flightbook.sources.folders import Folder
from flightbook.sources.scratch import scratch_folder
from flightbook.streaming.runner import read_parquet_stream, read_text_stream
from flightbook.warehouse.book import Book


class Replay:
    """Replays an input folder's tables as file streams of about `num_batches` batches each.

    Each run writes only the rows that earlier runs have not landed in the same output, so a table
    may grow between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        output: str | None,
        num_batches: int = DEFAULT_BATCHES,
    ):
        self.spark = spark
        self.book = Book.from_folder(spark, folder)
        self.output = output or scratch_folder(spark, "replay")
        self.batches = num_batches

    def feed(self, table: str) -> DataFrame:
        """Stream a table with its declared schema. The table must have a `received_at` column."""
        df = self.book[table]
        landing_dir = f"{self.output}/landing/{table}"
        if Folder(self.spark, landing_dir).count("landed-*"):
            reader = self.spark.read.schema(df.schema).option(
                "recursiveFileLookup", True
            )
            df = df.exceptAll(reader.parquet(f"{landing_dir}/landed-*"))
        with self._landing(landing_dir) as staging_dir:
            with_batch_number(df, self.batches).write.partitionBy("batch").parquet(
                staging_dir
            )
        files_per_batch = self._files_per_batch(landing_dir, "landed-*/*/part-*")
        return read_parquet_stream(
            self.spark, f"{landing_dir}/landed-*", table, files_per_batch
        )

    def csv_files(self, entity: str) -> DataFrame:
        """Stream the lines of an entity's export files. Files may be appended to between runs."""
        lines_df = self.book["extract_lines"].filter(is_in("entity", [entity]))
        landing_dir = f"{self.output}/landing/{entity}"
        if Folder(self.spark, landing_dir).count("landed-*"):
            offsets_df = _get_max_line_numbers(
                self.spark.read.parquet(f"{landing_dir}/landed-*/last_lines")
            )
            joined_df = lines_df.join(
                offsets_df.toDF("file_name", "reached"), "file_name", "left"
            )
            lines_df = joined_df.filter("reached IS NULL OR line_no > reached")
        with self._landing(landing_dir) as staging_dir:
            write_export(lines_df, f"{staging_dir}/files")
            _get_max_line_numbers(lines_df).write.parquet(f"{staging_dir}/last_lines")
        files_per_batch = self._files_per_batch(
            landing_dir, "landed-*/files/*/*/*/part-*"
        )
        return read_text_stream(
            self.spark, f"{landing_dir}/landed-*/files", files_per_batch
        )

    @contextmanager
    def _landing(self, landing_dir: str) -> Iterator[str]:
        """Yield a staging directory, renamed on success so streams never see partial writes."""
        run_id = uuid4().hex
        yield f"{landing_dir}/draft-{run_id}"
        Folder(self.spark, landing_dir).rename(f"draft-{run_id}", f"landed-{run_id}")

    def _files_per_batch(self, landing_dir: str, file_glob: str) -> int:
        return math.ceil(
            max(Folder(self.spark, landing_dir).count(file_glob), 1) / self.batches
        )


def _get_max_line_numbers(lines_df: DataFrame) -> DataFrame:
    return aggregate_by_keys(lines_df, ["file_name"], "max(line_no) AS line_no")
