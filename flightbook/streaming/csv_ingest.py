"""Streaming ingestion of CSV files."""

from pyspark.sql import DataFrame, SparkSession

from flightbook.ingest.intake import Intake
from flightbook.ingest.parsing import split_records, cast_records
from flightbook.sources.csv_files import number_lines


class CsvIngest:
    """Appends an entity's typed records to a table and quarantines its rejected lines."""

    def __init__(self, spark: SparkSession, path: str, entity: str):
        self.path = path
        self.intake = Intake(spark, path, entity).create_if_missing()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.intake.table.has_batch(batch_id):
            entity = self.intake.entity
            records_df = split_records(number_lines(batch_df, entity), entity)
            self.intake.append(cast_records(records_df, entity), batch_id)

    def read(self) -> DataFrame:
        return self.intake.records()
