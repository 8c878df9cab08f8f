"""Readers for the input tables."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightbook.session import limit_task_size
from flightbook.sources.folders import Folder
from flightbook.sources.schemas import SCHEMAS, get_schema_ddl


def table_path(folder: str, table_name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or directory."""
    return f"{folder}/{table_name}.parquet"


def read_table_at(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read an input table from a path. For delivery, the largest, also cap the session's task size."""
    if table_name == "delivery_daily":
        limit_task_size(spark, Folder(spark, path).size())
    return spark.read.schema(get_schema_ddl(table_name)).parquet(path)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema instead of inferring one."""
    return read_table_at(spark, table_path(folder, table_name), table_name)


class InputFolder(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames for an input directory, loaded on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table_name: str) -> DataFrame:
        if table_name not in self._opened:
            self._opened[table_name] = read_table(self._spark, self._folder, table_name)
        return self._opened[table_name]

    def __contains__(self, table_name: object) -> bool:
        return table_name in SCHEMAS

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and needs no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
