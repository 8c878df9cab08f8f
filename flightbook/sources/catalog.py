"""Register tables and views in the Spark catalog so they can be queried with SQL."""

from collections.abc import Mapping
from threading import Lock

from pyspark.sql import SparkSession

from flightbook.functions.sql_text import literal
from flightbook.sources.folders import Folder

# Replacing a catalog entry takes several statements, which must not interleave across threads.
_CATALOG_LOCK = Lock()


class Layer:
    """A catalog schema, such as `raw` or `mart`, created on first use."""

    def __init__(self, spark: SparkSession, name: str, warehouse_path: str):
        self.spark = spark
        self.name = name
        location = Folder(spark, f"{warehouse_path}/{name}").path
        with _CATALOG_LOCK:
            spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {literal(location)}"
            )

    def put_table(
        self,
        table_name: str,
        schema_ddl: str,
        path: str,
        description: str,
        partition_by: str | None = None,
        partition_paths: Mapping[str, str] | None = None,
    ) -> None:
        """Create or replace an external table over existing Parquet files. No files are deleted.

        `partition_paths` maps each partition value to its path. A partitioned table is built under
        a staging name and then renamed, so readers never see it without its partitions.
        """
        target_name = f"{self.name}.{table_name}"
        staging_name = f"{self.name}.{table_name}_draft"
        definition = (
            f"({schema_ddl}) USING parquet COMMENT {literal(description)}"
            f" LOCATION {literal(Folder(self.spark, path).path)}"
        )
        if partition_by is None:
            statements = [
                f"DROP TABLE IF EXISTS {target_name}",
                f"CREATE TABLE {target_name} {definition}",
            ]
        else:
            partition_specs = " ".join(
                f"PARTITION ({partition_by} = {literal(value)}) LOCATION {literal(location)}"
                for value, location in (partition_paths or {}).items()
            )
            statements = [
                f"DROP TABLE IF EXISTS {staging_name}",
                f"CREATE TABLE {staging_name} {definition} PARTITIONED BY ({partition_by})",
                *(
                    [f"ALTER TABLE {staging_name} ADD {partition_specs}"]
                    if partition_paths
                    else []
                ),
                f"DROP TABLE IF EXISTS {target_name}",
                f"ALTER TABLE {staging_name} RENAME TO {target_name}",
            ]
        with _CATALOG_LOCK:
            for qualified_name in (target_name, staging_name):
                self._require_not_managed(qualified_name)
            for statement in statements:
                self.spark.sql(statement)

    def put_view(self, view_name: str, query: str, description: str) -> None:
        qualified_name = f"{self.name}.{view_name}"
        comment = literal(description)
        with _CATALOG_LOCK:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {qualified_name} COMMENT {comment} AS {query}"
            )

    def _require_not_managed(self, qualified_name: str) -> None:
        """A managed table is somebody else's, and dropping it would delete its files."""
        catalog = self.spark.catalog
        if (
            catalog.tableExists(qualified_name)
            and catalog.getTable(qualified_name).tableType == "MANAGED"
        ):
            raise FileExistsError(
                f"the name {qualified_name} is taken by a managed table"
            )
