"""Store parsed lines, separating valid records from quarantined ones."""

from pyspark.sql import DataFrame, SparkSession

from flightbook.sources.catalog import Layer
from flightbook.sources.folders import Folder
from flightbook.sources.schemas import SCHEMAS
from flightbook.sources.versioned import VersionedTable

_QUARANTINE_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
    "fault": "string",
    "fault_column": "string",
}


def _add_load_outcome(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "* EXCEPT (line_text)",
        "IF(fault IS NULL, NULL, line_text) AS line_text",
        "decode(fault, NULL, 'accepted', 'skipped', 'skipped', 'rejected') AS outcome",
    )


class Intake:
    """The ingestion table for one entity, partitioned by load outcome.

    Accepted, rejected and skipped lines are written together, so each line is parsed once and the
    accepted records are always consistent with the quarantine.
    """

    def __init__(self, spark: SparkSession, folder: str, entity: str):
        self.entity = entity
        self.table = VersionedTable(spark, f"{folder}/{entity}", partition_by="outcome")

    def replace(self, records: DataFrame) -> "Intake":
        self.table.replace(_add_load_outcome(records))
        return self

    def append(self, records: DataFrame, batch_id: int) -> None:
        self.table.append(_add_load_outcome(records), batch_id)

    def create_if_missing(self) -> "Intake":
        """Create an empty table with the entity's typed schema if it does not already exist."""
        columns = {**_QUARANTINE_COLUMNS, **SCHEMAS[self.entity], "outcome": "string"}
        self.table.create_if_missing(", ".join(map(" ".join, columns.items())))
        return self

    def records(self) -> DataFrame:
        """Return the accepted records with the entity's schema columns."""
        return self.table.read(["accepted"]).selectExpr(*SCHEMAS[self.entity])

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source location and rejection reason."""
        return self.table.read(["rejected"]).selectExpr(*_QUARANTINE_COLUMNS)

    def path_of(self, outcome: str) -> str:
        """Return an outcome's partition path after a `replace`, creating it empty if missing."""
        write_dir = self.table.current().write
        folder = Folder(
            self.table.spark, f"{self.table.path}/{write_dir}/outcome={outcome}"
        )
        folder.create()
        return folder.path

    def register_quarantine(self, layer: Layer, table_name: str) -> None:
        schema_ddl = ", ".join(map(" ".join, _QUARANTINE_COLUMNS.items()))
        layer.put_table(
            table_name,
            schema_ddl,
            self.path_of("rejected"),
            f"Rejected {self.entity} lines.",
        )
