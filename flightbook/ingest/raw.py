"""Load an export folder into five raw tables with string columns."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightbook.functions.sql_text import exprs, literal
from flightbook.ingest.intake import Intake
from flightbook.ingest.parsing import split_records
from flightbook.operators.stacking import union_by_name
from flightbook.session import run_concurrently, session_setting
from flightbook.sources.catalog import Layer
from flightbook.sources.csv_files import read_export
from flightbook.sources.schemas import ENTITIES, SCHEMAS


def load_raw(spark: SparkSession, export_path: str, output: str) -> list[Intake]:
    """Overwrite the tables in the `raw` schema with an export's unmodified records.

    Malformed lines go to the `quarantine` schema. Each table is fully overwritten, so reruns do not
    create duplicates.
    """
    raw = Layer(spark, "raw", output)
    quarantine = Layer(spark, "quarantine", output)

    def load_entity(entity: str) -> Intake:
        records = split_records(read_export(spark, export_path, entity), entity)
        intake = Intake(spark, f"{output}/raw", entity).replace(records)
        schema_ddl = ", ".join(f"{name} string" for name in SCHEMAS[entity])
        raw.put_table(
            entity,
            schema_ddl,
            intake.path_of("accepted"),
            f"The {entity} export as text.",
        )
        intake.register_quarantine(quarantine, f"raw_{entity}")
        return intake

    # Line numbering requires stable file splits, even when executors are added or removed.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with session_setting(spark, "spark.sql.files.minPartitionNum", parallelism):
        return run_concurrently(
            spark, [partial(load_entity, entity) for entity in ENTITIES]
        )


def reconcile_line_counts(intakes: Iterable[Intake]) -> DataFrame:
    """Count each file's total, skipped, malformed and loaded lines, and the null fields loaded."""
    line_dfs = [
        intake.table.read().selectExpr(
            "file_name",
            f"{literal(intake.entity)} AS entity",
            "outcome",
            " + ".join(f"int({name} IS NULL)" for name in SCHEMAS[intake.entity])
            + " AS nulls",
        )
        for intake in intakes
    ]
    return (
        union_by_name(line_dfs)
        .groupBy("file_name", "entity")
        .agg(
            *exprs(
                "count(*) AS line_count",
                "count_if(outcome = 'skipped') AS skipped",
                "count_if(outcome = 'rejected') AS malformed",
                "count_if(outcome = 'accepted') AS loaded",
                "sum(IF(outcome = 'accepted', nulls, 0)) AS null_fields",
            )
        )
    )
