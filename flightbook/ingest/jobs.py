"""Ingestion jobs for the CSV export stored in the input folder's `extract_lines` table.

Each job writes its tables to `output`, which defaults to a new scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from flightbook.ingest.parsing import (
    IS_KNOWN_ENTITY,
    get_rejected_lines,
    get_valid_records,
)
from flightbook.ingest.project import build_from_export
from flightbook.ingest.raw import reconcile_line_counts, load_raw
from flightbook.sources.csv_files import write_export
from flightbook.sources.scratch import scratch_folder, temporary_path
from flightbook.sources.tables import read_table
from flightbook.sources.versioned import VersionedTable
from flightbook.warehouse.audit import control_totals


def unpack_export(spark: SparkSession, folder: str) -> str:
    """Write the stored lines as CSV files, one folder per entity, and return the export path."""
    export_path = temporary_path(spark, "export")
    write_export(
        read_table(spark, folder, "extract_lines").filter(IS_KNOWN_ENTITY), export_path
    )
    return export_path


def raw_load(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load the export into the raw tables and reconcile each file's line counts.

    Values are stored as unmodified strings so that casting rules can change without a new export.
    Returns one row per file with its total, skipped, malformed and loaded line counts.
    """
    output = output or scratch_folder(spark, "warehouse")
    return reconcile_line_counts(load_raw(spark, unpack_export(spark, folder), output))


def warehouse_build_from_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build and test a warehouse from the export, and return the marts' control totals.

    Runs the full pipeline: raw tables, typed staging, marts and data tests. Unparseable lines, rows
    missing a required value and conflicting rows for the same id are written to the `quarantine`
    schema with a rejection reason. Test outcomes are stored in `test_results`.
    """
    output = output or scratch_folder(spark, "warehouse")
    book, _ = build_from_export(spark, unpack_export(spark, folder), output)
    return control_totals(book)


def stage_entity(
    spark: SparkSession, folder: str, entity: str, output: str | None
) -> DataFrame:
    """Overwrite an entity's quarantine table at `output` and return its typed records.

    Like all staging models, the result is a view and is not materialized.
    """
    lines = read_table(spark, folder, "extract_lines")
    quarantine_path = f"{output or scratch_folder(spark, 'quarantine')}/{entity}"
    VersionedTable(spark, quarantine_path).replace(get_rejected_lines(lines, (entity,)))
    return get_valid_records(lines, entity)


def stg_advertisers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage the export's advertisers, leaving names exactly as entered.

    Whitespace and case are preserved because they help identify duplicate accounts.
    """
    return stage_entity(spark, folder, "advertisers", output)


def stg_campaigns(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage the export's campaigns with typed dates.

    A record with an invalid calendar date is quarantined instead of being loaded with a null.
    """
    return stage_entity(spark, folder, "campaigns", output)


def stg_line_items(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage the export's line items with decimal rates, integer volumes and typed dates.

    A volume written as 296000.0 becomes 296000. Discounts keep their mixed units until the
    warehouse normalizes them. Records that fail casting are quarantined.
    """
    return stage_entity(spark, folder, "line_items", output)


def stg_delivery_daily(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage the export's daily delivery with typed dates, counts and cost.

    Duplicates, corrections and impossible click counts are retained, since staging casts types
    without applying business rules. Records that fail casting are quarantined.
    """
    return stage_entity(spark, folder, "delivery_daily", output)


def stg_billing_adjustments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage the export's billing adjustments with signed decimal amounts.

    Months and reasons are left unchanged. Records with a non-numeric amount are quarantined.
    """
    return stage_entity(spark, folder, "billing_adjustments", output)


def extract_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine every line that fails parsing or casting so that it can be fixed upstream.

    Returns each rejected line with its file, line number, reason and, for cast errors, the column.
    """
    table = VersionedTable(spark, output or scratch_folder(spark, "quarantine"))
    version = table.replace(
        get_rejected_lines(read_table(spark, folder, "extract_lines"))
    )
    return table.read(version=version)
