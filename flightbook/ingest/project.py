"""End-to-end pipeline for a new export: raw tables, typed staging, marts and data tests."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightbook.functions.periods import DEFAULT_AS_OF
from flightbook.ingest.intake import Intake
from flightbook.ingest.parsing import cast_records
from flightbook.ingest.raw import load_raw
from flightbook.operators.joins import aggregate_by_keys
from flightbook.quality.verdict import Verdict, verify
from flightbook.session import run_concurrently
from flightbook.sources.catalog import Layer
from flightbook.sources.schemas import SCHEMAS
from flightbook.warehouse.book import Book
from flightbook.warehouse.store import Warehouse

# Not-null and uniqueness constraints that the warehouse requires of its sources.
REQUIRED_COLUMNS = {
    "advertisers": ("advertiser_id", "parent_advertiser_id"),
    "campaigns": ("campaign_id", "advertiser_id"),
    "line_items": ("line_item_id",),
    "delivery_daily": ("line_item_id", "event_date_local"),
    "billing_adjustments": ("campaign_id", "billing_month", "adjustment_usd"),
}
PRIMARY_KEYS = {
    "advertisers": "advertiser_id",
    "campaigns": "campaign_id",
    "line_items": "line_item_id",
}


def flag_constraint_violations(records: DataFrame, entity: str) -> DataFrame:
    """Set `fault` on typed records that violate a not-null or primary key constraint.

    `missing_value` marks a null in a required column. For entities with a primary key,
    `exact_repeat` marks exact duplicates after the first, and `conflicting_id` marks every row of a
    key whose rows differ, since there is no way to tell which is correct.
    """
    null_cases = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in REQUIRED_COLUMNS[entity]
    )
    null_checked = records.selectExpr(
        "* EXCEPT (fault, fault_column)",
        f"coalesce(fault, nvl2(CASE {null_cases} END, 'missing_value', NULL)) AS fault",
        f"IF(fault IS NULL, CASE {null_cases} END, fault_column) AS fault_column",
    )
    if entity not in PRIMARY_KEYS:
        return null_checked
    valid_row_expr = f"IF(fault IS NULL, struct({', '.join(SCHEMAS[entity])}), NULL)"
    key_stats = aggregate_by_keys(
        null_checked,
        [PRIMARY_KEYS[entity]],
        f"min({valid_row_expr}) = max({valid_row_expr}) AS rows_agree",
        "min(IF(fault IS NULL, struct(file_name, line_no), NULL)) AS first_place",
    )
    return null_checked.join(key_stats, PRIMARY_KEYS[entity], "left").selectExpr(
        "* EXCEPT (fault, rows_agree, first_place)",
        """CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN NOT rows_agree THEN 'conflicting_id'
            WHEN struct(file_name, line_no) <> first_place THEN 'exact_repeat'
        END AS fault""",
    )


def _stage_entities(raw: Intake, quarantine: Layer, output: str) -> Intake:
    csv_expr = f"to_csv(struct({', '.join(SCHEMAS[raw.entity])}))"
    raw_records = raw.table.read(["accepted"]).selectExpr(
        "* EXCEPT (line_text, outcome)", f"{csv_expr} AS line_text"
    )
    records = flag_constraint_violations(
        cast_records(raw_records, raw.entity), raw.entity
    )
    staged = Intake(raw.table.spark, f"{output}/staging", raw.entity).replace(records)
    staged.register_quarantine(quarantine, f"stg_{raw.entity}")
    return staged


def build_from_export(
    spark: SparkSession, export_path: str, output: str, as_of: date = DEFAULT_AS_OF
) -> tuple[Book, Verdict]:
    """Build and test a warehouse at `output` from a folder of CSV files.

    Records rejected at any stage are written to the `quarantine` schema with their error code, and
    test outcomes to the `test_results` table. Every step fully overwrites its tables, so reruns are
    idempotent.
    """
    quarantine = Layer(spark, "quarantine", output)
    raw = load_raw(spark, export_path, output)
    staged = run_concurrently(
        spark, [partial(_stage_entities, intake, quarantine, output) for intake in raw]
    )
    source_paths = {intake.entity: intake.path_of("accepted") for intake in staged}
    book = Warehouse(spark, output).build(source_paths, as_of)
    test_results = verify(book)
    test_results.store(spark, output)
    return book, test_results
