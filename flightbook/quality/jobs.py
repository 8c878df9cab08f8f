"""Data quality jobs that run on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from flightbook.functions.decimals import rounded_total
from flightbook.functions.sql_text import exprs, literal
from flightbook.incremental.contracts import apply_line_item_updates
from flightbook.operators.delivery import deduplicate_with_counts
from flightbook.operators.restatements import apply_reports
from flightbook.operators.stacking import union_by_name
from flightbook.quality import defects, reconciliation, suite
from flightbook.quality.checks import RESULT_COLUMNS, run_checks
from flightbook.quality.quarantine import Quarantine
from flightbook.quality.verdict import verify
from flightbook.sources.schemas import ENTITIES
from flightbook.sources.scratch import scratch_folder
from flightbook.sources.versioned import VersionedTable
from flightbook.warehouse.book import Book
from flightbook.warehouse.gated import build_gated
from flightbook.warehouse.store import Warehouse, open_book, source_paths


def delivery_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate delivery rows and count the occurrences of each.

    A resent row must count towards revenue only once. Conflicting rows for the same day are all
    kept, as there is no way to tell which is correct.
    """
    return deduplicate_with_counts(open_book(spark, folder)["delivery_daily"])


def inferred_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivery volume and cost for line item IDs that have no contract record.

    This delivery incurs cost but earns no revenue until the contract terms are supplied.
    """
    return open_book(spark, folder).by_line_item(defects.delivery_without_contract)


def dq_delivery_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count each known defect in the delivery source by month.

    The warehouse keeps these rows, so use this profile to detect declining source quality.
    """
    return defects.count_defects_by_month(open_book(spark, folder))


def dq_adjustment_review(spark: SparkSession, folder: str) -> DataFrame:
    """Find campaign months whose adjustments are miskeyed, duplicated or not backed by revenue.

    The warehouse applies every adjustment as is, so review these before invoicing.
    """
    return defects.find_suspect_adjustments(open_book(spark, folder))


def dq_source_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run key, not-null and accepted-value tests on the five source tables.

    Returns one row per test, including those that pass. Failures must be fixed upstream.
    """
    return run_checks(open_book(spark, folder), suite.SOURCE_CHECKS).select(
        *RESULT_COLUMNS
    )


def dq_intermediate_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Test that cleaning and attribution preserve key uniqueness and parent references.

    Returns one row per test. A failure indicates join fan-out or an unmatched join key.
    """
    book = open_book(spark, folder).deduplicated()
    return run_checks(book, suite.INTERMEDIATE_CHECKS).select(*RESULT_COLUMNS)


def dq_mart_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run key, not-null and accepted-value tests on the seven marts.

    Returns one row per test. Analysts rely on these constraints when they join and filter.
    """
    book = open_book(spark, folder).deduplicated()
    return run_checks(book, suite.MART_CHECKS).select(*RESULT_COLUMNS)


def dq_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Check the referential integrity of every foreign key in the star schema.

    Parent tables are inferred from column names, so new foreign keys are checked automatically.
    Returns one row per foreign key, counting the orphan rows that an inner join would drop.
    """
    return run_checks(
        open_book(spark, folder).deduplicated(), suite.RELATIONSHIP_CHECKS
    ).select(
        "model",
        "column_name",
        "target",
        "checked_rows",
        "failures",
        "missing_keys",
        "status",
    )


def dq_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Find line item days with conflicting delivery rows.

    These are not exact duplicates, so deduplication keeps them and they all count towards revenue.
    The check passes if the result is empty.
    """
    return open_book(spark, folder).by_line_item(reconciliation.grain_conflicts)


def dq_flat_fee(spark: SparkSession, folder: str) -> DataFrame:
    """Find flat-fee months whose recognised revenue differs from the monthly rate.

    Fees are allocated to days with delivery, so missing, duplicate and out-of-flight days distort
    the total. The check passes if the result is empty.
    """
    return reconciliation.flat_fee_mismatches(open_book(spark, folder))


def dq_contract_match(spark: SparkSession, folder: str) -> DataFrame:
    """Find pacing rows whose contracted volume is stale after applying contract updates.

    The volume is stored in both the fact and the dimension; this lists the line items where the
    two values differ. The check passes if the result is empty.
    """
    book = Book.from_folder(spark, folder)
    updated_df = apply_line_item_updates(book["line_items"], book["line_item_updates"])
    stale_df = reconciliation.contract_mismatches(
        book.with_tables(dim_line_items=updated_df)
    )
    return stale_df.drop("pacing_as_of_date")


def dq_pacing_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Find pacing rows whose delivered volume is stale after merging late and restated reports.

    Each row shows the snapshot and recomputed values. The check passes if the result is empty.
    """
    book = Book.from_folder(spark, folder)
    merged_df = apply_reports(
        book["int_delivery_daily_deduplicated"], book["delivery_feed"]
    )
    stale_df = reconciliation.pacing_mismatches(
        book.with_tables(fct_delivery_daily=merged_df)
    )
    return stale_df.drop("pacing_as_of_date")


def warehouse_test(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run all data tests on a persisted warehouse, first building one at `output` if needed.

    Returns one row per test with its failure count and status, and logs the overall result. Tests
    are read-only and run independently of each other.
    """
    warehouse = Warehouse(spark, folder)
    if warehouse.is_built():
        return verify(warehouse.open()).table(spark)
    warehouse = Warehouse(spark, output or scratch_folder(spark, "warehouse"))
    return verify(warehouse.build(source_paths(folder))).table(spark)


def source_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine source rows that fail the data tests and build a warehouse from the valid rows.

    Returns the row count and total cost or amount per table and outcome. Under `output`, `sources`
    holds the valid and quarantined rows, and `gate` holds the build status of each model.
    """
    output = output or scratch_folder(spark, "warehouse")
    quarantine = Quarantine(spark, f"{output}/sources")
    quarantine.split(Book.from_folder(spark, folder))
    build = build_gated(
        Warehouse(spark, output), source_paths(quarantine.folder("kept"))
    )
    VersionedTable(spark, f"{output}/gate").replace(build.statuses(spark).coalesce(1))

    amount_columns = {
        "delivery_daily": "media_cost_usd",
        "billing_adjustments": "adjustment_usd",
    }
    outcomes_df = union_by_name(
        quarantine.read(table).selectExpr(
            f"{literal(table)} AS table_name",
            "outcome",
            f"{amount_columns.get(table, 'NULL')} AS amount",
        )
        for table in ENTITIES
    )
    return outcomes_df.groupBy("table_name", "outcome").agg(
        *exprs("count(*) AS row_count", f"{rounded_total('amount')} AS amount_usd")
    )
