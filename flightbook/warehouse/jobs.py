"""Warehouse jobs that run on a folder of input tables.

Each job writes to `output` (a new scratch folder by default) and returns rows read back from it.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightbook.functions.periods import DEFAULT_AS_OF
from flightbook.sources.scratch import scratch_folder
from flightbook.warehouse.audit import control_totals, data_dictionary
from flightbook.warehouse.book import Book
from flightbook.warehouse.gated import build_gated
from flightbook.warehouse.store import REFRESH_TIMESTAMP_COLUMN, Warehouse, source_paths

log = logging.getLogger(__name__)


def _open_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    return Warehouse(spark, output or scratch_folder(spark, "warehouse"))


def publish_mart(
    spark: SparkSession,
    folder: str,
    mart: str,
    output: str | None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Overwrite one table in the mart schema and return its rows without the refresh timestamp."""
    book = Book.from_folder(spark, folder, as_of)
    return (
        _open_warehouse(spark, output)
        .publish_marts(book, [mart])[mart]
        .drop(REFRESH_TIMESTAMP_COLUMN)
    )


def dim_parent_advertisers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the brand dimension: accounts that are their own parent.

    Reports roll subsidiaries up to these accounts. Brands that share a name keep separate rows.
    """
    return publish_mart(spark, folder, "dim_parent_advertisers", output)


def dim_advertisers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the advertiser dimension, with each account's brand.

    Only the direct parent is resolved, so deeper accounts have no brand name here. The
    `advertiser_roots` job resolves the full hierarchy.
    """
    return publish_mart(spark, folder, "dim_advertisers", output)


def dim_campaigns(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the campaign dimension with surrogate keys.

    Values are not cleaned, so that data tests can detect invalid markets and unknown advertisers.
    """
    return publish_mart(spark, folder, "dim_campaigns", output)


def dim_line_items(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the contracts, plus an inferred member for each id with delivery but no contract.

    Discounts are normalized to fractions, and each row includes its campaign, advertiser and brand.
    The inferred members ensure that every delivery row joins to a line item.
    """
    return publish_mart(spark, folder, "dim_line_items", output)


def fct_delivery_daily(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish daily delivery, deduplicated, attributed and priced, partitioned by month.

    Every revenue figure comes from this fact table. It has one row per distinct delivery row, with
    gross, discount and net amounts, which are null where there are no usable contract terms.
    """
    return publish_mart(spark, folder, "fct_delivery_daily", output)


def fct_line_items(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish each line item's pacing and revenue at risk as of a date.

    Delivery to date is compared with the contract, pro-rated to the elapsed part of the flight.
    Pacing metrics are null for line items without a contracted volume.
    """
    return publish_mart(spark, folder, "fct_line_items", output, as_of)


def fct_billing_adjustments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish credits and charges, attributed to advertiser and brand.

    Rows stay at campaign and month grain and duplicates are kept, so the total matches the source.
    """
    return publish_mart(spark, folder, "fct_billing_adjustments", output)


def warehouse_build(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild all views and marts, and return control totals for the written tables.

    The result has one row per mart: its row count, distinct and null key counts and, for a fact
    table, the exact total of its main measure. Data tests do not block this build.
    """
    return control_totals(
        _open_warehouse(spark, output).build(source_paths(folder), as_of)
    )


def warehouse_build_gated(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build only models whose upstream models pass their tests, and return each model's status.

    The status is `passed`, `failed`, or `skipped` if an upstream model did not pass. A skipped
    mart keeps its previous version, so invalid input never overwrites valid data.
    """
    result = build_gated(_open_warehouse(spark, output), source_paths(folder), as_of)
    log.info("gated build %s", "passed" if result.passed else "failed")
    return result.statuses(spark)


def mart_catalog(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the marts and read their data dictionary back from the stored tables.

    The result has one row per column: its type, description, key role and null frequency.
    """
    warehouse = _open_warehouse(spark, output)
    warehouse.publish_marts(
        Book.from_folder(spark, folder), sources=source_paths(folder)
    )
    return data_dictionary(warehouse.open())
