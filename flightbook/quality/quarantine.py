"""Quarantine source rows that fail the data tests, along with their dependent rows.

Parent tables are validated before their children, so quarantining a row can orphan rows downstream.
Each row is assigned the first outcome that applies:

- `invalid`: a code outside the accepted values, or a null measure or reason.
- `orphan`: a foreign key that references a missing or quarantined row.
- `conflict`: conflicting delivery rows for the same day, or duplicate adjustments.
- `flat_fee`: delivery in a month whose recognised revenue would not equal its flat fee.
- `kept`: the row passed all checks.
"""

from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flightbook.functions.keys import composite_key
from flightbook.functions.pricing import REPORTING_MONTH
from flightbook.functions.sql_text import is_in, literal
from flightbook.operators.joins import aggregate_by_keys
from flightbook.quality.reconciliation import flat_fee_mismatches, grain_conflicts
from flightbook.quality.suite import MARKETS, PRICING_MODELS
from flightbook.session import run_concurrently
from flightbook.sources.folders import Journal
from flightbook.sources.schemas import (
    DELIVERY_DAY_KEYS,
    ENTITIES,
    SCHEMAS,
    get_schema_ddl,
)
from flightbook.sources.scratch import materialize
from flightbook.sources.tables import read_table, table_path
from flightbook.warehouse.book import Book

_INVALID_CONDITIONS = {
    "advertisers": "false",
    "campaigns": f"NOT {is_in('market', MARKETS)}",
    "line_items": f"{is_in('pricing_model', PRICING_MODELS)} IS NOT TRUE",
    "delivery_daily": "impressions IS NULL OR clicks IS NULL OR media_cost_usd IS NULL",
    "billing_adjustments": "reason IS NULL",
}
_FOREIGN_KEYS = {
    "campaigns": ("advertisers", "advertiser_id"),
    "line_items": ("campaigns", "campaign_id"),
    "delivery_daily": ("line_items", "line_item_id"),
    "billing_adjustments": ("campaigns", "campaign_id"),
}


def _select_valid_rows(validated_df: DataFrame, table: str) -> DataFrame:
    return validated_df.filter("outcome = 'kept'").selectExpr(*SCHEMAS[table])


def _set_outcome(
    df: DataFrame,
    outcome: str,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    condition: str,
):
    """Set `outcome` on valid rows that satisfy `condition`.

    The condition can use `is_listed`, which is true if the row matches `lookup_df` and null if not.
    """
    flagged_df = df.join(
        lookup_df.selectExpr(*join_keys, "true AS is_listed"), list(join_keys), "left"
    )
    outcome_expr = (
        f"IF(outcome = 'kept' AND {condition}, {literal(outcome)}, outcome) AS outcome"
    )
    return flagged_df.selectExpr("* EXCEPT (outcome, is_listed)", outcome_expr)


def _set_outcome_for_keys(
    df: DataFrame, outcome: str, failures_df: DataFrame, *join_keys: str
) -> DataFrame:
    return _set_outcome(
        df, outcome, materialize(failures_df, outcome), join_keys, "is_listed"
    )


def validate_sources(book: Book) -> dict[str, DataFrame]:
    """Validate the five source tables and return each with an `outcome` column."""
    validated: dict[str, DataFrame] = {}
    for table in ENTITIES:
        df = book[table].selectExpr(
            "*", f"IF({_INVALID_CONDITIONS[table]}, 'invalid', 'kept') AS outcome"
        )
        if table in _FOREIGN_KEYS:
            parent_table, key = _FOREIGN_KEYS[table]
            parent_df = _select_valid_rows(validated[parent_table], parent_table)
        else:
            key = "parent_advertiser_id"
            parent_df = book["int_parent_advertisers"].filter(
                "parent_advertiser_name IS NOT NULL"
            )
        df = _set_outcome(
            df, "orphan", parent_df, [key], f"{key} IS NOT NULL AND is_listed IS NULL"
        )
        validated[table] = materialize(df, "judged")

    def build_valid_book() -> Book:
        return Book(
            book.spark,
            {t: _select_valid_rows(df, t) for t, df in validated.items()},
            book.as_of,
        )

    entry_key_expr = f"{composite_key(*SCHEMAS['billing_adjustments'])} AS entry"
    adjustments_df = validated["billing_adjustments"].selectExpr("*", entry_key_expr)
    counts_df = aggregate_by_keys(
        adjustments_df.filter("outcome = 'kept'"), ["entry"], "count(*) AS uses"
    )
    validated["billing_adjustments"] = _set_outcome_for_keys(
        adjustments_df, "conflict", counts_df.filter("uses > 1"), "entry"
    )

    delivery_df = validated["delivery_daily"].selectExpr(
        "*", f"{REPORTING_MONTH} AS reporting_month"
    )
    conflicts_df = build_valid_book().by_line_item(grain_conflicts)
    validated["delivery_daily"] = delivery_df = _set_outcome_for_keys(
        delivery_df, "conflict", conflicts_df, *DELIVERY_DAY_KEYS
    )
    mismatches_df = flat_fee_mismatches(build_valid_book())
    validated["delivery_daily"] = _set_outcome_for_keys(
        delivery_df, "flat_fee", mismatches_df, *mismatches_df.columns[:2]
    )
    return {
        table: df.selectExpr(*SCHEMAS[table], "outcome")
        for table, df in validated.items()
    }


class Quarantine:
    """Stores the latest split of a book into valid (`kept`) and quarantined (`set_aside`) rows.

    `kept` can be used as an input folder. Each run writes to its own folder, which becomes visible
    to readers once it is committed to the journal.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._runs = Journal(spark, f"{path}/_runs")

    def split(self, book: Book) -> None:
        run_folder, write_tasks = f"run-{uuid4().hex}", []
        for table, df in validate_sources(book).items():
            splits = {
                "kept": _select_valid_rows(df, table),
                "set_aside": df.filter("outcome <> 'kept'"),
            }
            for split_name, split_df in splits.items():
                path = table_path(f"{self.path}/{run_folder}/{split_name}", table)
                write_tasks.append(partial(split_df.write.parquet, path))
        run_concurrently(self.spark, write_tasks)
        self._runs.add(len(self._runs) + 1, {"folder": run_folder})

    def folder(self, split_name: str) -> str:
        return f"{self.path}/{self._runs.latest()['folder']}/{split_name}"

    def read(self, table: str) -> DataFrame:
        """Read the valid and quarantined rows of a source table, each with its `outcome`."""
        valid_df = read_table(self.spark, self.folder("kept"), table).selectExpr(
            "*", "'kept'"
        )
        reader = self.spark.read.schema(f"{get_schema_ddl(table)}, outcome string")
        return reader.parquet(table_path(self.folder("set_aside"), table)).union(
            valid_df
        )
