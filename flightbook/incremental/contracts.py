"""Apply contract updates. Each update is a full snapshot of a line item's new terms."""

from pyspark.sql import DataFrame, SparkSession

from flightbook.functions.pacing import FLIGHT_DAYS
from flightbook.functions.sql_text import exprs
from flightbook.operators.delivery import normalize_contract_terms
from flightbook.operators.joins import build_key_set
from flightbook.sources.schemas import LINE_ITEM_COLUMNS
from flightbook.sources.versioned import VersionedTable
from flightbook.warehouse.book import Book
from flightbook.warehouse.models import LINE_ITEM_DIMENSION


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each line item, breaking ties by highest `update_id`."""
    struct_fields = ", ".join(["received_at", "update_id", *LINE_ITEM_COLUMNS[1:]])
    return (
        updates.groupBy("line_item_id")
        .agg(*exprs(f"max(struct({struct_fields})) AS winner"))
        .selectExpr("line_item_id", "winner.*")
    )


def apply_line_item_updates(line_items: DataFrame, updates: DataFrame) -> DataFrame:
    """Return `line_items` with the latest updates upserted."""
    latest_updates = get_latest_updates(updates).selectExpr(*LINE_ITEM_COLUMNS)
    updated_ids = build_key_set(updates, "line_item_id")
    return line_items.join(updated_ids, "line_item_id", "left_anti").unionByName(
        latest_updates
    )


class LineItemDimension:
    """The stored line item dimension, tracking each row's source update and change type.

    `change` is `kept` for rows that were never updated. Otherwise it reflects the id's state before
    its first update: an existing contract (`updated`), an inferred member (`resolved`) or absent
    (`inserted`).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def start_from(self, book: Book) -> "LineItemDimension":
        """Initialize the table from the book's dimension if it does not already exist."""
        if not self.table.exists():
            self.table.replace(
                book["dim_line_items"].selectExpr(
                    *LINE_ITEM_DIMENSION,
                    "bigint(NULL) AS update_id",
                    "'kept' AS change",
                    "timestamp(NULL) AS received_at",
                )
            )
        return self

    def upsert(self, updates: DataFrame, book: Book) -> None:
        """Upsert the updates that are newer than the stored rows in a single commit."""
        existing = self.table.read()
        existing_versions = existing.selectExpr(
            "line_item_id",
            "struct(received_at, update_id) AS version",
            "IF(change = 'kept', IF(is_unmapped, 'resolved', 'updated'), change) AS next_change",
        )
        newer_updates = (
            get_latest_updates(updates)
            .join(existing_versions, "line_item_id", "left")
            .filter(
                "version.update_id IS NULL OR struct(received_at, update_id) > version"
            )
        )
        upserts = (
            normalize_contract_terms(newer_updates)
            .join(book["campaigns"], "campaign_id", "left")
            .join(book["advertisers"], "advertiser_id", "left")
            .selectExpr(
                "*", f"bigint({FLIGHT_DAYS}) AS flight_days", "false AS is_unmapped"
            )
            .selectExpr(
                *LINE_ITEM_DIMENSION,
                "update_id",
                "coalesce(next_change, 'inserted') AS change",
                "received_at",
            )
        )
        self.table.replace(
            upserts.unionByName(
                existing.join(newer_updates, "line_item_id", "left_anti")
            )
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("received_at")
