"""Contract term history as a Type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame

from flightbook.operators.joins import build_key_set
from flightbook.operators.ranking import with_offset_value
from flightbook.sources.schemas import LINE_ITEM_COLUMNS

_TERM_COLUMNS = LINE_ITEM_COLUMNS[1:]
# Both columns are null for the originally booked terms, so those sort first.
_VERSION_ORDER_COLUMNS = ("received_at", "update_id")


def build_term_history(line_items: DataFrame, updates: DataFrame) -> DataFrame:
    """Return every version of each line item's terms, numbered from 1, with its validity interval.

    `valid_from` is null for the terms in `line_items`, and `valid_to` is null for the current
    terms. Consecutive records with identical terms do not create a new version. `changed` lists the
    columns that differ from the previous version, and is null for the first.
    """
    updated_ids = build_key_set(updates, "line_item_id")
    records = (
        line_items.join(updated_ids, "line_item_id", "left_semi")
        .unionByName(updates.distinct(), allowMissingColumns=True)
        .selectExpr(
            "line_item_id",
            *_VERSION_ORDER_COLUMNS,
            f"struct({', '.join(_TERM_COLUMNS)}) AS terms",
        )
    )
    diff_exprs = ", ".join(
        f"IF(terms.{name} <=> before.{name}, NULL, '{name}')" for name in _TERM_COLUMNS
    )
    changes = (
        with_offset_value(
            records, ["line_item_id"], _VERSION_ORDER_COLUMNS, -1, "terms AS before"
        )
        .filter("NOT terms <=> before")
        .selectExpr(
            *records.columns,
            f"IF(rank > 1, concat_ws(',', {diff_exprs}), NULL) AS changed",
        )
    )
    versions = with_offset_value(
        changes, ["line_item_id"], _VERSION_ORDER_COLUMNS, 1, "received_at AS valid_to"
    )
    never_updated = line_items.join(updated_ids, "line_item_id", "left_anti")
    return (
        versions.selectExpr("* EXCEPT (terms)", "terms.*")
        .unionByName(
            never_updated.selectExpr("*", "1L AS rank"), allowMissingColumns=True
        )
        .selectExpr(
            "line_item_id",
            "rank AS version",
            "received_at AS valid_from",
            "valid_to",
            "update_id",
            "changed",
            *_TERM_COLUMNS,
        )
    )
