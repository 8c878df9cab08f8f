"""Apply delivery restatements, where newer reports supersede older ones.

A report is all rows sharing a line item, day and `received_at`. It is a full snapshot of that day,
so the latest report replaces earlier ones and any stored rows, which have no `received_at`. A
report can be very large, so the latest is selected with an aggregation and join, not a window.
"""

from pyspark.sql import DataFrame

from flightbook.functions.sql_text import exprs
from flightbook.operators.joins import build_key_set, aggregate_by_keys
from flightbook.sources.schemas import DELIVERY_COLUMNS, DELIVERY_DAY_KEYS

REPORT_COLUMNS = [*DELIVERY_COLUMNS, "received_at"]


def get_reported_days(reports: DataFrame) -> DataFrame:
    """Return the (line item, day) keys covered by the reports, for a semi or anti join."""
    return build_key_set(reports, *DELIVERY_DAY_KEYS)


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the distinct rows of the latest report for each line item and day."""
    latest = aggregate_by_keys(
        reports, DELIVERY_DAY_KEYS, "max(received_at) AS received_at"
    )
    deduplicated = reports.selectExpr(*REPORT_COLUMNS).distinct()
    return deduplicated.join(latest, latest.columns, "left_semi").selectExpr(
        *REPORT_COLUMNS
    )


def apply_reports(delivery: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert the latest reports into deduplicated delivery, replacing each reported day in full."""
    unchanged = delivery.join(
        get_reported_days(reports), DELIVERY_DAY_KEYS, "left_anti"
    )
    return unchanged.unionByName(get_latest_reports(reports), allowMissingColumns=True)


def compute_report_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the changes caused by incoming rows, as report rows with a `sign`.

    Insertions have sign 1 and retractions have sign -1. Duplicate or stale incoming rows have no
    effect, while additional rows for the current report are appended to it. `existing` may contain
    duplicates and superseded rows.
    """
    affected = existing.join(
        get_reported_days(incoming), DELIVERY_DAY_KEYS, "left_semi"
    )
    combined = affected.selectExpr(*REPORT_COLUMNS, "true AS was_known").union(
        incoming.selectExpr(*REPORT_COLUMNS, "false")
    )
    # Stored rows have a null `received_at`. Filtering them out explicitly avoids a second scan.
    latest = aggregate_by_keys(
        combined.filter("received_at IS NOT NULL"),
        DELIVERY_DAY_KEYS,
        "max(received_at) AS now",
        "max(IF(was_known, received_at, NULL)) AS before",
    )
    sign = "int(received_at <=> now) - int(was_known AND received_at <=> before)"
    return (
        combined.groupBy(*REPORT_COLUMNS)
        .agg(*exprs("any(was_known) AS was_known"))
        .join(latest, DELIVERY_DAY_KEYS, "left")
        .selectExpr(*REPORT_COLUMNS, f"{sign} AS sign")
        .filter("sign <> 0")
    )
