"""Test that merges and upserts are idempotent and order-independent."""

from flightbook.incremental.delivery import MergedDelivery
from flightbook.incremental.versions import build_term_history
from flightbook.warehouse.book import Book
from tests.support import create_book, collect_sorted_rows


def test_merge_rewrites_only_affected_month_partitions(spark, awkward_folder, tmp_path):
    book = Book.from_folder(spark, awkward_folder)
    fact = MergedDelivery(spark, str(tmp_path)).start_from(book)
    files_before = set(fact.table.read().inputFiles())
    fact.merge(
        book["delivery_feed"].filter("month(event_date_local) = 5"), book["line_items"]
    )
    changed_files = files_before ^ set(fact.table.read().inputFiles())
    assert changed_files and all(
        "reporting_month=2026-05" in path for path in changed_files
    )


def test_creates_new_version_only_when_terms_change(spark):
    def make_line_item(rate):
        return "L1", "C1", "CPM", rate, None, None, None, None

    # Update 2 is duplicated, and update 3 reverts to the booked rate at the same timestamp.
    raw_updates = [
        (1, "01", "5"),
        (2, "02", None),
        (2, "02", None),
        (3, "02", "5"),
        (0, "03", "5"),
    ]
    updates = [
        (update_id, f"2026-07-{day}", *make_line_item(rate))
        for update_id, day, rate in raw_updates
    ]
    book = create_book(
        spark, line_items=[make_line_item("5")], line_item_updates=updates
    )
    history_df = build_term_history(book["line_items"], book["line_item_updates"])
    select_exprs = (
        "version",
        "update_id",
        "changed",
        "rate",
        "day(valid_from)",
        "day(valid_to)",
    )
    assert collect_sorted_rows(history_df.selectExpr(*select_exprs)) == [
        (1, None, None, 5, None, 2),
        (2, 2, "rate", None, 2, 2),
        (3, 3, "rate", 5, 2, None),
    ]
