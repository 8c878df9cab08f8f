"""Tests for revenue movement, invoices and backlog against hand-calculated values."""

from datetime import date

from flightbook.reports import outlook
from tests.support import create_book, collect_sorted_rows

ACCOUNTS = {
    "advertisers": [("A1", "Larch", "A1")],
    "campaigns": [("C1", "A1", "Summer", "US", None, None, None)],
}


def make_delivery_row(line_item_id, event_date, impressions):
    return line_item_id, event_date, impressions, 0, "0", None


def test_monthly_movement_splits_revenue_by_line_item_change_type(spark):
    monthly_impressions = {
        "starts": (0, 1),
        "grows": (2, 5),
        "shrinks": (9, 4),
        "ends": (7, 0),
    }
    book = create_book(
        spark,
        **ACCOUNTS,
        line_items=[
            (item_id, "C1", "CPM", "1000", None, None, None, None)
            for item_id in monthly_impressions
        ],
        delivery_daily=[
            make_delivery_row(item_id, day, impressions)
            for item_id, volumes in monthly_impressions.items()
            for day, impressions in zip(
                ("2026-05-31", "2026-06-01"), volumes, strict=True
            )
            if impressions
        ],
    )
    assert collect_sorted_rows(outlook.compute_monthly_movement(book)) == [
        ("Larch", "2026-05", 0, 18, 0, 0, 0, 18),
        ("Larch", "2026-06", 18, 1, 3, -5, -7, 10),
    ]


def test_excess_credit_carries_forward_to_later_months(spark):
    book = create_book(
        spark,
        line_items=[("L1", "C1", "CPM", "1000", None, None, None, None)],
        delivery_daily=[
            make_delivery_row("L1", f"2026-0{month}-01", 100) for month in (1, 2, 3, 5)
        ],
        billing_adjustments=[
            ("C1", "2026-02", "-230", None),
            ("C1", "2/2026", "-9", None),
        ],
    )
    assert collect_sorted_rows(
        outlook.build_invoice_schedule(book).drop("campaign_id")
    ) == [
        ("2/2026", -9, None, None, None),
        ("2026-01", 100, 0, 100, 0),
        ("2026-02", -130, 0, 0, 130),
        ("2026-03", 100, 130, 0, 30),
        ("2026-05", 100, 30, 70, 0),
    ]


def test_backlog_starts_day_after_as_of_date(spark):
    book = create_book(
        spark,
        as_of=date(2026, 6, 20),
        **ACCOUNTS,
        line_items=[
            ("fee", "C1", "FLAT_FEE", "3000", None, "10", "2026-05-01", "2026-07-05"),
            ("volume", "C1", "CPM", "1000", 500, None, "2026-06-01", "2026-07-20"),
            ("over", "C1", "CPM", "1000", 500, None, "2026-06-01", "2026-06-20"),
            ("undated", "C1", "FLAT_FEE", "3000", None, None, "2026-05-01", None),
        ],
        delivery_daily=[
            make_delivery_row("volume", "2026-06-20", 200),
            make_delivery_row("volume", "2026-06-21", 50),
        ],
    )
    assert collect_sorted_rows(outlook.compute_backlog(book, months=3)) == [
        ("Larch", "2026-06", 900, 100, 1000),
        ("Larch", "2026-07", 2700, 200, 2900),
    ]
