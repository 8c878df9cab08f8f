"""Tests for analysis results against hand-calculated values."""

from flightbook.analysis.flights import catch_up_rates
from flightbook.analysis.recognition import compute_flat_fee_true_ups
from flightbook.quality.defects import find_suspect_adjustments
from tests import books
from tests.support import create_book, collect_sorted_rows


def test_on_pace_contract_has_no_projected_shortfall(spark):
    # For 100 impressions over 70 days, 10 in the first 7 days is on pace and 5 projects a
    # shortfall of 50.
    start_date = "2026-06-24"
    impressions_by_item = {"EVEN": 10, "SLOW": 5}
    book = create_book(
        spark,
        line_items=[
            (item_id, None, "CPM", "20", 100, None, start_date, "2026-09-01")
            for item_id in impressions_by_item
        ],
        delivery_daily=[
            (item_id, start_date, volume, 0, "0", None)
            for item_id, volume in impressions_by_item.items()
        ],
    )
    projected_df = catch_up_rates(book).select(
        "projected_shortfall", "projected_loss_usd"
    )
    assert collect_sorted_rows(projected_df) == [(0, 0), (50, 1)]


def test_true_ups_cover_only_closed_months_with_partial_or_no_delivery(spark):
    # The fee is 600 per month. Delivery covers both April flight days, none in May and 3 of 30
    # in June. July is still open.
    days = [
        "2026-04-29",
        "2026-04-30",
        "2026-06-01",
        "2026-06-02",
        "2026-06-03",
        "2026-07-01",
    ]
    book = create_book(
        spark,
        line_items=[
            ("FEE", "C1", "FLAT_FEE", "600", None, "10", "2026-04-29", "2026-07-10")
        ],
        delivery_daily=[("FEE", day, 1, 0, "0", None) for day in days],
    )
    assert collect_sorted_rows(compute_flat_fee_true_ups(book)) == [
        ("FEE", "C1", "2026-05", 600, 0, 600),
        ("FEE", "C1", "2026-06", 600, 60, 540),
    ]


def test_detects_each_type_of_suspect_adjustment(spark):
    # The campaign earns 10.00 in each of April, May and June.
    book = create_book(
        spark,
        campaigns=books.make_clean_book()["campaigns"],
        line_items=[("CPM", "C1", "CPM", "10", None, None, None, None)],
        delivery_daily=[
            ("CPM", f"2026-0{month}-01", 1000, 0, "0", None) for month in (4, 5, 6)
        ],
        billing_adjustments=[
            ("C1", "2026-03", "5", "bonus"),
            *[("C1", "2026-04", "-2", "credit")] * 3,
            ("C1", "2026-05", "-11", "credit"),
            ("C1", "2026-06", "-10", "credit"),
            ("C1", "June", "1", "fee"),
            ("C9", "2026-06", "1", "fee"),
        ],
    )
    assert collect_sorted_rows(find_suspect_adjustments(book)) == [
        ("C1", "2026-03", 1, 5, 0, None, "no_delivery"),
        ("C1", "2026-04", 3, -6, -4, 10, "repeated_entry"),
        ("C1", "2026-05", 1, -11, 0, 10, "credit_exceeds_revenue"),
        ("C1", "June", 1, 1, 0, None, "malformed_month"),
        ("C9", "2026-06", 1, 1, 0, None, "unknown_campaign"),
    ]
