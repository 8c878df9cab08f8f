"""Tests for pricing and pacing rules against hand-calculated values."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from flightbook.functions.decimals import ratio, mul_div
from flightbook.functions.periods import (
    Quarter,
    month_end,
    month_of,
    months_from,
    months_through,
)
from flightbook.functions.sql_text import array_of, is_in
from flightbook.sources.tables import create_literal_table
from tests.support import create_book

LINE_ITEMS = [
    ("running", None, "CPM", "9.5", 2_000_000, None, "2026-06-01", "2026-07-31"),
    ("closed", None, "CPM", "10", 1000, "12", "2026-04-01", "2026-04-30"),
    ("not started", None, "CPM", "10", 1000, "0.15", "2026-07-01", "2026-07-31"),
    ("tiny", None, "CPM", "0.0005", None, "1", "2026-06-01", None),
    ("fee", None, "FLAT_FEE", "25000", None, "0.1", "2026-04-01", "2026-05-10"),
    ("other", None, "cpm", "10", 1000, None, None, None),
]
DELIVERY = [
    (line_item, day, impressions, 0, "0", None)
    for line_item, day, impressions in [
        ("running", "2026-06-15", 804_627),
        ("running", "2026-06-15", 804_627),
        ("running", "2026-07-01", 5),
        ("closed", "2026-04-02", 1500),
        ("closed", "2026-04-02", -100),
        ("tiny", "2026-06-01", 1),
        ("tiny", "2026-06-02", -1),
        ("fee", "2026-04-20", None),
        ("fee", "2026-05-03", 0),
        ("fee", "2026-06-03", 0),
        ("other", "2026-06-03", 10),
        ("unknown", "2026-06-03", 77),
    ]
]


@pytest.fixture(scope="module")
def book(spark):
    return create_book(spark, line_items=LINE_ITEMS, delivery_daily=DELIVERY)


@pytest.fixture(scope="module")
def earned(book):
    """Map each line item to its (gross, discount, net) rows, ordered by date and impressions."""
    revenue_by_line_item = {}
    for row in (
        book["fct_delivery_daily"].orderBy("event_date_local", "impressions").collect()
    ):
        amounts = (row.gross_revenue_usd, row.discount_usd, row.net_revenue_usd)
        revenue_by_line_item.setdefault(row.line_item_id, []).append(
            tuple(map(str, amounts))
        )
    return revenue_by_line_item


@pytest.fixture(scope="module")
def pacing(book):
    return {row.line_item_id: row for row in book["fct_line_items"].collect()}


def test_pricing_removes_exact_duplicates_and_preserves_negative_corrections(earned):
    assert [gross for gross, _, _ in earned["running"]] == ["7643.956500", "0.047500"]
    assert earned["closed"] == [
        ("-1.000000", "-0.120000", "-0.880000"),
        ("15.000000", "1.800000", "13.200000"),
    ]


def test_revenue_rounds_half_away_from_zero_and_discount_of_one_is_100_percent(earned):
    assert earned["tiny"] == [
        ("0.000001", "0.000001", "0.000000"),
        ("-0.000001", "-0.000001", "0.000000"),
    ]


def test_flat_fee_is_allocated_across_flight_days_in_each_month(earned):
    assert [gross for gross, _, _ in earned["fee"]] == [
        "833.333333",
        "2500.000000",
        "-1190.476190",
    ]


def test_revenue_is_null_for_unknown_pricing_models_and_line_items(earned):
    assert earned["other"] == earned["unknown"] == [("None", "None", "None")]


def test_active_flight_pacing_uses_elapsed_share(pacing):
    row = pacing["running"]
    assert (row.elapsed_days, row.elapsed_share) == (30, Decimal("0.4918032787"))
    assert (row.expected_impressions_to_date, row.pacing_ratio) == (
        983_607,
        Decimal("0.818037"),
    )
    assert row.shortfall_to_date_impressions == 178_980
    assert row.shortfall_full_contract_impressions == 1_195_373
    assert row.revenue_at_risk_usd == Decimal("11356.043500")


def test_elapsed_share_is_clamped_between_zero_and_one(pacing):
    closed = pacing["closed"]
    not_started = pacing["not started"]
    assert (closed.elapsed_share, closed.pacing_ratio) == (1, Decimal("1.4"))
    assert closed.revenue_at_risk_usd == 0
    assert (not_started.elapsed_share, not_started.pacing_ratio) == (0, None)
    assert not_started.revenue_at_risk_usd == Decimal("8.5")


def test_pacing_is_null_without_contracted_volume(pacing):
    row = pacing["unknown"]
    assert (row.elapsed_days, row.elapsed_share, row.delivered_impressions_to_date) == (
        0,
        1,
        77,
    )
    assert row.expected_impressions_to_date is row.shortfall_to_date_impressions is None
    assert pacing["fee"].revenue_at_risk_usd is None


def test_ratio_avoids_double_rounding_near_ties(spark):
    rng = random.Random(3)
    pairs = [
        (149_999_999_999_999, 10**18),
        (5, 100_000),
        (-5, 100_000),
        (5, -100_000),
        (0, 7),
    ]
    for _ in range(500):
        pairs.append((rng.randint(-(10**12), 10**12), rng.randint(1, 10**9)))
    df = create_literal_table(spark, [*pairs, (1, 0)], "n bigint, d bigint")
    with localcontext(prec=60):
        expected = [
            (Decimal(n) / d).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            for n, d in pairs
        ]
    assert [row[0] for row in df.selectExpr(ratio("n", "d", 4)).collect()] == [
        *expected,
        None,
    ]


def test_mul_div_is_exact_when_intermediate_product_would_overflow(spark):
    rng = random.Random(4)
    cases = [
        (a, b, c) for a in (-15, -1, 0, 15) for b in (-1, 1) for c in (-10, -2, 3, 10)
    ]
    for _ in range(500):
        cases.append((rng.randint(-(10**18), 10**18), rng.randint(0, 10**6), 10**6))
    df = create_literal_table(spark, cases, "a bigint, b bigint, c bigint")
    with localcontext(prec=60):
        expected = [
            (Decimal(a * b) / c).quantize(1, ROUND_HALF_UP) for a, b, c in cases
        ]
    assert [
        row[0] for row in df.selectExpr(mul_div("a", "b", "c")).collect()
    ] == expected


def test_month_of_zero_pads_year_and_month(spark):
    days = [[date(1, 1, 1)], [date(987, 10, 31)], [date(9999, 12, 31)], [None]]
    months_df = create_literal_table(spark, days, "day date").selectExpr(
        month_of("day")
    )
    assert [row[0] for row in months_df.collect()] == [
        "0001-01",
        "0987-10",
        "9999-12",
        None,
    ]


def test_sql_literals_preserve_special_characters(spark):
    values = [
        "O'Nil",
        "back\\slash\\",
        "${spark.app.name}",
        "line\nfeed",
        "100%_",
        "\\u0041",
        "",
    ]
    row = spark.sql(f"SELECT {array_of(values)}, {is_in('1', [])}").first()
    assert tuple(row) == (values, False)


def test_periods_cross_year_boundaries():
    assert months_through(date(2026, 1, 15), 3) == ["2025-11", "2025-12", "2026-01"]
    assert months_from(date(2025, 12, 31), 2) == ["2025-12", "2026-01"]
    assert Quarter.parse("2025q4").months == ["2025-10", "2025-11", "2025-12"]
    assert month_end("2028-02") == date(2028, 2, 29)
    with pytest.raises(ValueError, match="not a quarter"):
        Quarter.parse("2026Q5")
