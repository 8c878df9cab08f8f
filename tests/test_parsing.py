"""Tests that each line is staged or rejected according to Python's CSV, date and decimal rules."""

import csv
import io
import random
from datetime import date
from decimal import Decimal

from flightbook.ingest.parsing import get_rejected_lines, get_valid_records
from flightbook.sources.schemas import get_schema_ddl
from flightbook.sources.tables import create_literal_table
from tests.support import collect_sorted_rows


def create_extract_df(spark, entity, lines):
    rows = [
        ("file.csv", line_no, entity, text) for line_no, text in enumerate(lines, 2)
    ]
    return create_literal_table(spark, rows, get_schema_ddl("extract_lines"))


def is_valid_date(text):
    try:
        return bool(date.fromisoformat(text))
    except ValueError:
        return False


def test_only_valid_dates_are_staged(spark):
    days = [
        f"{year:04d}-{month:02d}-{day:02d}"
        for year in (0, 1, 1900, 2024, 2026)
        for month in range(14)
        for day in range(33)
    ]
    lines_df = create_extract_df(
        spark, "delivery_daily", [f"L1,{day},,,," for day in days]
    )
    staged_df = get_valid_records(lines_df, "delivery_daily").selectExpr(
        "string(event_date_local)"
    )
    assert collect_sorted_rows(staged_df) == [
        (day,) for day in days if is_valid_date(day)
    ]
    assert collect_sorted_rows(
        get_rejected_lines(lines_df).select("line_text", "reason")
    ) == [(f"L1,{day},,,,", "bad_date") for day in days if not is_valid_date(day)]


def test_amounts_round_half_up_and_are_rejected_if_malformed_or_overflowing(spark):
    valid_amounts = {
        "-0.005": "-0.01",
        " 7 ": "7",
        '"1.994"': "1.99",
        "9" * 16 + ".994": "9" * 16 + ".99",
    }
    # Synthetic values that are intentionally invalid.
    invalid_amounts = [
        "9" * 16 + ".995",
        "+1",
        "1e3",
        "1.",
        ".5",
        "--1",
        " ",
        "NaN",
        "١",
        '"1,250"',
    ]
    lines_df = create_extract_df(
        spark,
        "billing_adjustments",
        [f"C1,,{text}," for text in (*valid_amounts, *invalid_amounts)],
    )
    staged_df = get_valid_records(lines_df, "billing_adjustments").select(
        "adjustment_usd"
    )
    assert collect_sorted_rows(staged_df) == sorted(
        (Decimal(amount),) for amount in valid_amounts.values()
    )
    assert collect_sorted_rows(
        get_rejected_lines(lines_df).select("line_text", "reason", "column_name")
    ) == sorted(
        (f"C1,,{text},", "bad_number", "adjustment_usd") for text in invalid_amounts
    )


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(8)
    records = [
        (
            f"A{number:03d}",
            *("".join(rng.choices('a ,"\\é', k=k)) for k in (number % 6, 2)),
        )
        for number in range(400)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records[::2])
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(records[1::2])
    lines_df = create_extract_df(spark, "advertisers", buffer.getvalue().splitlines())
    expected = [tuple(field or None for field in record) for record in records]
    assert collect_sorted_rows(get_valid_records(lines_df, "advertisers")) == expected
    assert get_rejected_lines(lines_df).isEmpty()
