"""Tests for versioned tables, scratch storage and CSV files."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from flightbook.ingest.project import build_from_export
from flightbook.ingest.raw import reconcile_line_counts, load_raw
from flightbook.session import session_setting
from flightbook.sources import versioned
from flightbook.sources.catalog import Layer
from flightbook.sources.csv_files import read_export, write_export
from flightbook.sources.folders import Journal
from flightbook.sources.schemas import get_schema_ddl
from flightbook.sources.scratch import materialize
from flightbook.sources.tables import create_literal_table
from flightbook.sources.versioned import VersionedTable
from tests.support import collect_sorted_rows


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_table(spark, values, "month string, n int")


@pytest.fixture
def table(spark, tmp_path, rows):
    versioned_table = VersionedTable(
        spark, str(tmp_path / "a table"), partition_by="month"
    )
    versioned_table.replace(rows(("2026-04", 1), ("2026-05", 2)))
    return versioned_table


def test_partition_overwrite_preserves_files_in_other_partitions(table, rows):
    april_files = table.read(["2026-04"]).inputFiles()
    table.replace_partitions(rows(("2026-06", 3)), ["2026-05", "2026-06"])
    assert collect_sorted_rows(table.read()) == [("2026-04", 1), ("2026-06", 3)]
    assert table.read(["2026-04"]).inputFiles() == april_files


def test_failed_or_uncommitted_write_leaves_table_unchanged(table, rows):
    with pytest.raises(PySparkException):
        table.replace(
            table.read().selectExpr("month", "IF(n = 2, raise_error('stop'), n) AS n")
        )
    uncommitted = table.stage(rows(("2026-07", 9)))
    assert collect_sorted_rows(table.read()) == [("2026-04", 1), ("2026-05", 2)]
    assert f"{table.path}/{uncommitted.write}" in table.unused_folders()


def test_commit_fails_after_concurrent_write(table, rows):
    stale_write = table.stage(rows(("2026-07", 9)))
    table.append(rows(("2026-05", 3)))
    with pytest.raises(FileExistsError):
        table.commit(stale_write)


def test_compaction_preserves_rows_and_batch_id(table, rows):
    table.append(rows(("2026-05", 3)), batch_id=4)
    assert collect_sorted_rows(table.read_last_write()) == [("2026-05", 3)]
    table.compact()
    assert collect_sorted_rows(table.read()) == [
        ("2026-04", 1),
        ("2026-05", 2),
        ("2026-05", 3),
    ]
    assert len(table.read().inputFiles()) == 2
    assert table.has_batch(4) and not table.has_batch(5)


def test_small_appends_are_compacted_automatically(table, rows, monkeypatch):
    monkeypatch.setattr(versioned, "APPENDS_PER_MERGE", 3)
    initial_files = set(table.read().inputFiles())
    for batch in range(7):
        table.append(rows(("2026-06", batch)), batch_id=batch)
        assert collect_sorted_rows(table.read_last_write()) == [("2026-06", batch)]
    assert collect_sorted_rows(table.read(["2026-06"])) == [
        ("2026-06", batch) for batch in range(7)
    ]
    assert len(table.read(["2026-06"]).inputFiles()) == 3
    assert initial_files < set(table.read().inputFiles())


def test_journal_reads_entries_from_other_writers(spark, tmp_path):
    reader = Journal(spark, str(tmp_path))
    assert reader.latest() is None
    for number in range(1, 20):
        writer = Journal(spark, str(tmp_path))
        writer.add(len(writer) + 1, {"number": number})
        assert reader.latest() == {"number": number}


def test_managed_table_is_not_overwritten(spark, rows, tmp_path):
    layer = Layer(spark, "occupied", str(tmp_path))
    rows(("2026-04", 1)).write.saveAsTable("occupied.totals")
    with pytest.raises(FileExistsError, match="managed table"):
        layer.put_table("totals", "n int", str(tmp_path / "new"), "A replacement.")
    assert collect_sorted_rows(spark.table("occupied.totals")) == [("2026-04", 1)]


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    materialized_df = materialize(rows(("2026-04", 1)), "test")
    assert spark.conf.get("spark.checkpoint.dir") in materialized_df.inputFiles()[0]


def test_export_round_trips_across_part_files_and_input_splits(spark, tmp_path):
    lines = [
        (file_name, line_no, "campaigns", f"{file_name} {line_no}" * (line_no % 3))
        for file_name in ("a.csv", "b é/%2F+~*.csv")
        for line_no in range(1, 120)
    ]
    export_dir = str(tmp_path / "export")
    reversed_df = create_literal_table(
        spark, lines[::-1], get_schema_ddl("extract_lines")
    )
    write_export(reversed_df, export_dir, lines_per_piece=50)
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "300"):
        assert collect_sorted_rows(
            read_export(spark, export_dir, "campaigns")
        ) == sorted(lines)


@pytest.fixture
def export(tmp_path):
    """Write plain CSV files that mimic a user-supplied export, with synthetic data errors."""
    files = {
        "advertisers.csv": "﻿Id,Name,Parent\r\nA1,Larch ,A1\r\nA1,Larch ,A1\r\n\r\nA2,x\r\n",
        "campaigns/all.csv": "h\nC1,A1,Spring,US,,,\nC2,A1,One,US,,,\nC2,A1,Two,US,,,\nC3,,,,,,\n",
        "line_items.csv": "h\nL1,C1,CPM,10,4000.0,,2026-06-01,2026-06-30",
        "delivery_daily/may/part 1.csv": "h\nL1,2026-05-31,n/a,1,1.00,2026-05\n",
        "delivery_daily/june/part 1.csv": "h\nL1,2026-06-02,1000,1,1.00,2026-06\n",
    }
    for file_name, text in files.items():
        path = Path(tmp_path, "export", file_name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path / "export")


def test_load_raw_is_idempotent(spark, export, tmp_path):
    for _ in range(2):
        loaded = load_raw(spark, export, str(tmp_path / "out"))
    assert (
        collect_sorted_rows(spark.table("raw.advertisers"))
        == [("A1", "Larch ", "A1")] * 2
    )
    assert spark.table("raw.line_items").first().contracted_impressions == "4000.0"
    assert spark.table("raw.billing_adjustments").isEmpty()
    assert collect_sorted_rows(spark.table("quarantine.raw_advertisers")) == [
        ("advertisers.csv", 5, "A2,x", "field_count", None)
    ]
    assert ("advertisers.csv", "advertisers", 5, 2, 1, 2, 0) in collect_sorted_rows(
        reconcile_line_counts(loaded)
    )


def test_missing_export_raises_instead_of_truncating_raw_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_raw(spark, str(tmp_path / "mistyped"), str(tmp_path / "out"))


def test_build_from_export_quarantines_invalid_rows_with_reasons(
    spark, export, tmp_path
):
    book, quality_result = build_from_export(spark, export, str(tmp_path / "out"))
    assert quality_result.passed
    at_risk_df = book.select("fct_line_items", "line_item_id", "revenue_at_risk_usd")
    assert collect_sorted_rows(at_risk_df) == [("L1", 30)]
    assert collect_sorted_rows(
        spark.table("quarantine.stg_campaigns").drop("file_name", "line_text")
    ) == [
        (3, "conflicting_id", None),
        (4, "conflicting_id", None),
        (5, "missing_value", "advertiser_id"),
    ]
    assert collect_sorted_rows(spark.table("quarantine.stg_delivery_daily")) == [
        (
            "may/part 1.csv",
            2,
            "L1,2026-05-31,n/a,1,1.00,2026-05",
            "bad_number",
            "impressions",
        )
    ]
