"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import pytest

from flightbook.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm import plain
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_and_verify,
)

EDGE_CASE_TEXTS = [
    "😀 a@b.c_d@e.f x@y ann.lee+x@mail.example.org. @example.org",
    "1.2.3.4.5.6.7.8 256.1.1.1 1.1.1.0000255 1.1.1.99999999999999999999 10.0.0",
    "4111 1111-1111 1111, 4111111111111112, 4111111111111111 1, 4111  1111 1111 1111",
    "+1 (555) 010-0000. +1 555 +123456789 +1234567890123456 +1 (826) 555-4081 190.137.223.204",
]


@pytest.fixture(scope="module")
def scanned(spark):
    texts = [
        *(f"Ring me on +1 (555) 010-{n:04d} today" for n in range(60)),
        # Local numbers appear first in the same context as the seed matches, then in a new context.
        *(f"ring me on 555-01{n:02d} today. Fax 555-01{n:02d}" for n in range(15)),
        "Fax 020 7946 0000",
        *(f"invoice 2026-{n:05d}" for n in range(40)),
        *["invoice +1 (555) 010-9999"] * 200,
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS + texts), *make_edge_case_rows()]
    return collect_and_verify(
        find_personal_data(create_documents_df(spark, rows)), rows, "spans"
    )


def test_known_pii_formats_match_reference(scanned):
    for row in scanned:
        known_format_spans = [
            (s["kind"], s["start"], s["end"])
            for s in row["spans"]
            if s["kind"] != "context"
        ]
        assert known_format_spans == plain.personal_data(row["text"])


def test_confidence_propagates_from_seeds_to_new_patterns_ignoring_duplicates(scanned):
    context_matches = {
        (row["text"][span["start"] : span["end"]], span["detail"])
        for row in scanned
        for span in row["spans"]
        if span["kind"] == "context"
    }
    local_numbers = {f"555-01{n:02d}" for n in range(15)}
    assert context_matches == {
        (number, "phone") for number in local_numbers | {"020 7946 0000"}
    }


def test_masks_detected_pii_and_handles_very_long_tokens(spark):
    long_text = "7" * 200_000 + " " + "x" * 200_000 + " @"
    rows = [
        (1, f"{generate_text(1, 3)} ann@example.org é 10.0.0.1"),
        (2, "+1 (826) 555-4081 190.137.223.204"),
        (3, "a@" + "b." * 100_000 + "c!"),
        (4, long_text),
        (5, None),
    ]
    docs_df = create_documents_df(spark, rows)
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    assert dict(masked_df.select("doc_id", "text").collect()) == {
        1: f"{generate_text(1, 3)} [EMAIL] é [IP]",
        2: "[PHONE] [IP]",
        3: "[EMAIL]!",
        4: long_text,
        5: None,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_and_verify(
            find_personal_data(create_documents_df(spark, [])), [], "spans"
        )
        == []
    )
