import re

from pyspark.sql import functions as F

from flightbook.llm.columns import let, sanitize_text
from flightbook.llm.spans import Detector, detect_spans, mask_spans

DETECTORS = (Detector("run", "a+b"), Detector("tail", "bc+"))


def mask_text(spark, text_col):
    sanitized_col = sanitize_text("text")
    masked_col = let(
        detect_spans(sanitized_col, DETECTORS),
        lambda spans: mask_spans(sanitized_col, spans),
    )
    return spark.range(1).select(text_col.alias("text")).select(masked_col).first()[0]


def test_masking_merges_overlapping_spans_and_preserves_other_text(spark):
    text = "\ufeff😀 aabcc\ufeffé abab bc"
    assert mask_text(spark, F.lit(text)) == "\ufeff😀 [RUN]\ufeffé [RUN][RUN] [TAIL]"


def test_masks_all_spans_in_text_with_many_matches(spark):
    text = "é ab " * 30_000
    assert mask_text(spark, F.lit(text)) == re.sub("ab", "[RUN]", text)


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The input is deliberately invalid UTF-8.
    assert mask_text(spark, F.lit(b"\xff ab").cast("string")) == "\ufffd [RUN]"
