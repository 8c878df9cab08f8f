"""Detect, sort and mask text spans using only built-in Spark functions.

A span is a struct of `kind`, `start`, `end` and `detail`. `detail` is null for spans matched by a
fixed pattern, and otherwise describes what the span was inferred to be. No step is quadratic in the
number of spans, so long texts with many spans are safe to process.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightbook.llm.columns import let, make_struct, prefix_scan

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches. `pattern` must not match the empty string.

    Each match has a `value`, `start` and `end`, plus the text `before` and `after` it, up to the
    adjacent matches.
    """

    def build_match_structs(values: Column, gaps: Column) -> Column:
        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(strides, operator.add),
            lambda end, i: make_struct(
                value=values[i],
                start=end - F.length(values[i]),
                end=end,
                before=gaps[i],
                after=gaps[i + 1],
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda bound_gaps: build_match_structs(values, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def span(kind: str, match: Column, detail: Column | None = None) -> Column:
    return make_struct(
        kind=F.lit(kind),
        start=match.start,
        end=match.end,
        detail=F.lit(detail).cast("string"),
    )


@dataclass(frozen=True)
class Detector:
    """A regex and a match validator. Invalid matches are dropped without trying a shorter match."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = F.isnotnull

    def find(self, text: Column) -> Column:
        accepted = F.filter(
            find_matches(text, self.pattern), lambda match: self.accepts(match.value)
        )
        return F.transform(accepted, lambda match: span(self.kind, match))

    def describes(self, value: Column) -> Column:
        """Check whether the entire value matches the pattern and passes validation."""
        return F.when(
            value.rlike(rf"\A(?:{self.pattern})\z"), self.accepts(value)
        ).otherwise(False)


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset. The sort is stable."""
    return F.array_sort(spans, lambda left, right: left.start - right.start)


def detect_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return the spans from all detectors, sorted by start offset and then detector order."""
    return sort_by_start(F.concat(*(detector.find(text) for detector in detectors)))


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset preceding each sorted span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(spans.end, 0), F.greatest)


def add_inferred_spans(detected: Column, inferred: Column) -> Column:
    """Return all detected spans plus any inferred spans that extend coverage, sorted by start."""

    def drop_redundant(spans: Column, max_ends: Column) -> Column:
        return F.filter(spans, lambda s, i: s.detail.isNull() | (s.end > max_ends[i]))

    return let(
        sort_by_start(F.concat(detected, inferred)),
        lambda spans: let(
            _running_max_end(spans), lambda max_ends: drop_redundant(spans, max_ends)
        ),
    )


def _default_placeholder(found: Column) -> Column:
    return F.concat(F.lit("["), F.upper(found.kind), F.lit("]"))


def mask_spans(
    text: Column,
    spans: Column,
    placeholder: Callable[[Column], Column] = _default_placeholder,
) -> Column:
    """Replace spans with placeholders such as `[EMAIL]`. Spans must be sorted by start offset.

    Overlapping spans share the first span's placeholder. Text with no spans, including null, is
    returned unchanged.
    """

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        # UTF-32 is fixed-width, so slices can be indexed directly; UTF-8 needs a linear scan.
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), segment), "UTF-32")

        segments = F.transform(
            spans,
            lambda s, i: F.when(
                s.start >= max_ends[i],
                F.concat(slice_text(max_ends[i], s.start), placeholder(s)),
            ),
        )
        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(segments, ""), suffix)

    masked = let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            _running_max_end(spans), lambda max_ends: build_masked_text(utf32, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)
