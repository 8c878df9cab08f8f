"""PII detection using known formats and bootstrapped context patterns.

Addresses and numbers that match a detector are the seeds. The words around any identifier are its
context patterns, such as "call me at _". Patterns are scored by the identifiers they co-occur with,
and identifiers by their patterns; a few iterations over this bipartite graph propagate confidence
from the seeds (Agichtein and Gravano, "Snowball", 2000). High-confidence patterns then find
identifiers that no detector matches. Everything runs as Spark expressions, joins and aggregations,
and identifiers are only ever stored as hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightbook.llm.columns import (
    add_fields,
    document_key,
    let,
    quoted_col,
    make_struct,
    unique_column_name,
    sanitize_text,
)
from flightbook.llm.spans import (
    Detector,
    add_inferred_spans,
    detect_spans,
    mask_spans,
    find_matches,
    span,
)
from flightbook.operators.joins import aggregate_by_keys
from flightbook.sources.scratch import materialize, materialize_with_metric

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    weighted = F.transform(
        F.split(F.reverse(_digits(value)), "").cast("array<int>"), weight_digit
    )
    checksum = F.aggregate(weighted, F.lit(0), lambda acc, digit: acc + digit)
    return F.length(_digits(value)).between(14, 19) & (checksum % 10 == 0)


# Detectors for known formats. The lookbehinds and possessive quantifiers do not affect the matches:
# they keep the search linear and avoid stack overflows on very long runs of letters or digits.
PII_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"),
    ),
    Detector("card", r"[0-9](?:[\x20-]?[0-9]){13,}+", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(10, 15),
    ),
)

# Candidate identifiers: six or more alphanumeric characters with a digit or @ among them, or six
# or more digits with optional separators.
_IDENTIFIER = (
    r"(?<![A-Za-z0-9._%+@-])(?:"
    r"(?=[0-9._%+-]*+[A-Za-z@])(?=[A-Za-z._%+-]*+[0-9@])[A-Za-z0-9](?:[._%+@-]*+[A-Za-z0-9]){5,}+"
    r"|[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){5,}+)"
)
_CONTEXT_CHARACTERS = 48
# Pseudocount: a pattern is scored as if it had also occurred with this many non-PII identifiers.
_CONFIDENCE_SMOOTHING = 2


def _prefilter_text(text: Column) -> Column:
    """Blank out texts with no digit or @. Every match needs one, so most texts are skipped."""
    return let(text, lambda body: F.when(body.rlike("[0-9@]"), body).otherwise(""))


def _extract_context_patterns(match: Column) -> Column:
    """Build patterns from the previous word, the previous two words, and both adjacent words."""

    def tokenize(context: Column) -> Column:
        return F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)

    context_size = F.lit(_CONTEXT_CHARACTERS)
    space = F.lit(" ")
    prev_words = F.reverse(
        tokenize(F.substring(match.before, -context_size, context_size))
    )
    next_word = F.get(tokenize(F.substring(match.after, 1, context_size)), 0)
    base = F.concat(F.get(prev_words, 0), F.lit(" _"))
    return F.array_compact(
        F.array(
            base,
            F.concat(F.get(prev_words, 1), space, base),
            F.concat(base, space, next_word),
        )
    )


def find_mentions(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """Return each mention's `document`, `place`, hash (`instance`), `patterns` and known `kind`."""
    texts = docs.select(quoted_col(id_column), quoted_col(text)).toDF("id", "text")
    matches = add_fields(
        texts,
        make_struct(
            found=find_matches(_prefilter_text(sanitize_text("text")), _IDENTIFIER)
        ),
    )
    keyed = matches.filter(F.size("found") > 0).withColumn(
        "key", document_key("id", "text")
    )
    match = F.col("match")
    kinds = (
        F.when(detector.describes(match.value), detector.kind)
        for detector in PII_DETECTORS
    )
    return keyed.select("key", F.explode("found").alias("match")).select(
        F.col("key").alias("document"),
        make_struct(start=match.start, end=match.end).alias("place"),
        F.xxhash64(F.lower(match.value)).alias("instance"),
        _extract_context_patterns(match).alias("patterns"),
        F.coalesce(*kinds).alias("kind"),
    )


def learn_patterns(
    mentions: DataFrame,
    passes: int = 3,
    min_confidence: float = 0.7,
    min_support: int = 10,
) -> DataFrame:
    """Return each high-confidence `pattern`, the `kind` of PII it predicts, and its `confidence`.

    Confidence is the mean belief over a pattern's distinct identifiers, at least `min_support` of
    which must have nonzero belief, so duplicate documents have no effect. Seeds have belief 1, and
    other identifiers get the noisy-OR of their high-confidence patterns. Iteration stops early once
    total confidence no longer increases.
    """
    pairs = mentions.select(
        F.explode("patterns").alias("pattern"), "instance", "kind"
    ).distinct()
    degrees = aggregate_by_keys(pairs, ["pattern"], "count(*) AS degree").filter(
        f"degree >= {min_support}"
    )
    edges = materialize(pairs.join(degrees, "pattern"), "pattern-graph")
    seed_edges = edges.filter("kind IS NOT NULL").withColumn("belief", F.lit(1.0))
    unlabelled_edges = edges.filter("kind IS NULL").drop("kind")

    labelled_edges = seed_edges
    prev_total_confidence = 0.0
    for _ in range(max(passes, 1)):
        confidence = F.sum("belief") / (F.col("degree") + _CONFIDENCE_SMOOTHING)
        scored = labelled_edges.groupBy("pattern", "kind", "degree").agg(
            confidence.alias("confidence"), F.count("*").alias("support")
        )
        accepted = scored.filter(
            f"confidence >= {min_confidence} AND support >= {min_support}"
        )
        patterns, total_confidence = materialize_with_metric(
            accepted.select("pattern", "kind", "confidence"),
            "patterns",
            "sum(confidence)",
        )
        if (total_confidence or 0.0) - prev_total_confidence < 1e-6:
            break
        prev_total_confidence = total_confidence
        beliefs = aggregate_by_keys(
            unlabelled_edges.join(patterns, "pattern"),
            ["instance", "kind"],
            "1 - exp(sum(ln(1 - confidence))) AS belief",
        )
        labelled_edges = seed_edges.unionByName(
            unlabelled_edges.join(beliefs, "instance")
        )
    return patterns


def _with_spans(
    docs: DataFrame, text: str, id_column: str, output_column: str, **options
) -> DataFrame:
    mentions = materialize(find_mentions(docs, text, id_column), "mentions")
    join_key = unique_column_name(docs, "document")
    inferred_column = unique_column_name(docs, "revealed")
    inferred_spans = (
        mentions.filter("kind IS NULL")
        .select("document", "place", F.explode("patterns").alias("pattern"))
        .join(learn_patterns(mentions, **options), "pattern")
        .groupBy("document", "place")
        .agg(F.max(F.struct("confidence", "kind")).kind.alias("kind"))
        .groupBy("document")
        .agg(F.collect_list(span("context", F.col("place"), F.col("kind"))))
        .toDF(join_key, inferred_column)
    )
    detected_spans = let(
        _prefilter_text(sanitize_text(text)),
        lambda body: detect_spans(body, PII_DETECTORS),
    )
    keyed = docs.withColumns(
        {join_key: document_key(id_column, text), output_column: detected_spans}
    )
    joined = keyed.join(materialize(inferred_spans, "revealed"), join_key, "left")
    spans = add_inferred_spans(
        F.col(output_column), F.coalesce(F.col(inferred_column), F.array())
    )
    return add_fields(joined, make_struct(**{output_column: spans})).drop(
        join_key, inferred_column
    )


def find_personal_data(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id", **options
) -> DataFrame:
    """Add `spans`: all detector matches, plus learned pattern matches with kind `context`.

    The detail of an inferred span is the kind predicted by its highest-confidence pattern.
    `options` are passed to `learn_patterns`. Spans are sorted by start, with ties in the order of
    `PII_DETECTORS`. Null and empty texts have no spans, and long texts are scanned in full. Ids may
    be null or duplicated: each row gets the spans of its own text. An existing `spans` column is
    replaced, and empty input returns an empty DataFrame.
    """
    spans_column = unique_column_name(docs, "found")
    annotated = _with_spans(docs, text, id_column, spans_column, **options)
    return annotated.drop("spans").withColumnRenamed(spans_column, "spans")


def mask_personal_data(
    docs: DataFrame, text: str = "text", id_column: str = "doc_id", **options
) -> DataFrame:
    """Replace each PII span with a placeholder such as `[EMAIL]`, keeping all rows and columns.

    Adjacent numbers can prevent each other from matching, so any text that changed is scanned a
    second time. Texts without spans, including nulls, are left unchanged.
    """

    def mask_remaining(masked: Column) -> Column:
        return let(
            detect_spans(masked, PII_DETECTORS), lambda spans: mask_spans(masked, spans)
        )

    spans_column = unique_column_name(docs, "found")
    masked = let(
        F.col(spans_column),
        lambda spans: F.when(
            F.size(spans) > 0,
            let(mask_spans(sanitize_text(text), spans), mask_remaining),
        ),
    )
    annotated = _with_spans(docs, text, id_column, spans_column, **options)
    return annotated.withColumn(text, F.coalesce(masked, quoted_col(text))).drop(
        spans_column
    )
