"""Secret detection using known patterns and randomness tests.

Generated keys pass randomness tests that words and identifiers fail, but shorter tokens are more
likely to pass by chance. Long words from the corpus serve as decoys (negative controls) to estimate
the false positive rate in each length band, and each band's threshold is raised to control the
false discovery rate. Everything runs as Spark expressions, in two scans and without shuffling text.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightbook.llm.columns import (
    add_fields,
    let,
    quoted_col,
    make_struct,
    sanitize_text,
)
from flightbook.llm.randomness import infer_encoding, randomness_p_value
from flightbook.llm.spans import (
    Detector,
    add_inferred_spans,
    detect_spans,
    mask_spans,
    find_matches,
    span,
)

# Known patterns: assignments to credential-like names, access key ids, and long hex strings.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT,
        lambda m: F.length(F.regexp_extract(m, _ASSIGNMENT, 2)) >= 6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
)

# Candidate minimum p-values for flagging a token. The lowest misses about one key in 200.
P_VALUE_THRESHOLDS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.35, 0.5)
_UNREACHABLE_THRESHOLD = 2.0
# Matches single-case and camel-case words, which are never reported.
_DECOY = r"\A(?:[A-Z]?[a-z]{2,}+(?:[A-Z][a-z]{2,}+)*+|[A-Z]++)\z"


def _score_candidate_tokens(text: Column, min_length: int) -> Column:
    """Return each candidate token's offsets, hash, encoding, length band, decoy flag and p-value."""

    def score_token(match: Column, encoding_info: Column) -> Column:
        token = match.value
        return make_struct(
            start=match.start,
            end=match.end,
            digest=F.xxhash64(token),
            encoding=encoding_info.encoding,
            band=F.floor(3 * F.log2(F.length(token))),
            decoy=token.rlike(_DECOY),
            p=F.when(encoding_info.isNull(), 0.0).otherwise(
                randomness_p_value(token, encoding_info.alphabet)
            ),
        )

    tokens = find_matches(text, f"[A-Za-z0-9+/_-]{{{min_length},}}")
    return F.transform(
        tokens, lambda m: let(infer_encoding(m.value), lambda e: score_token(m, e))
    )


def calibrate_thresholds(
    df: DataFrame,
    text_col: str = "text",
    false_discovery_rate: float = 0.05,
    min_length: int = 20,
) -> dict[int, float]:
    """Return the p-value threshold for each length band (three bands per doubling of length).

    Applies the Benjamini-Hochberg procedure with the decoys as the null distribution, choosing the
    lowest threshold at which the expected detections under the null are at most
    `false_discovery_rate` times the actual detections. Tokens are deduplicated before counting.
    The maximum text length limits the result to fewer than 100 bands.
    """
    tokens_df = df.select(
        F.inline(_score_candidate_tokens(sanitize_text(text_col), min_length))
    )
    is_decoy = F.col("decoy")

    def controls_fdr(threshold: float) -> Column:
        passes = F.col("p") >= threshold
        false_positive_rate = F.count_if(is_decoy & passes) / (F.count_if(is_decoy) + 1)
        return false_positive_rate * F.count_if(
            ~is_decoy
        ) <= false_discovery_rate * F.count_if(~is_decoy & passes)

    min_threshold = F.coalesce(
        *(F.when(controls_fdr(t), t) for t in P_VALUE_THRESHOLDS),
        F.lit(_UNREACHABLE_THRESHOLD),
    )
    distinct_df = tokens_df.select("band", "digest", "decoy", "p").distinct()
    return dict(distinct_df.groupBy("band").agg(min_threshold).collect())


def _detect_random_tokens(
    text: Column, thresholds: Mapping[int, float], min_length: int
) -> Column:
    by_band = F.lit(
        [
            thresholds.get(band, P_VALUE_THRESHOLDS[0])
            for band in range(max(thresholds, default=0) + 1)
        ]
    )
    random_tokens = F.filter(
        _score_candidate_tokens(text, min_length),
        lambda token: ~token.decoy
        & (token.p >= F.get(by_band, token.band.cast("int"))),
    )
    return F.transform(
        random_tokens, lambda token: span("random", token, token.encoding)
    )


def _detect_secret_spans(
    df: DataFrame, text_col: str, false_discovery_rate: float, min_length: int
) -> Column:
    if min_length < 2:
        raise ValueError("a token needs two symbols or more to be tested")
    thresholds = calibrate_thresholds(df, text_col, false_discovery_rate, min_length)
    return let(
        sanitize_text(text_col),
        lambda text: add_inferred_spans(
            detect_spans(text, SECRET_DETECTORS),
            _detect_random_tokens(text, thresholds, min_length),
        ),
    )


def find_secrets(
    df: DataFrame,
    text_col: str = "text",
    false_discovery_rate: float = 0.05,
    min_length: int = 20,
) -> DataFrame:
    """Add a `spans` column of known-pattern matches and other likely keys (kind `random`).

    A `random` span's detail is its encoding. Spans are sorted by start offset, then by
    `SECRET_DETECTORS` order. Null and empty texts have no spans, long texts are not truncated, and
    duplicate rows get identical spans. An existing `spans` column is overwritten. Empty input
    returns an empty DataFrame.
    """
    return add_fields(
        df,
        make_struct(
            spans=_detect_secret_spans(df, text_col, false_discovery_rate, min_length)
        ),
    )


def mask_secrets(
    df: DataFrame,
    text_col: str = "text",
    false_discovery_rate: float = 0.05,
    min_length: int = 20,
) -> DataFrame:
    """Replace the spans detected by `find_secrets` with `[SECRET]`, keeping all rows and columns.

    Overlapping spans share one placeholder. Texts without spans, including nulls, are unchanged.
    """
    secret_spans = _detect_secret_spans(df, text_col, false_discovery_rate, min_length)

    def mask_text(spans: Column) -> Column:
        masked = mask_spans(sanitize_text(text_col), spans, lambda _: F.lit("[SECRET]"))
        return F.when(F.size(spans) > 0, masked).otherwise(quoted_col(text_col))

    return df.withColumn(text_col, let(secret_spans, mask_text))
