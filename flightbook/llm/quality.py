"""Rule-based text quality filtering, with rules ordered by rejections per unit of cost.

Metrics are computed for every text, and texts that are too short or too repetitive fail the base
checks. The rest go through a rule cascade that short-circuits on the first rejection. Each rule's
cost and selectivity are profiled on a sample, which affects only the rule order, not which texts
are kept. Everything runs as Spark expressions, and no text is shuffled.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightbook.llm.columns import add_fields, let, make_struct, sanitize_text

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_METRIC_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)


@dataclass(frozen=True)
class Rule:
    """A quality rule. `rejects` takes a text and its metrics struct; a null result is a pass."""

    name: str
    rejects: Callable[[Column, Column], Column]


def _make_max_ratio_rule(
    name: str, pattern: str, max_ratio: float, metric_name: str
) -> Rule:
    return Rule(
        name,
        lambda text, metrics: F.regexp_count(text, F.lit(pattern))
        > max_ratio * metrics[metric_name],
    )


# Mostly based on Rae et al., "Scaling Language Models" (2021), excluding English-specific rules.
RULES = (
    _make_max_ratio_rule("shouting", r"\p{Lu}{2,}", 0.5, "n_words"),
    _make_max_ratio_rule("exclamations", "[!?]{2,}", 0.1, "n_words"),
    _make_max_ratio_rule(
        "letterless_words", r"(?:\A|\s)[^\s\p{L}]++(?!\S)", 0.3, "n_words"
    ),
    _make_max_ratio_rule(
        "bullet_lines", r"(?:\A|\n)[\t\x20]*+[-*•‣◦]\x20", 0.9, "n_lines"
    ),
    _make_max_ratio_rule(
        "trailing_off", r"(?:\.\.\.|…)[\t\r\x20]*+(?:\n|\z)", 0.3, "n_lines"
    ),
    Rule("symbols", lambda _, metrics: metrics.n_symbols > 0.1 * metrics.n_words),
    Rule(
        "word_length",
        lambda _, metrics: ~(metrics.word_chars / metrics.n_words).between(2, 15),
    ),
    Rule(
        "repeated_lines", lambda _, metrics: metrics.n_dup_lines > 0.5 * metrics.n_lines
    ),
    Rule("filler", lambda text, _: text.rlike("Lorem ipsum dolor")),
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate trigrams, sorting to make duplicates adjacent."""

    def count_covered_words(sorted_trigrams: Column) -> Column:
        duplicate_indices = F.filter(
            F.sequence(F.lit(1), F.size(sorted_trigrams) - 1),
            lambda i: sorted_trigrams[i].window == sorted_trigrams[i - 1].window,
        )
        pairs = F.transform(
            duplicate_indices,
            lambda i: F.array(sorted_trigrams[i - 1].start, sorted_trigrams[i].start),
        )
        starts = F.array_distinct(F.flatten(pairs))
        positions = F.flatten(
            F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
        )
        return F.size(F.array_distinct(positions))

    trigrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: make_struct(
            window=F.xxhash64(words[i], words[i + 1], words[i + 2]), start=i
        ),
    )
    return F.when(
        F.size(words) > 3, let(F.sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def measure(text: Column) -> Column:
    """Return a struct of text quality metrics. See `evaluate_quality` for the fields."""
    words_and_lines = make_struct(
        words=F.regexp_extract_all(text, F.lit(_WORD), 0),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)),
    )

    def compute_metrics(parts: Column) -> Column:
        counts = {
            "n_words": F.size(parts.words),
            "word_chars": F.length(F.concat_ws("", parts.words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_words(parts.words),
            "n_lines": F.size(parts.lines),
        }
        return make_struct(
            **{name: counts[name].cast("long") for name in _METRIC_NAMES}
        )

    return let(words_and_lines, compute_metrics)


def _fails_base_checks(metrics: Column) -> Column:
    is_repetitive = (
        100 * metrics.n_repeat_words > MAX_REPEATED_PERCENT * metrics.n_words
    )
    return (metrics.n_words < MIN_WORDS) | is_repetitive


def _time_verdict(predicate: Column) -> Column:
    """Return the predicate's result and its evaluation time on the executor, in nanoseconds."""
    clock = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    return let(
        clock,
        lambda start_ns: make_struct(rejects=predicate, nanoseconds=clock - start_ns),
    )


def profile_rules(
    df: DataFrame,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
    sample_rows: int = 2000,
) -> tuple[Counter[Rule], Counter[frozenset[Rule]]]:
    """Profile all rules on about `sample_rows` texts, excluding those that fail the base checks.

    Returns the nanoseconds spent on each rule, and how many texts each set of rules rejected.
    """
    fraction = min(1.0, sample_rows / max(df.count(), 1))
    text, metrics = F.col("text"), F.col("sizes")
    sample_df = df.sample(fraction, seed=1).select(
        sanitize_text(text_col).alias("text")
    )
    metrics_df = add_fields(sample_df, make_struct(sizes=measure(text))).filter(
        ~_fails_base_checks(metrics)
    )
    timed_results = F.array(
        *(_time_verdict(rule.rejects(text, metrics)) for rule in rules)
    )
    total_ns = F.array(
        *(F.sum(F.col("trials")[i].nanoseconds) for i in range(len(rules)))
    )
    by_outcome = add_fields(metrics_df, make_struct(trials=timed_results)).groupBy(
        "trials.rejects"
    )

    costs: Counter[Rule] = Counter()
    rejections: Counter[frozenset[Rule]] = Counter()
    for results, count, nanoseconds in by_outcome.agg(F.count("*"), total_ns).collect():
        costs.update(dict(zip(rules, nanoseconds, strict=True)))
        rejections[
            frozenset(r for r, rejected in zip(rules, results, strict=True) if rejected)
        ] += count
    return costs, rejections


def order_rules(
    rules: Sequence[Rule],
    costs: Mapping[Rule, float],
    rejections: Mapping[frozenset[Rule], int],
) -> list[Rule]:
    """Order rules greedily by how many of the remaining texts they reject per unit of cost.

    Ties are broken by lower cost, then by input order.
    """

    def score_rule(rule: Rule) -> tuple[float, float]:
        cost = max(costs.get(rule, 0), 1)
        return (
            sum(
                count
                for rule_set, count in remaining_counts.items()
                if rule in rule_set
            )
            / cost,
            -cost,
        )

    ordered_rules, remaining_rules, remaining_counts = [], list(rules), dict(rejections)
    while remaining_rules:
        best = max(remaining_rules, key=score_rule)
        remaining_rules.remove(best)
        ordered_rules.append(best)
        remaining_counts = {
            rule_set: count
            for rule_set, count in remaining_counts.items()
            if best not in rule_set
        }
    return ordered_rules


def evaluate_quality(
    df: DataFrame,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
    sample_rows: int = 2000,
) -> DataFrame:
    """Add quality metrics and filter results for each text.

    - `n_words`, `word_chars`: count of words split on ASCII whitespace, and their total code points.
    - `n_symbols`: count of characters in `#*$%&|<>`.
    - `n_lines`, `n_dup_lines`: count of non-blank lines, and of those duplicating an earlier line.
    - `n_repeat_words`: count of words covered by trigrams that occur more than once.
    - `base_failed`: the text has fewer than 50 words, or more than half of them are repeated.
    - `kept`: the text passed the base checks and every rule.
    - `rejected_by`: the first rule to reject the text. If several apply, this depends on timings.

    Null and empty texts get zero metrics and fail the base checks. Long texts are not truncated,
    and duplicate rows get identical results. Existing columns with the output names are
    overwritten. Empty input returns an empty DataFrame.
    """
    ordered_rules = (
        order_rules(rules, *profile_rules(df, rules, text_col, sample_rows))
        if rules
        else []
    )

    def apply_rules(text: Column, metrics: Column) -> Column:
        base_failed = _fails_base_checks(metrics)
        rejected_by = F.when(base_failed, F.lit(None).cast("string"))
        for rule in ordered_rules:
            rejected_by = rejected_by.when(rule.rejects(text, metrics), rule.name)
        metric_fields = {name: metrics[name] for name in _METRIC_NAMES}
        return let(
            rejected_by,
            lambda name: make_struct(
                **metric_fields,
                base_failed=base_failed,
                kept=~base_failed & name.isNull(),
                rejected_by=name
            ),
        )

    result = let(
        sanitize_text(text_col),
        lambda text: let(measure(text), lambda m: apply_rules(text, m)),
    )
    return add_fields(df, result)
