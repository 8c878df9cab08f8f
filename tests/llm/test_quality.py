from pyspark.sql import functions as F

from flightbook.llm.quality import Rule, evaluate_quality, order_rules, profile_rules
from tests.llm import plain
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_and_verify,
)

ADDED_COLUMNS = (*plain.measures(""), "kept", "rejected_by")
CLEAN_TEXT = generate_text(1, 120)
# Deliberately degraded texts, keyed by the rule that should reject them.
LOW_QUALITY_TEXTS = {
    "shouting": CLEAN_TEXT.upper(),
    "exclamations": CLEAN_TEXT.replace(" ", "!! "),
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "letterless_words": " ".join(
        f"{word} {n}00" for n, word in enumerate(CLEAN_TEXT.split())
    ),
    "bullet_lines": "\n".join(f"- {generate_text(n, 9)}" for n in range(9)),
    "trailing_off": "\n".join(f"{generate_text(n, 9)}..." for n in range(9)),
    "word_length": " ".join(generate_text(n, 9).replace(" ", "") for n in range(60)),
    "repeated_lines": CLEAN_TEXT + "\nmenu\n\nhome" * 3,
    "filler": f"Lorem ipsum dolor {CLEAN_TEXT}",
}


def test_metrics_match_reference_and_each_rule_rejects_low_quality_text(spark):
    repetitive_texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b a b a\na b a b a\n \n \n<>",
        CLEAN_TEXT * 2,
    ]
    rows = [
        *enumerate(
            [
                CLEAN_TEXT,
                generate_text(2, 49),
                *repetitive_texts,
                *LOW_QUALITY_TEXTS.values(),
            ]
        ),
        *make_edge_case_rows(),
    ]
    expected_rule_by_text = {text: name for name, text in LOW_QUALITY_TEXTS.items()}
    for row in collect_and_verify(
        evaluate_quality(create_documents_df(spark, rows)), rows, *ADDED_COLUMNS
    ):
        assert plain.measures(row["text"]).items() <= row.items()
        assert row["rejected_by"] == expected_rule_by_text.get(row["text"])
        assert row["kept"] == (
            not row["base_failed"] and row["text"] not in expected_rule_by_text
        )


def test_orders_rules_by_marginal_rejections_per_unit_cost():
    expensive, broad, redundant, narrow = rules = [Rule(name, None) for name in "abcd"]
    costs = {expensive: 100, broad: 2, redundant: 2, narrow: 2}
    rejections = {
        frozenset([expensive, broad, redundant]): 40,
        frozenset([expensive, broad]): 10,
    }
    rejections |= {frozenset([narrow]): 5, frozenset([expensive]): 30}
    assert order_rules(rules, costs, rejections) == [
        broad,
        narrow,
        expensive,
        redundant,
    ]
    assert order_rules(rules, {}, {}) == rules


def test_profiles_rule_costs_and_applies_cheaper_rule_first(spark):
    expensive = Rule(
        "dear", lambda text, _: F.length(F.sha2(F.repeat(text, 3000), 512)) > 0
    )
    cheap = Rule("cheap", lambda _, metrics: metrics.n_words > 60)
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 60 + n)) for n in range(20)]
    )
    costs, rejections = profile_rules(docs_df, [expensive, cheap])
    assert costs[expensive] > costs[cheap]
    assert rejections == {frozenset([expensive, cheap]): 19, frozenset([expensive]): 1}
    rejection_counts_df = (
        evaluate_quality(docs_df, [expensive, cheap]).groupBy("rejected_by").count()
    )
    assert dict(rejection_counts_df.collect()) == {"cheap": 19, "dear": 1}


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_and_verify(
            evaluate_quality(create_documents_df(spark, [])), [], *ADDED_COLUMNS
        )
        == []
    )
