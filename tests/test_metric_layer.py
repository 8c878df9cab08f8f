"""Tests for plan resolution, metric model validation and model extensions."""

import re
from dataclasses import replace
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from flightbook.plans.layer import MetricLayer, StaleModelError
from flightbook.plans.model import MetricModel
from flightbook.plans.resolve import Plan, PlanRejectedError, resolve
from flightbook.plans.validation import validate_saved_plans
from flightbook.sources.tables import read_table
from flightbook.warehouse.book import Book
from tests.support import get_final_plan, collect_sorted_rows

MODEL = MetricModel.load()


@pytest.fixture
def extended(spark, clean_folder, tmp_path):
    def create_layer(declarations):
        path = tmp_path / "more.toml"
        path.write_text(declarations)
        return MetricLayer(
            Book.from_folder(spark, clean_folder), MetricModel.load(path)
        )

    return create_layer


def test_drops_redundant_and_incompatible_context_dimensions():
    plan = Plan(
        ["billed_revenue", "revenue_at_risk"],
        ["month", "advertiser", "campaign", "brand"],
    )
    resolved = resolve(MODEL, plan)
    assert resolved.dimensions == ["brand", "campaign"]
    assert resolved.notes == [
        "Dimension advertiser is dropped: brand rolls it up.",
        "Dimension month is dropped: there is no month in line_items.",
    ]


def test_drops_measures_incompatible_with_subject_dimension():
    resolved = resolve(MODEL, Plan(["billed_revenue"], ["line_item", "day"]))
    assert (resolved.measures, resolved.dimensions) == (
        ["net_revenue"],
        ["line_item", "day"],
    )
    assert [note.split()[1] for note in resolved.notes] == [
        "adjustments",
        "billed_revenue",
    ]


def test_malformed_and_inapplicable_filters_are_noted():
    plan = Plan(
        ["adjustments"], filters={"pricing_model": ["CPM"]}, months=["2026-06-30"]
    )
    resolved = resolve(MODEL, plan)
    assert resolved.filters == {"pricing_model": ["CPM"]}
    assert "'2026-06-30' is ignored" in resolved.notes[0]
    assert "pricing_model is not applied to adjustments" in resolved.notes[1]


@pytest.mark.parametrize(
    ("plan", "cause"),
    [
        (Plan(["clicks"], ["region"]), "no dimension region"),
        (Plan(["clicks"], filters={"device": ["phone"]}), "no dimension device"),
        (Plan(["happiness"]), "happiness is ignored"),
        (Plan(["adjustments"], ["line_item"]), "No measure is left"),
    ],
)
def test_rejected_plan_error_includes_cause(plan, cause):
    with pytest.raises(PlanRejectedError, match=cause):
        resolve(MODEL, plan)


@given(
    st.lists(st.sampled_from(list(MODEL.measures))),
    st.lists(st.sampled_from(list(MODEL.dimensions))),
)
def test_resolve_returns_valid_plan_and_is_idempotent(measures, dimensions):
    first = resolve(MODEL, Plan(["clicks", *measures], dimensions))
    for name in first.dimensions:
        assert set(first.sources) <= set(MODEL.dimensions[name].sources)
    second = resolve(MODEL, Plan(first.measures, first.dimensions))
    assert (second.measures, second.dimensions, second.notes) == (
        first.measures,
        first.dimensions,
        [],
    )


def test_saved_plan_validation_reports_rejection_reason(spark, awkward_folder):
    validated_df = validate_saved_plans(
        read_table(spark, awkward_folder, "metric_plans"), MODEL
    )
    assert validated_df.filter("plan_id = -1").first().notes == [
        "There is no dimension region."
    ]


def test_schema_drift_raises_stale_model_error(extended):
    declarations = """
        sources.web = "fct_visits"
        measures.views = { source = "delivery", column = "page_views" }
        measures.profit = { add = ["net_revenue"], subtract = ["overheads"] }

        [dimensions.city]
        sources = ["delivery"]
        column = "campaign_id"
        lookup = "dim_campaigns.city"
    """
    with pytest.raises(StaleModelError) as exc_info:
        extended(declarations)
    for name in ("fct_visits", "page_views", "overheads", "city"):
        assert name in str(exc_info.value)


def test_custom_measures_aggregate_correctly_in_subtotals(extended):
    layer = extended("""
        dimensions.basis = { sources = ["delivery"], column = "revenue_basis" }

        [measures]
        days = { source = "delivery", aggregate = "count_distinct", column = "event_date_local" }
        mean_clicks = { source = "delivery", aggregate = "mean", column = "clicks", places = 2 }
        unit_cost = { add = ["media_cost"], times = 1000, per = "impressions", places = 3 }
    """)
    measures = ["days", "mean_clicks", "unit_cost"]
    answer = layer.answer(Plan(measures, ["basis"], totals=True))
    assert [
        tuple(row) for row in answer.table().select("basis", *measures).collect()
    ] == [
        ("CPM_DELIVERED", 1, 900, Decimal("3.728")),
        ("FLAT_FEE_ALLOCATED", 30, 5, 2),
        ("ALL", 30, Decimal("33.87"), Decimal("3.666")),
    ]


def test_counts_rows_without_dimensions(extended):
    layer = extended(
        'measures.row_total = { source = "delivery", aggregate = "count" }'
    )
    assert collect_sorted_rows(layer.answer(Plan(["row_total"])).table()) == [(31,)]


def test_unmatched_filter_returns_one_row_only_for_global_aggregates(extended):
    layer = extended("")
    unmatched_filter = {"brand": ["Nobody"]}
    assert collect_sorted_rows(
        layer.answer(Plan(["clicks"], filters=unmatched_filter)).table()
    ) == [(None,)]
    assert collect_sorted_rows(
        layer.answer(Plan(["billed_revenue"], filters=unmatched_filter)).table()
    ) == [(0, 0, 0)]
    assert (
        collect_sorted_rows(
            layer.answer(
                Plan(["clicks"], ["month"], unmatched_filter, totals=True)
            ).table()
        )
        == []
    )


def test_label_filter_is_applied_to_fact_table_before_aggregation(spark, small_folder):
    layer = MetricLayer(Book.from_folder(spark, small_folder))
    by_market = Plan(["clicks"], ["market"])
    filtered_df = layer.answer(
        replace(by_market, filters={"market": ["APAC", "US"]})
    ).table()
    physical_plan = get_final_plan(filtered_df)
    partial_agg_match = re.search(
        r"keys=\[campaign_id#\d+\], functions=\[partial_sum", physical_plan
    )
    assert "LeftSemi" in physical_plan[partial_agg_match.end() :]
    expected = [
        row
        for row in collect_sorted_rows(layer.answer(by_market).table())
        if row[0] in ("APAC", "US")
    ]
    assert collect_sorted_rows(filtered_df) == expected and len(expected) == 2


def test_batched_plans_apply_filters_independently(spark, clean_folder):
    layer = MetricLayer(Book.from_folder(spark, clean_folder))
    plans = [
        Plan(["clicks"], ["market"], {"market": [market]}) for market in ("EMEA", "US")
    ]
    results_df = layer.answer_all(
        {plan_id: resolve(MODEL, plan) for plan_id, plan in enumerate(plans)}
    )
    assert collect_sorted_rows(results_df.select("plan_id", "market", "value")) == [
        (1, "US", 1050)
    ]


def test_large_limit_returns_same_rows_without_top_k(spark, small_folder, monkeypatch):
    layer = MetricLayer(Book.from_folder(spark, small_folder))
    ranking_plan = Plan(
        ["adjustments"], ["reason", "month"], totals=True, order_by="adjustments"
    )
    expected = layer.answer(ranking_plan).table().collect()
    assert (
        layer.answer(replace(ranking_plan, limit=10**9)).table().collect() == expected
    )
    monkeypatch.setattr("flightbook.operators.ranking.MAX_TOP_K", 3)
    limited_df = layer.answer(replace(ranking_plan, limit=7)).table()
    assert "TakeOrdered" not in get_final_plan(limited_df)
    assert limited_df.collect() == expected[:7] != expected
