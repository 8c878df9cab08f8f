"""Delivery-risk reports from the marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightbook.functions import labels
from flightbook.functions.pacing import IS_IMPRESSION_CONTRACT
from flightbook.functions.sql_text import literal
from flightbook.operators.ranking import with_rank_and_total, sort_result
from flightbook.warehouse.book import Book


def _select_contract_pacing(book: Book, *columns: str) -> DataFrame:
    """Select the given pacing fact columns, plus `flight_end`, for impression contracts."""
    terms_df = book.select(
        "dim_line_items", "line_item_id", "pricing_model", "flight_end"
    )
    pacing_df = book.select(
        "fct_line_items", "line_item_id", "contracted_impressions", *columns
    )
    return pacing_df.join(terms_df, "line_item_id").filter(IS_IMPRESSION_CONTRACT)


def _risk_sort_order() -> list[Column]:
    """Return the sort keys: revenue at risk descending, then pacing ratio ascending.

    A large contract that is slightly behind matters more than a small one that is far behind.
    """
    return [F.desc_nulls_last("revenue_at_risk_usd"), F.asc_nulls_last("pacing_ratio")]


def rank_by_risk(pacing_df: DataFrame) -> DataFrame:
    """Format pacing rows with a `campaign_name` as a report, highest revenue at risk first."""
    report_df = pacing_df.selectExpr(
        "line_item_id",
        f"coalesce(campaign_name, {literal(labels.NO_CAMPAIGN)}) AS campaign_name",
        "pacing_as_of_date",
        "contracted_impressions",
        "expected_impressions_to_date",
        "delivered_impressions_to_date AS delivered_impressions",
        "CAST(elapsed_share AS DECIMAL(18,4)) AS flight_elapsed_share",
        "CAST(pacing_ratio AS DECIMAL(18,4)) AS pacing_ratio",
        "shortfall_to_date_impressions AS shortfall_to_date",
        "shortfall_full_contract_impressions AS shortfall_full_contract",
        "CAST(revenue_at_risk_usd AS DECIMAL(18,2)) AS revenue_at_risk_usd",
    )
    return sort_result(report_df, *_risk_sort_order())


def delivery_risk(book: Book) -> DataFrame:
    """Rank impression contracts by the revenue lost if their shortfall is never delivered."""
    pacing_df = _select_contract_pacing(
        book,
        "campaign_id",
        "pacing_as_of_date",
        "elapsed_share",
        "expected_impressions_to_date",
        "delivered_impressions_to_date",
        "pacing_ratio",
        "shortfall_to_date_impressions",
        "shortfall_full_contract_impressions",
        "revenue_at_risk_usd",
    )
    campaigns_df = book.select("dim_campaigns", "campaign_id", "campaign_name")
    return rank_by_risk(pacing_df.join(campaigns_df, "campaign_id", "left"))


def rank_by_pacing(book: Book) -> DataFrame:
    """Return expected and delivered volume per impression contract, lowest pacing ratio first."""
    volume_columns = ("expected_impressions_to_date", "delivered_impressions_to_date")
    pacing_df = _select_contract_pacing(book, *volume_columns, "pacing_ratio")
    return sort_result(pacing_df, F.asc_nulls_last("pacing_ratio")).selectExpr(
        "line_item_id",
        "contracted_impressions",
        *volume_columns,
        "CAST(pacing_ratio AS DECIMAL(18,4)) AS pacing_ratio",
    )


def build_escalation_queues(book: Book) -> DataFrame:
    """Group contracts with revenue at risk into ranked work queues per brand and action.

    A contract with no brand has no owner, so its mapping must be fixed first. A completed flight is
    escalated because its shortfall is final; an active flight is watched if it is behind schedule.
    """
    at_risk_df = (
        _select_contract_pacing(
            book,
            "parent_advertiser_id",
            "pacing_as_of_date",
            "pacing_ratio",
            "shortfall_to_date_impressions",
            "revenue_at_risk_usd",
        )
        .filter("revenue_at_risk_usd > 0")
        .selectExpr(
            "line_item_id",
            "parent_advertiser_id",
            """CASE
                WHEN parent_advertiser_id IS NULL THEN 'fix_mapping'
                WHEN flight_end <= pacing_as_of_date THEN 'escalate'
                WHEN shortfall_to_date_impressions > 0 THEN 'watch'
                ELSE 'on_track'
            END AS action""",
            "pacing_ratio",
            "revenue_at_risk_usd",
        )
    )
    partition_keys = ["parent_advertiser_id", "action"]
    sort_order = [*_risk_sort_order(), "line_item_id"]
    ranked_df = with_rank_and_total(
        at_risk_df, partition_keys, sort_order, amount="revenue_at_risk_usd"
    )
    return ranked_df.selectExpr(
        *at_risk_df.columns,
        "rank AS queue_rank",
        "CAST(total AS DECIMAL(38,6)) AS queue_risk_usd",
    )
