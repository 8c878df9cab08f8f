"""Click-through rate prediction using hierarchical shrinkage.

The predicted rate is a weekday rate times a line item effect (`level`). Line item effects are
shrunk towards their campaign's, campaign effects towards their market's, and market effects towards
the global baseline, with stronger shrinkage where click data is sparse. New and unknown line items
therefore fall back to the nearest available parent estimate.
"""

from datetime import date

from pyspark.sql import DataFrame

from flightbook.analysis.delivery import HAS_PLAUSIBLE_CLICKS
from flightbook.functions.sql_text import exprs, literal
from flightbook.operators.joins import aggregate_by_keys
from flightbook.sources.scratch import materialize
from flightbook.warehouse.book import Book

# Prior strength of the parent estimate, measured in clicks for a line item and in typical line
# items for a campaign or market.
PRIOR_CLICKS = 5
PRIOR_LINE_ITEMS = 5
# Approximate click count at which a weekday's own rate gets the same weight as the overall rate.
WEEKDAY_PRIOR_CLICKS = 100


def _compute_weekday_rates(history: DataFrame) -> tuple[float, list[float]]:
    """Return the overall click rate and the smoothed rate for each weekday, Monday to Sunday."""
    rows = history.groupBy("weekday").sum("impressions", "clicks").collect()
    totals = {weekday: (impressions, clicks) for weekday, impressions, clicks in rows}
    total_clicks = sum(clicks for _, clicks in totals.values())
    if not total_clicks:
        return 0.0, [0.0] * 7
    overall_rate = total_clicks / sum(impressions for impressions, _ in totals.values())
    weekday_totals = [totals.get(weekday, (0, 0)) for weekday in range(7)]
    prior_impressions = WEEKDAY_PRIOR_CLICKS / overall_rate
    return overall_rate, [
        (c + WEEKDAY_PRIOR_CLICKS) / (i + prior_impressions) for i, c in weekday_totals
    ]


def _shrinkage_expr(group: str, towards: str) -> str:
    return f"({group}_sum + {PRIOR_LINE_ITEMS} * {towards}) / ({group}_weight + {PRIOR_LINE_ITEMS})"


def _estimate_campaign_effects(
    line_item_stats: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Estimate each campaign's effect from its line items, shrunk towards the market effect."""
    by_campaign = (
        line_item_stats.groupBy("campaign_id")
        .agg(
            *exprs(
                "sum(weight) AS campaign_weight", "sum(weighted_level) AS campaign_sum"
            )
        )
        .join(campaigns, "campaign_id", "left")
    )
    by_market = aggregate_by_keys(
        by_campaign,
        ["market"],
        "sum(campaign_weight) AS market_weight",
        "sum(campaign_sum) AS market_sum",
    )
    market_effect = f"coalesce({_shrinkage_expr('market', towards='1')}, 1)"
    return by_campaign.join(by_market, "market", "left").selectExpr(
        "campaign_id",
        f"{_shrinkage_expr('campaign', towards=market_effect)} AS campaign_level",
    )


def _aggregate_delivery(book: Book, start_date: date, end_date: date) -> DataFrame:
    """Sum impressions and clicks by line item, weekday and `scored_day` (null for history)."""
    return (
        book["int_delivery_daily_deduplicated"]
        .filter(f"{HAS_PLAUSIBLE_CLICKS} AND event_date_local <= {literal(end_date)}")
        .selectExpr(
            "*",
            "weekday(event_date_local) AS weekday",
            f"IF(event_date_local < {literal(start_date)}, NULL, event_date_local) AS scored_day",
        )
        .groupBy("line_item_id", "weekday", "scored_day")
        .agg(*exprs("sum(impressions) AS impressions", "sum(clicks) AS clicks"))
    )


def predict_click_rates(book: Book, start_date: date, end_date: date) -> DataFrame:
    """Predict daily click rates per line item, training only on data before `start_date`."""
    summary = materialize(
        book.by_line_item(lambda part: _aggregate_delivery(part, start_date, end_date)),
        "click-rates",
    )
    overall_rate, weekday_rates = _compute_weekday_rates(
        summary.filter("scored_day IS NULL")
    )
    weekday_rate_expr = (
        f"array({', '.join(f'{rate!r}D' for rate in weekday_rates)})[weekday]"
    )

    line_item_stats = (
        summary.groupBy("line_item_id")
        .agg(
            *exprs(
                "sum(IF(scored_day IS NULL, clicks, 0)) AS seen",
                f"sum(IF(scored_day IS NULL, impressions * {weekday_rate_expr}, 0)) AS expected",
            )
        )
        .join(book["line_items"], "line_item_id", "left")
        .selectExpr(
            "line_item_id",
            "campaign_id",
            f"expected / (expected + {PRIOR_CLICKS}) AS weight",
            f"seen / (expected + {PRIOR_CLICKS}) AS weighted_level",
        )
    )
    line_item_effects = line_item_stats.join(
        _estimate_campaign_effects(line_item_stats, book["campaigns"]),
        "campaign_id",
        "left",
    ).selectExpr(
        "line_item_id",
        "weighted_level + (1 - weight) * coalesce(campaign_level, 1) AS level",
    )
    return (
        summary.filter("scored_day IS NOT NULL")
        .join(line_item_effects, "line_item_id", "left")
        .selectExpr(
            "line_item_id",
            "scored_day AS event_date_local",
            "impressions",
            "clicks",
            f"{overall_rate!r}D AS baseline_rate",
            f"round(least(level * {weekday_rate_expr}, 1), 10) AS predicted_rate",
        )
    )
