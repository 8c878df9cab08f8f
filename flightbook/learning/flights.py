"""Flight-level features shared by the models."""

from pyspark.sql import DataFrame

from flightbook.functions.pacing import FLIGHT_DAYS
from flightbook.operators.delivery import sum_daily_impressions
from flightbook.operators.joins import prefilter_by_keys

# Cap the daily pace feature at this multiple of the contract's even daily volume so that a single
# spike is not mistaken for a trend.
MAX_PACE = 3


def get_impression_contracts(line_items: DataFrame) -> DataFrame:
    """Return valid CPM line items with flight length (`days`) and daily target (`even_volume`)."""
    return line_items.filter(
        "pricing_model = 'CPM' AND contracted_impressions > 0 AND flight_start <= flight_end"
    ).selectExpr(
        "*", f"{FLIGHT_DAYS} AS days", "contracted_impressions / days AS even_volume"
    )


def pace_expr(baseline: str) -> str:
    """Build the `pace` expression: daily impressions / `baseline`, clamped to [0, MAX_PACE]."""
    return f"nvl2(impressions, least(greatest(impressions / {baseline}, 0), {MAX_PACE}), NULL) AS pace"


def compute_daily_pace(flights: DataFrame, delivery: DataFrame) -> DataFrame:
    """Join flights to their daily `impressions` and add `pace`, where 1 is exactly on schedule.

    A flight with no delivery gets a single row with null delivery columns.
    """
    daily = sum_daily_impressions(prefilter_by_keys(delivery, flights, "line_item_id"))
    return flights.join(daily, "line_item_id", "left").selectExpr(
        "*", pace_expr("even_volume")
    )


def mean_pace(condition: str) -> str:
    """Build an aggregate that averages pace over days matching `condition`, defaulting to 0."""
    return f"coalesce(avg(IF({condition}, pace, NULL)), 0)"


def impressions_where(condition: str) -> str:
    """Build an aggregate that sums impressions over days matching `condition`, defaulting to 0."""
    return f"coalesce(sum(IF({condition}, impressions, NULL)), 0)"
