"""Predict at mid-flight which contracts will underdeliver.

Being behind pace at the midpoint matters little for a flight that is ramping up, but a lot for one
that is tailing off. A logistic regression learns this from completed flights, using their
first-half pace, pace trend and price as features.
"""

from datetime import date

from pyspark.sql import DataFrame

from flightbook.functions.sql_text import exprs, literal
from flightbook.learning.flights import (
    get_impression_contracts,
    compute_daily_pace,
    impressions_where,
    mean_pace,
)
from flightbook.learning.regression import fit_logistic
from flightbook.sources.scratch import materialize
from flightbook.warehouse.book import Book

MIN_FLIGHT_DAYS = 14
UNDERDELIVERY_THRESHOLD = "0.9"
# The prior and its strength: without training data, assume a flight keeps its first-half pace.
_PRIOR_LOG_ODDS = f"4 * ({UNDERDELIVERY_THRESHOLD} - first_half)"
_L2_PENALTY = 0.3

_FEATURES = (
    "first_half",
    "early",
    "middle",
    "late",
    "ln((late + 0.1) / (early + 0.1))",
    "greatest(late - early, 0)",
    "greatest(late - early - 0.5, 0)",
    "days_present",
    "ln(1 + greatest(rate, 0))",
    "rate IS NULL",
)


def _build_examples(book: Book, max_end_date: date) -> DataFrame:
    """Build one labeled row per completed flight, with the pace in each third of its first half."""
    flights_df = get_impression_contracts(book["line_items"]).filter(
        f"days >= {MIN_FLIGHT_DAYS} AND flight_end <= {literal(max_end_date)}"
    )
    delivered = impressions_where("event_date_local <= flight_end")
    segment_index = "floor(3 * datediff(event_date_local, flight_start) / (days div 2))"
    first_half_pace = f"{impressions_where('part < 3')} / (contracted_impressions / days * (days div 2))"
    return (
        compute_daily_pace(flights_df, book["delivery_daily"])
        .selectExpr("*", f"{segment_index} AS part")
        .groupBy("line_item_id", "contracted_impressions", "rate", "days", "flight_end")
        .agg(
            *exprs(
                f"{delivered} < {UNDERDELIVERY_THRESHOLD} * contracted_impressions AS fell_short",
                f"least(greatest({first_half_pace}, 0), 2) AS first_half",
                f"{mean_pace('part = 0')} AS early",
                f"{mean_pace('part = 1')} AS middle",
                f"{mean_pace('part = 2')} AS late",
                "count_if(part IN (0, 1, 2)) / (days div 2) AS days_present",
            )
        )
    )


def predict_underdelivery(
    book: Book, train_end_date: date, score_end_date: date
) -> DataFrame:
    """Train on flights ending by `train_end_date`; score later ones ending by `score_end_date`."""
    examples_df = materialize(
        book.by_line_item(lambda partition: _build_examples(partition, score_end_date)),
        "shortfall",
    )
    train_df = examples_df.filter(f"flight_end <= {literal(train_end_date)}")
    probability = fit_logistic(
        train_df, _FEATURES, "fell_short", _PRIOR_LOG_ODDS, _L2_PENALTY
    )
    return examples_df.filter(f"flight_end > {literal(train_end_date)}").selectExpr(
        "line_item_id", "fell_short", f"round({probability}, 8) AS probability"
    )
