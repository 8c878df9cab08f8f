"""Forecast next month's impressions for active contracts.

Flights ramp up, tail off or peak in the middle, so the average to date is a poor predictor. Each
past month end is used as a labeled training example. A ridge regression learns how the future pace
differs from the previous week's, given the flight's delivery curve and progress.

Pace is normalized by the flight's average daily volume to date or its contracted daily volume,
whichever is greater. This keeps overdelivering flights on the same scale, so one model fits all.
"""

from datetime import date

from pyspark.sql import DataFrame

from flightbook.functions.sql_text import exprs, literal
from flightbook.learning.flights import (
    MAX_PACE,
    get_impression_contracts,
    compute_daily_pace,
    impressions_where,
    mean_pace,
    pace_expr,
)
from flightbook.learning.regression import fit_linear
from flightbook.sources.scratch import materialize
from flightbook.warehouse.book import Book

MIN_ELAPSED_DAYS = 7
# Regularization toward last week's pace, in units of sample weight (a full flight weighs about 1).
_L2_PENALTY = 0.002

# Features are interactions between pace to date and flight progress, so the model can adjust the
# pace differently early and late in a flight.
_LEVEL_FEATURES = ("last_week", "last_fortnight", "so_far", "at_launch", "is_live")
_TIMING_FEATURES = (
    "1",
    "horizon / days",
    "horizon * age / pow(days, 2)",
    "horizon * pow(age, 2) / pow(days, 3)",
)
_FEATURES = [
    f"{level} * {timing}" for level in _LEVEL_FEATURES for timing in _TIMING_FEATURES
]


def _build_examples(book: Book, start_date: date, cutoff: date) -> DataFrame:
    """Build features and actuals for each contract at each month end when it was active."""
    first_month = f"trunc(greatest(flight_start, {literal(start_date)}), 'month')"
    end_date = f"least(flight_end, {literal(cutoff)})"
    month_offsets = f"sequence(0, int(months_between({end_date}, {first_month})))"
    month_end = f"least(last_day(add_months({first_month}, n)), {literal(cutoff)})"
    month_ends = f"array_distinct(transform(filter({month_offsets}, n -> n >= 0), n -> {month_end}))"
    is_active = (
        f"datediff(day, flight_start) + 1 >= {MIN_ELAPSED_DAYS} AND flight_end > day"
    )
    flights_df = get_impression_contracts(book["line_items"]).selectExpr(
        "*", f"filter({month_ends}, day -> {is_active}) AS cutoffs"
    )
    is_recent = "day > age - 14 AND day <= age"
    is_launch = "day > 0 AND day <= least(age, greatest(7, days / 10))"
    avg_daily_volume = """sum(IF(day > 0 AND day <= age, greatest(impressions, 0), 0))
        OVER (PARTITION BY line_item_id, cutoff) / age"""
    return (
        compute_daily_pace(
            flights_df.filter("size(cutoffs) > 0"), book["delivery_daily"]
        )
        .selectExpr("*", "explode(cutoffs) AS cutoff")
        .selectExpr(
            "*",
            "datediff(cutoff, flight_start) + 1 AS age",
            "datediff(least(flight_end, last_day(cutoff + 1)), cutoff) AS horizon",
            "datediff(event_date_local, flight_start) + 1 AS day",
        )
        .selectExpr(
            "* EXCEPT (pace)", f"greatest({avg_daily_volume}, even_volume) AS unit"
        )
        .selectExpr("*", pace_expr("unit"))
        .groupBy(
            "line_item_id", "contracted_impressions", "days", "cutoff", "age", "horizon"
        )
        .agg(
            *exprs(
                f"{impressions_where('day <= age')} AS served",
                f"{impressions_where('day > age AND day <= age + horizon')} AS actual_impressions",
                f"{impressions_where(is_recent)} / least(age, 14) AS recent_volume",
                f"{mean_pace('day > age - 7 AND day <= age')} AS last_week",
                f"{mean_pace(is_recent)} AS last_fortnight",
                f"{mean_pace(is_launch)} AS at_launch",
                "sum(IF(day > 0 AND day <= age, pace, 0)) / age AS so_far",
                "max(IF(day > age - 3 AND day <= age AND pace > 0, 1, 0)) AS is_live",
                "max(unit) * horizon AS at_full_pace",
            )
        )
    )


def forecast_impressions(book: Book, cutoff: date) -> DataFrame:
    """Return predicted, straight-line baseline and actual impressions for each active contract.

    The forecast runs from the day after `cutoff` to the end of that day's month. Delivery after
    the cutoff is used only for the actuals.
    """
    (start_date,) = book["delivery_daily"].selectExpr("min(event_date_local)").first()
    start_date = min(start_date or cutoff, cutoff)
    examples_df = materialize(
        book.by_line_item(
            lambda partition: _build_examples(partition, start_date, cutoff)
        ),
        "forecast",
    )
    future_pace = f"least(greatest(actual_impressions / at_full_pace, 0), {MAX_PACE})"
    train_df = examples_df.filter(f"cutoff + horizon <= {literal(cutoff)}")
    pace_delta = fit_linear(
        train_df, _FEATURES, f"{future_pace} - last_week", "horizon / days", _L2_PENALTY
    )
    prediction = f"(last_week + {pace_delta}) * at_full_pace"
    return examples_df.filter(f"cutoff = {literal(cutoff)}").selectExpr(
        "line_item_id",
        "contracted_impressions",
        "actual_impressions",
        "served / age * horizon AS baseline_impressions",
        f"round(greatest({prediction}, 0), 2) AS predicted_impressions",
    )
