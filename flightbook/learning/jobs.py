"""Backtest jobs that read a directory of input tables or a published warehouse.

Each backtest trains on earlier data and predicts the last month or quarter up to the book's as-of
date, returning actuals alongside the predictions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from flightbook.functions.periods import Quarter, month_start
from flightbook.learning.click_rate import predict_click_rates
from flightbook.learning.forecast import forecast_impressions
from flightbook.learning.shapes import cluster_shapes
from flightbook.learning.underdelivery import predict_underdelivery
from flightbook.warehouse.store import open_book

_ONE_DAY = timedelta(days=1)


def learned_delivery_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast the last month's impressions for active contracts, as of the day before it began.

    The result includes the straight-line baseline and the actual impressions for comparison.
    """
    book = open_book(spark, input_dir)
    cutoff = book.as_of.replace(day=1) - _ONE_DAY
    return forecast_impressions(book, cutoff)


def learned_underdelivery_risk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the mid-flight underdelivery probability of flights that ended in the last quarter.

    A flight underdelivers if it ends more than 10% below its contracted impressions. Scoring at
    mid-flight leaves time to intervene.
    """
    book = open_book(spark, input_dir)
    train_end_date = month_start(Quarter.containing(book.as_of).months[0]) - _ONE_DAY
    return predict_underdelivery(book, train_end_date, book.as_of)


def learned_click_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the click-through rate for each line item and day in the last month.

    This is a fairer benchmark for daily clicks than the overall rate, which is also returned.
    """
    book = open_book(spark, input_dir)
    return predict_click_rates(book, book.as_of.replace(day=1), book.as_of)


def learned_delivery_shapes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group completed flights into four clusters by delivery curve.

    Pacing assumes even delivery. The clusters identify flights that break this assumption by
    starting slowly or finishing early.
    """
    book = open_book(spark, input_dir)
    return cluster_shapes(book, book.as_of)
