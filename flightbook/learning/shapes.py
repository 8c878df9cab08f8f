"""Cluster completed flights by the shape of their delivery curve."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightbook.functions.pacing import FLIGHT_DAYS
from flightbook.functions.sql_text import exprs, literal
from flightbook.operators.joins import prefilter_by_keys
from flightbook.sources.scratch import materialize_with_metric
from flightbook.warehouse.book import Book

MIN_FLIGHT_DAYS = 28
NUM_CLUSTERS = 4

_SHARE_COLUMNS = ("share_1", "share_2", "share_3", "share_4")


def compute_quarter_shares(book: Book, max_end_date: date) -> DataFrame:
    """Return each completed flight's share of impressions in each quarter of its duration."""
    flights_df = book["line_items"].filter(
        f"flight_end <= {literal(max_end_date)} AND {FLIGHT_DAYS} >= {MIN_FLIGHT_DAYS}"
    )
    quarter_expr = f"4 * datediff(event_date_local, flight_start) div {FLIGHT_DAYS}"
    share_exprs = [
        f"sum(IF(quarter = {i}, impressions, 0)) / sum(impressions) AS {name}"
        for i, name in enumerate(_SHARE_COLUMNS)
    ]
    return (
        prefilter_by_keys(
            book["delivery_daily"].filter("impressions > 0"), flights_df, "line_item_id"
        )
        .distinct()
        .join(book.lookup(flights_df), "line_item_id")
        .filter("event_date_local BETWEEN flight_start AND flight_end")
        .selectExpr("line_item_id", f"{quarter_expr} AS quarter", "impressions")
        .groupBy("line_item_id")
        .agg(*exprs(*share_exprs))
    )


def cluster_shapes(book: Book, max_end_date: date) -> DataFrame:
    """Return the output of `compute_quarter_shares` with each flight's k-means `cluster`."""
    shares_struct = f"struct({', '.join(_SHARE_COLUMNS)})"
    shares_df, has_distinct_shapes = materialize_with_metric(
        book.by_line_item(
            lambda partition: compute_quarter_shares(partition, max_end_date)
        ),
        "shapes",
        f"min({shares_struct}) < max({shares_struct})",
    )
    if not has_distinct_shapes:
        return shares_df.selectExpr("*", "0 AS cluster")
    features_df = shares_df.withColumn(
        "features", array_to_vector(F.array(*_SHARE_COLUMNS))
    )
    kmeans = KMeans(
        k=NUM_CLUSTERS, seed=1, maxIter=20, tol=1e-3, predictionCol="cluster"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
