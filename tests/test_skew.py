"""Tests that rows with a skewed key are split across tasks when broadcast joins are disabled."""

from collections import Counter
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from flightbook.accounts.hierarchy import find_duplicate_clusters
from flightbook.ingest.project import flag_constraint_violations
from flightbook.operators.joins import build_key_set, aggregate_by_keys
from flightbook.operators.ranking import with_offset_value
from flightbook.operators.restatements import (
    apply_reports,
    get_latest_reports,
    compute_report_deltas,
)
from flightbook.session import session_setting

NUM_ROWS = 12_000
NUM_PARTITIONS = 24

# Adaptive query execution (AQE) thresholds, scaled down for the test data. Skew join
# optimization is not forced, so the operators must produce plans that are eligible for it.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
}


@pytest.fixture(autouse=True)
def as_on_a_cluster(spark):
    with ExitStack() as stack:
        for key, value in CLUSTER_LIKE_CONF.items():
            stack.enter_context(session_setting(spark, key, value))
        yield


@pytest.fixture
def numbers(spark):
    """Return a skewed DataFrame with a sequential `id` and `key` set to 0 in 75% of rows."""
    ids_df = spark.range(NUM_ROWS, numPartitions=NUM_PARTITIONS)
    return ids_df.selectExpr("id", "IF(id % 4 = 0, id, 0) AS key")


@pytest.fixture
def reports(numbers):
    return numbers.selectExpr(
        "string(key) AS line_item_id",
        "DATE '2026-06-01' AS event_date_local",
        "id AS impressions",
        "0L AS clicks",
        "CAST(id AS DECIMAL(18,2)) AS media_cost_usd",
        "'2026-06' AS billing_month",
        "TIMESTAMP '2026-06-02 00:00:00Z' AS received_at",
    )


def get_max_task_share(df):
    """Return the largest output row count of any final-stage task, as a fraction of `NUM_ROWS`."""
    arrow_table = df.withColumn("task", F.spark_partition_id()).toArrow()
    assert len(arrow_table) >= NUM_ROWS - 1
    return max(Counter(arrow_table["task"].to_pylist()).values()) / NUM_ROWS


def test_join_helpers_allow_skew_optimization_unlike_plain_group_by(numbers):
    assert (
        get_max_task_share(numbers.join(numbers.groupBy("key").max("id"), "key")) > 0.75
    )
    assert (
        get_max_task_share(
            numbers.join(aggregate_by_keys(numbers, ["key"], "max(id) AS top"), "key")
        )
        < 0.3
    )
    assert (
        get_max_task_share(
            numbers.join(build_key_set(numbers, "key"), "key", "left_semi")
        )
        < 0.3
    )


def test_latest_reports_and_deltas_handle_skewed_key(reports):
    assert get_max_task_share(get_latest_reports(reports)) < 0.3
    assert (
        get_max_task_share(
            compute_report_deltas(reports.filter("impressions = 4"), reports)
        )
        < 0.3
    )


def test_apply_reports_handles_skewed_existing_rows(reports):
    existing_df = reports.drop("received_at")
    assert (
        get_max_task_share(
            apply_reports(existing_df, reports.filter("impressions = 4"))
        )
        < 0.3
    )


def test_duplicate_clustering_handles_skewed_parent_id(numbers):
    accounts_df = numbers.selectExpr(
        "string(id) AS advertiser_id",
        "md5(string(id)) AS advertiser_name",
        "string(key) AS parent_advertiser_id",
    )
    assert get_max_task_share(find_duplicate_clusters(accounts_df)) < 0.3


def test_constraint_checks_handle_skewed_primary_key(numbers):
    records_df = numbers.selectExpr(
        "'accounts.csv' AS file_name",
        "id AS line_no",
        "string(NULL) AS fault",
        "string(NULL) AS fault_column",
        "string(key) AS advertiser_id",
        "string(id) AS advertiser_name",
        "'0' AS parent_advertiser_id",
    )
    assert (
        get_max_task_share(flag_constraint_violations(records_df, "advertisers")) < 0.3
    )


def test_with_offset_value_handles_skewed_group(numbers):
    assert (
        get_max_task_share(
            with_offset_value(numbers, ["key"], ["id"], 1, "id AS next_id")
        )
        < 0.3
    )
