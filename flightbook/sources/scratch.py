"""Scratch paths and DataFrame materialization on the cluster's shared storage."""

import tempfile
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flightbook.sources.folders import Folder


@cache
def _local_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='flightbook-')}"


def _shared_folder(spark: SparkSession) -> str:
    """The library's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session, which has no other machines, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = _local_folder()
    return f"{base_dir.rstrip('/')}/flightbook"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path for a job with no output path. It is not deleted on exit."""
    return f"{_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def temporary_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path for intermediate data, deleted when the application exits."""
    return f"{Folder(spark, _shared_folder(spark)).new_temporary(prefix)}/data"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    This truncates lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics for choosing between a broadcast and a shuffle join.
    """
    path = temporary_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(
    df: DataFrame, prefix: str, metric_expr: str
) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and compute one aggregate metric in the same pass."""
    observation = Observation()
    observed_df = df.observe(observation, F.expr(f"{metric_expr} AS measured"))
    return materialize(observed_df, prefix), observation.get["measured"]
