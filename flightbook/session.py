"""Create and tune Spark sessions, and run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings affect performance only, not results.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid sorting delivery: use a shuffled hash join if every contract terms partition fits.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Nearly all delivery rows are distinct, so the first-level aggregation map would rarely hit.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# Parquet delivery data expands about 10x in a task's hash table, to roughly 300 MB at this size.
STORED_BYTES_PER_PARTITION = 32 * 2**20
# Above this, tracking shuffle blocks costs more than letting tasks spill.
MAX_SHUFFLE_PARTITIONS = 200_000

# Default compressed bytes of delivery data per task, and the config key that overrides it.
TASK_BYTES = 16 * 2**20
TASK_BYTES_SETTING = "spark.flightbook.taskBytes"
# Maximum ratio of delivery's shuffle size to its Parquet size.
_SHUFFLE_EXPANSION_FACTOR = 4


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("flightbook")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured.

    Adaptive query execution coalesces small partitions but never increases the count.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(conf_key, None) is None:
        num_partitions = min(
            input_bytes // STORED_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
        )
        spark.conf.set(
            conf_key, max(num_partitions, spark.sparkContext.defaultParallelism)
        )


def limit_task_size(spark: SparkSession, input_bytes: int) -> None:
    """Cap task size for the rest of the session, so larger inputs produce more tasks.

    Spark sizes tasks by compressed bytes, but a delivery row of 8 bytes on disk takes hundreds in
    hash tables and sort buffers. With Spark's defaults, that adds up to gigabytes per task. Stricter
    existing settings are preserved, and nothing changes if the input fits in one task.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    task_bytes = parse_bytes(spark.conf.get(TASK_BYTES_SETTING, str(TASK_BYTES)))
    if input_bytes <= task_bytes:
        return
    size_limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2 * task_bytes,
        # Scale the open cost too, so a task can still read several small files.
        "spark.sql.files.openCostInBytes": task_bytes // 32,
    }
    for conf_key, max_bytes in size_limits.items():
        current_value = spark.conf.get(conf_key, None)
        if current_value is None or parse_bytes(current_value) > max_bytes:
            spark.conf.set(conf_key, max_bytes)
    num_partitions = min(
        input_bytes * _SHUFFLE_EXPANSION_FACTOR // task_bytes, MAX_SHUFFLE_PARTITIONS
    )
    if (
        num_partitions
        > spark._jsparkSession.sessionState().conf().numShufflePartitions()
    ):
        spark.conf.set(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", num_partitions
        )


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
