"""Stratified sampling of labelled texts for classifier training, within a fixed byte budget."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each level holds about 2% more texts than the previous one; a 63-bit hash gives about 2,000 levels.
_LEVELS_PER_DOUBLING = 32


def sample_texts(
    labelled_df: DataFrame, max_bytes: int, max_labels: int
) -> dict[str, list[str]]:
    """Sample up to `max_bytes` of distinct texts per label from the `label` and `text` columns.

    Texts are hashed into log-scale buckets (levels), and each label keeps the lowest levels that fit
    its budget. The sample is therefore uniform and independent of row order and partitioning. Labels
    are returned as strings, most frequent first. Rows containing a null and texts larger than half
    the budget are excluded.
    """
    text_hash = F.xxhash64("text")
    level = F.floor(
        F.log2(F.shiftrightunsigned(text_hash, 1) + 1.0) * _LEVELS_PER_DOUBLING
    )
    candidates_df = labelled_df.dropna().select(
        F.col("label").cast("string"),
        "text",
        level.alias("level"),
        (F.octet_length("text") + 1).alias("size"),
    )
    candidates_df = candidates_df.filter(F.col("size") <= max_bytes // 2)
    level_stats_df = (
        candidates_df.select("label", "level", "size", text_hash)
        .distinct()
        .groupBy("label", "level")
        .agg(F.sum("size").alias("size"), F.count("*").alias("texts"))
        .withColumn(
            "filled", F.sum("size").over(Window.partitionBy("label").orderBy("level"))
        )
    )
    max_level = F.max(
        F.when(F.col("filled") <= max_bytes, F.col("level")).otherwise(-1)
    )
    label_stats = (
        level_stats_df.groupBy("label")
        .agg(max_level.alias("level"), F.sum("texts").alias("texts"))
        .orderBy(F.desc("texts"), "label")
        .take(max_labels + 1)
    )
    if len(label_stats) > max_labels:
        raise ValueError(f"there are more than {max_labels} different labels")

    samples: dict[str, list[str]] = {row.label: [] for row in label_stats}
    if label_stats:
        level_limits = F.create_map(
            *(F.lit(value) for row in label_stats for value in (row.label, row.level))
        )
        sample_df = candidates_df.filter(F.col("level") <= level_limits[F.col("label")])
        for _, label, text in sorted(
            sample_df.select("level", "label", "text").distinct().collect()
        ):
            samples[label].append(text)
    return samples
