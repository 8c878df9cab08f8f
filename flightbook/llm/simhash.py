"""Near-duplicate detection with SimHash, using covering LSH to avoid false negatives.

Fingerprints follow Charikar (2002), and the search follows Pagh, "Locality-sensitive Hashing
without False Negatives" (2016). Documents with identical fingerprints share one graph node. Large
buckets are split into tiles of bounded size, and each tile emits a spanning forest, not all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightbook.llm.batches import chunked_udf
from flightbook.llm.columns import (
    document_key,
    quoted_col,
    unique_column_name,
    sanitize_text,
)
from flightbook.operators.components import connected_components
from flightbook.operators.joins import aggregate_by_keys
from flightbook.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
# The number of LSH tables doubles with each additional bit of Hamming distance.
MAX_DISTANCE = 8


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash (bitwise majority of the shingle hashes) as a signed integer.

    Text shorter than `shingle_words` is treated as one shingle. Text with no words hashes to 0.
    """
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    votes = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(votes > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[list[int]]:
    return [
        [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
    ]


def build_covering_masks(distance: int) -> list[int]:
    """Build signed bitmasks such that any `distance` bits are all cleared by at least one mask.

    Each bit position is assigned a non-zero binary vector of length `distance + 1`. A vector's mask
    keeps the positions whose vectors have an odd dot product with it. The vectors of `distance`
    positions cannot span the space, so some vector is orthogonal to all of them.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE} bits")
    vectors = range(1, 2 ** (distance + 1))
    bit_vectors = [vectors[bit * len(vectors) // BITS] for bit in range(BITS)]
    mask_bits = (
        [(vector & v).bit_count() % 2 for v in bit_vectors] for vector in vectors
    )
    return [
        int.from_bytes(np.packbits(bits).tobytes(), signed=True) for bits in mask_bits
    ]


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_spanning_edges(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = batch["members"]
        members = tiles.values.to_numpy()
        roots = members.copy()
        for start, end in pairwise(tiles.offsets.to_pylist()):
            tile = members[start:end]
            bits = tile.view(np.uint64)
            adjacency = np.bitwise_count(bits[:, None] ^ bits) <= distance
            roots[start:end] = tile[
                _find_component_roots(len(tile), *np.nonzero(adjacency))
            ]
        has_edge = roots != members
        yield pa.record_batch({"member": members[has_edge], "leader": roots[has_edge]})


def find_near_duplicate_edges(
    fingerprints: DataFrame, distance: int, block_size: int
) -> DataFrame:
    """Return edges between distinct fingerprints, as well connected as all pairs within `distance`.

    Each bucket is hashed into blocks of about `block_size`, and each pair of blocks forms one tile.
    """
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in build_covering_masks(distance))
    )
    entries = fingerprints.select(
        "fingerprint", F.explode(masks).alias("mask")
    ).selectExpr("fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket")
    buckets = aggregate_by_keys(entries, ["bucket"], "count(*) AS size").filter(
        "size > 1"
    )
    tiles = (
        entries.join(
            buckets.selectExpr("bucket", f"ceil(size / {block_size}) AS blocks"),
            "bucket",
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .filter("block <> other OR blocks = 1")
        .groupBy("bucket", F.least("block", "other"), F.greatest("block", "other"))
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .select("members")
    )
    edges = tiles.mapInArrow(
        partial(_find_spanning_edges, distance), "member long, leader long"
    )
    return edges.distinct()


def _with_group_representatives(
    df: DataFrame, agg_expr: str, shingle_words: int, distance: int, block_size: int
) -> DataFrame:
    """Replace `text` with its `fingerprint`, and add `agg_expr` over each group as `leader`."""
    simhash = chunked_udf(partial(_compute_fingerprints, shingle_words), "bits long")(
        F.col("text")
    )
    hashed = materialize(
        df.withColumn("fingerprint", simhash.bits).drop("text"), "fingerprints"
    )
    edges = find_near_duplicate_edges(
        hashed.select("fingerprint").distinct(), distance, block_size
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    clustered = hashed.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    return clustered.join(
        aggregate_by_keys(clustered, ["component"], f"{agg_expr} AS leader"),
        "component",
    )


def group_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    shingle_words: int = 3,
    distance: int = 3,
    block_size: int = 1024,
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the smallest id in its group).

    Groups are the connected components of fingerprints that differ in at most `distance` bits. The
    full text is tokenized on ASCII whitespace, with A to Z lowercased. Null and empty texts have
    fingerprint 0, which is matched like any other. Ids may be duplicated or null; a group with only
    null ids has a null `component_id`. Other columns are dropped, and empty input produces empty
    output.
    """
    df = docs.select(
        quoted_col(id_column).alias("id"), sanitize_text(text).alias("text")
    )
    grouped = _with_group_representatives(
        df, "min(id)", shingle_words, distance, block_size
    )
    return grouped.select("id", "fingerprint", "leader").toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    id_column: str = "doc_id",
    shingle_words: int = 3,
    distance: int = 3,
    block_size: int = 1024,
) -> DataFrame:
    """Keep exactly one full row per `group_near_duplicates` group: the one with the smallest id.

    Null ids sort last. Ties are broken by row contents, so the result is deterministic.
    """
    doc_key = document_key(id_column, text)
    df = docs.select(quoted_col(id_column), doc_key, sanitize_text(text)).toDF(
        "id", "key", "text"
    )
    first_key = "min(struct(id IS NULL, id, key)).key"
    representatives = _with_group_representatives(
        df, first_key, shingle_words, distance, block_size
    ).filter("key = leader")

    key = unique_column_name(docs, "key")
    row_num = unique_column_name(docs, "copy")
    tiebreakers = (
        quoted_col(column).cast("string") for column in docs.columns if column != text
    )
    window = Window.partitionBy(key).orderBy(*tiebreakers)
    ranked = docs.withColumn(key, doc_key).withColumn(
        row_num, F.row_number().over(window)
    )
    deduplicated = ranked.filter(F.col(row_num) == 1).join(
        representatives.select("key").distinct().toDF(key), key
    )
    return deduplicated.drop(key, row_num)
