"""Utilities for running NumPy code over text inside Spark tasks, in size-bounded chunks."""

import string
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

CHUNK_BYTES = 2 * 2**20
WHITESPACE = string.whitespace.encode()


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def iter_chunks(values: pa.Array, chunk_size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield slices of a string or list array that exceed `chunk_size` by at most their last value."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(length_func(values).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(np.diff(offsets // chunk_size, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(values)]):
        yield values[start:end]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to twice `CHUNK_BYTES`, unless a limit is already configured.

    Each batch is copied several times, in off-heap buffers and again in the Python worker. With
    Spark's default limit, a single batch can hold a task's entire input.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, 2 * CHUNK_BYTES)


def chunked_udf(
    func: Callable[[pa.Array], Sequence], schema_ddl: str, chunk_size: int = CHUNK_BYTES
) -> Callable[[Column], Column]:
    """Build an Arrow UDF for a non-null column. `func` must return one array per schema field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_size):
                results = zip(func(chunk), arrow_fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return process_batches


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def unflatten_bytes(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def grouped(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, stored as a flat array.

    The words of text i are `values[offsets[i]:offsets[i + 1]]`. `starts`, `ends` and `text_starts`
    are byte offsets into `data`, which holds the UTF-8 encoded texts, each followed by a space.
    """

    values: pa.Array
    offsets: np.ndarray
    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Tokenize on spaces and the given ASCII separators, lowercasing only ASCII letters."""
    data, text_starts = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    normalized = data.translate(
        bytes.maketrans(separators, b" " * len(separators)).lower()
    )
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != ord(" "), prepend=False)
    )
    starts, ends = boundaries.reshape(-1, 2).T.copy()
    values = unflatten_bytes(
        normalized.translate(None, b" "), sizes_to_offsets(ends - starts)
    ).view(pa.string())
    return TokenizedTexts(
        values, np.searchsorted(starts, text_starts), data, starts, ends, text_starts
    )
