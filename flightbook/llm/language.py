"""Compression-based language identification.

A text compresses best against a dictionary of text in its own language. Each language gets a
Zstandard raw-content dictionary of snippets from its labelled documents, and the prediction is the
language with the smallest compressed size. Low-margin predictions are rejected, as they indicate
text that is too short, multilingual or in an unknown language.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightbook.llm.batches import chunked_udf
from flightbook.llm.columns import add_fields, let, quoted_col, sanitize_text
from flightbook.llm.sampling import sample_texts

UNDETERMINED = "und"

_EXCERPT_CHARACTERS = 1024
# About 50 characters, extended to the end of the last word.
_SNIPPET = r"(?s)\S.{0,48}\S{0,32}"
# Compress in frames of this size, or a long text would match itself more than the dictionary.
_FRAME_BYTES = 2048
# Zstandard stores a frame uncompressed unless it shrinks enough, so unpadded short texts would tie.
_PADDING = bytes(64)
# Saving this many bytes makes a language e times as likely.
_BYTES_PER_NAT = 1.5


def _split_into_frames(text: bytes) -> list[bytes]:
    starts = range(0, len(text), _FRAME_BYTES)
    return [b" " + text[start : start + _FRAME_BYTES] + _PADDING for start in starts]


@dataclass(frozen=True)
class LanguageDictionaries:
    """Lowercase dictionary contents keyed by language, most common language first."""

    contents: dict[str, bytes]

    def encoded_sizes(self, texts: pa.Array) -> np.ndarray:
        """Return the compressed size in bytes of each text (row) for each language (column)."""
        frames = [
            _split_into_frames(text)
            for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
        ]
        # Use fixed parameters for all languages; a compression level would vary them by dictionary.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            window_log=22,
            hash_log=17,
            chain_log=16,
            search_log=2,
            min_match=4,
        )
        sizes = np.zeros((len(texts), len(self.contents)))
        for column, content in enumerate(self.contents.values()):
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )
            sizes[:, column] = [
                sum(map(len, map(compressor.compress, parts))) for parts in frames
            ]
        return sizes


def _sample_excerpt(text: Column) -> Column:
    """Take an excerpt at a hash-based offset, so that long texts do not dominate a dictionary."""
    n_offsets = F.greatest(F.length(text) - _EXCERPT_CHARACTERS, F.lit(0)) + 1
    return F.substring(text, F.pmod(F.hash(text), n_offsets) + 1, _EXCERPT_CHARACTERS)


def train_language_dictionaries(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    dictionary_bytes: int = 2**17,
    max_languages: int = 256,
) -> LanguageDictionaries:
    """Build each language's dictionary from a uniform sample of at most `dictionary_bytes`.

    Snippets of a few words are sampled individually. Otherwise, shared boilerplate such as a
    licence could end up whole in one dictionary and bias every document containing it.

    Rows with no language or no letters are ignored, and duplicates count once. Exceeding
    `max_languages` raises an error, which bounds the data sent to the executors.
    """
    if dictionary_bytes < 16 * _EXCERPT_CHARACTERS:
        raise ValueError(
            f"a dictionary needs at least {16 * _EXCERPT_CHARACTERS} bytes"
        )
    snippets = F.regexp_extract_all(
        let(sanitize_text(text), _sample_excerpt), F.lit(_SNIPPET), 0
    )
    examples = docs.select(quoted_col(language), F.explode(snippets)).toDF(
        "label", "text"
    )
    valid_examples = examples.filter(F.col("text").rlike(r"\p{L}"))
    samples = sample_texts(valid_examples, dictionary_bytes, max_languages)
    return LanguageDictionaries(
        {
            label: " ".join(["", *texts]).lower().encode()
            for label, texts in samples.items()
        }
    )


def _classify(
    dictionaries: LanguageDictionaries, min_margin: float, texts: pa.Array
) -> tuple:
    languages = np.array(list(dictionaries.contents), object)
    if not len(languages):
        zeros = np.zeros(len(texts))
        return [UNDETERMINED] * len(texts), zeros, zeros, zeros == 0
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    sizes = dictionaries.encoded_sizes(texts)
    sorted_sizes = np.sort(sizes, axis=1)
    score = has_letters / np.exp(
        (sorted_sizes[:, :1] - sorted_sizes) / _BYTES_PER_NAT
    ).sum(axis=1)
    second_best = sorted_sizes[:, 1].clip(min=1) if len(languages) > 1 else np.inf
    margin = has_letters * (1 - sorted_sizes[:, 0] / second_best)
    predictions = np.where(has_letters, languages[sizes.argmin(axis=1)], UNDETERMINED)
    return predictions, score, margin, ~has_letters | (margin < min_margin)


def identify_languages(
    docs: DataFrame,
    dictionaries: LanguageDictionaries,
    text: str = "text",
    min_margin: float = 0.01,
) -> DataFrame:
    """Add language prediction columns, based only on each row's full text.

    - `lang_pred`: the language with the smallest compressed size. Ties go to the more common one.
    - `score`: the normalized confidence of the prediction, from 0 to 1.
    - `margin`: the fraction of bytes saved over the second-best language; 1 if there is none.
    - `rejected`: the margin is below `min_margin`, so `lang_pred` is unreliable.

    Texts that are null or have no letters are labelled `und` with score 0 and rejected, as are all
    texts if there are no dictionaries. Duplicate rows get identical results, existing columns with
    the output names are replaced, and empty input returns an empty DataFrame.
    """
    classify_udf = chunked_udf(
        partial(_classify, dictionaries, min_margin),
        "lang_pred string, score double, margin double, rejected boolean",
    )
    return add_fields(docs, classify_udf(sanitize_text(text)))
