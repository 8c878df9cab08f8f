"""SentencePiece BPE encoding and decoding that matches the reference library's output.

The library is used only to parse the model file. Texts are encoded per partition, without a shuffle.
"""

import os
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from flightbook.llm.batches import chunked_udf, grouped, sizes_to_offsets
from flightbook.llm.columns import add_fields, quoted_col, sanitize_text
from flightbook.llm.prefix_table import PrefixTableEncoder

DEFAULT_MODEL = "piece_bpe_32k.model"

_WHITESPACE_MARKER = "▁"
# Each invalid UTF-8 byte decodes to a separate replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def _check_supported(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    pieces = {p.piece for p in model.pieces if p.type == p.NORMAL}
    requirements = {
        "be of the BPE type": trainer.model_type == TrainerSpec.BPE,
        "fall back to bytes": trainer.byte_fallback,
        "leave characters as they are": not normalizer.precompiled_charsmap
        and not model.denormalizer_spec.precompiled_charsmap,
        "keep all blanks, in front of words": normalizer.escape_whitespaces
        and not normalizer.remove_extra_whitespaces
        and not trainer.treat_whitespace_as_suffix,
        "have no user-defined or unused pieces": not any(
            p.type in (p.USER_DEFINED, p.UNUSED) for p in model.pieces
        ),
        "have every character of its pieces as a piece": set("".join(pieces)) <= pieces,
    }
    if unmet := [requirement for requirement, met in requirements.items() if not met]:
        raise ValueError(f"the model must {' and '.join(unmet)}")


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary and merge ranks of a SentencePiece BPE model.

    `surfaces` holds each token id's decoded bytes, and `openings` its form at the start of a text.
    `merge_ranks` maps normal piece ids to their ranks. `prefix` is prepended to non-empty texts.
    """

    surfaces: pa.Array
    openings: pa.Array
    merge_ranks: dict[int, int]
    byte_ids: list[int]
    prefix: str

    def encoder(self) -> PrefixTableEncoder:
        surfaces = self.surfaces.to_pylist()
        ids = {surfaces[token].decode(): token for token in self.merge_ranks}
        ranks = {piece: self.merge_ranks[token] for piece, token in ids.items()}
        return PrefixTableEncoder(ids, ranks, self.byte_ids)

    def normalize(self, texts: pa.Array) -> pa.Array:
        unescaped = pc.replace_substring(
            texts.cast(pa.string()), _WHITESPACE_MARKER, " "
        )
        prefixes = pc.if_else(pc.equal(unescaped, ""), "", self.prefix)
        return pc.binary_join_element_wise(prefixes, unescaped, "")

    def decode(self, ids: pa.Array) -> list[str]:
        tokens = ids.flatten().to_numpy().copy()
        size = len(self.surfaces)
        if ((tokens < 0) | (tokens >= size)).any():
            raise ValueError(f"token ids must be from 0 to {size - 1}")
        offsets = sizes_to_offsets(pc.list_value_length(ids).to_numpy())
        non_empty = np.flatnonzero(
            pc.binary_length(self.surfaces).to_numpy()[tokens] > 0
        )
        first_indices = np.append(non_empty, len(tokens))[
            np.searchsorted(non_empty, offsets[:-1])
        ]
        tokens[first_indices[first_indices < offsets[1:]]] += size
        pieces = pa.concat_arrays([self.surfaces, self.openings]).take(tokens)
        return list(
            map(_decode_utf8, pc.binary_join(grouped(pieces, offsets), b"").to_pylist())
        )


def load_model(path: str | None = None) -> PieceModel:
    """Load a model file, defaulting to `piece_bpe_32k.model` in `$TOKENIZER_DIR`.

    Executors do not need access to the file. Raises ValueError for unsupported model settings.
    """
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    model = ModelProto.FromString(model_path.read_bytes())
    _check_supported(model)
    prefix = " " if model.normalizer_spec.add_dummy_prefix else ""
    ranks = np.unique([-entry.score for entry in model.pieces], return_inverse=True)[
        1
    ].tolist()
    surfaces = []
    merge_ranks = {}
    byte_ids = [0] * 256
    for token, entry in enumerate(model.pieces):
        if entry.type == entry.NORMAL:
            surfaces.append(entry.piece.replace(_WHITESPACE_MARKER, " ").encode())
            merge_ranks[token] = ranks[token]
        elif entry.type == entry.BYTE:
            surfaces.append(bytes([int(entry.piece.strip("<>"), 16)]))
            byte_ids[ord(surfaces[-1])] = token
        else:
            is_unknown = entry.type == entry.UNKNOWN
            surfaces.append(
                model.trainer_spec.unk_surface.encode() if is_unknown else b""
            )
    initial_surfaces = [
        surface.removeprefix(prefix.encode()) if token in merge_ranks else surface
        for token, surface in enumerate(surfaces)
    ]
    return PieceModel(
        pa.array(surfaces), pa.array(initial_surfaces), merge_ranks, byte_ids, prefix
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _encode(
    model: PieceModel, encoder: PrefixTableEncoder, round_trip: bool, texts: pa.Array
):
    ids = encoder.encode(model.normalize(texts))
    return [ids, model.decode(ids)] if round_trip else [ids]


def encode_texts(
    df: DataFrame, model: PieceModel, text_col: str = "text", round_trip: bool = False
) -> DataFrame:
    """Add an `ids` column without BOS or EOS tokens, plus `decoded` if `round_trip` is set.

    Null and empty texts have no ids, and long texts are not truncated. Merges with equal scores
    apply leftmost first. Duplicate rows get identical ids. Existing columns with the output names
    are overwritten. Empty input returns an empty DataFrame.
    """
    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    encode_udf = chunked_udf(
        partial(_encode, model, model.encoder(), round_trip), schema
    )
    return add_fields(df, encode_udf(sanitize_text(text_col)))


def decode_ids(df: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """Add a `decoded` column, skipping nulls and control ids. Out-of-range ids raise an error."""
    decode_udf = chunked_udf(
        lambda id_lists: [model.decode(id_lists)], "decoded string"
    )
    token_ids = F.coalesce(quoted_col(ids_col).cast("array<int>"), F.array())
    return add_fields(df, decode_udf(F.array_compact(token_ids)))
