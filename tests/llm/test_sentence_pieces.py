import os
import random
from itertools import pairwise

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from flightbook.llm.prefix_table import PrefixTableEncoder
from flightbook.llm.sentence_pieces import (
    DEFAULT_MODEL,
    decode_ids,
    encode_texts,
    load_model,
)
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    collect_and_verify,
)


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model():
    return load_model()


def test_encoding_random_text_matches_sentencepiece(model, library):
    rng = random.Random(1)
    pieces = [library.id_to_piece(token_id) for token_id in range(len(library))]
    texts = ["".join(rng.choices(pieces, k=30)) for _ in range(1500)]
    texts += [
        "".join(rng.choices("ab e  =-\r\n😀\U0010ffff", k=40)) for _ in range(500)
    ]
    texts += [
        f"x{unit * count}y"
        for unit in (" ", "a", "=", "ab")
        for count in (*range(70), 3001)
    ]
    ids = model.encoder().encode(model.normalize(pa.array(texts)))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids) == library.decode(ids.to_pylist())


def test_decoding_random_ids_matches_sentencepiece(model, library):
    rng = random.Random(2)
    space_id = library.piece_to_id("▁")
    id_sequences = [
        rng.choices([0, 1, 2, 35, 68, 259, 264, 262, space_id], k=4) for _ in range(500)
    ]
    id_sequences += [rng.choices(range(3, 270), k=6) for _ in range(500)]
    assert model.decode(pa.array([[], *id_sequences])) == [
        "",
        *library.decode(id_sequences),
    ]


@given(
    st.dictionaries(
        st.text("abé", min_size=2, max_size=4), st.integers(0, 5), max_size=25
    ),
    st.text("abéz", max_size=30),
)
@settings(deadline=None, max_examples=300)
def test_prefix_table_matches_reference_bpe_including_tied_ranks(ranks, text):
    ids = {piece: 256 + n for n, piece in enumerate([*"abé", *ranks])}
    tokens = list(text)
    while any(a + b in ranks for a, b in pairwise(tokens)):
        _, i = min(
            (ranks[a + b], n)
            for n, (a, b) in enumerate(pairwise(tokens))
            if a + b in ranks
        )
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    encoded = PrefixTableEncoder(ids, ranks, range(256)).encode(pa.array([text]))
    assert encoded.to_pylist() == [[ids.get(token, ord("z")) for token in tokens]]


def test_edge_case_rows_round_trip(spark, model, library):
    rows = make_edge_case_rows()
    encoded_df = encode_texts(create_documents_df(spark, rows), model)
    for row in collect_and_verify(
        decode_ids(encoded_df, model), rows, "ids", "decoded"
    ):
        assert row["ids"] == library.encode(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").replace("▁", " ")


def test_load_model_rejects_unsupported_settings(tmp_path):
    (tmp_path / "other.model").write_bytes(ModelProto().SerializeToString())
    with pytest.raises(ValueError, match="BPE type and fall back to bytes"):
        load_model(str(tmp_path / "other.model"))


def test_empty_input_returns_no_rows(spark, model):
    assert (
        collect_and_verify(
            encode_texts(create_documents_df(spark, []), model), [], "ids"
        )
        == []
    )
