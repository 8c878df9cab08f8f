"""Tests for toxicity scoring. All insults, plain and obfuscated, are synthetic test data."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flightbook.llm.deobfuscation import NoisyChannel
from flightbook.llm.toxicity import (
    train_toxicity_model,
    normalize_texts,
    score_toxicity,
)
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_and_verify,
)

INSULTS = ["idiot", "loser", "stupid", "scum", "trash"]
ADDED_COLUMNS = ("score", "n_cues")


@pytest.fixture(scope="module")
def channel():
    return NoisyChannel(
        [" ".join(INSULTS) + " you are a good fellow well known in"] * 20
    )


@pytest.mark.parametrize(
    "seen, meant",
    [
        ("You 1d10t!", "you idiot"),
        ("1o$3r, tr@sh", "loser trash"),
        ("you are a s c u m", "you are a scum"),
        ("S.T.U.P.I.D fellow", "stupid fellow"),
        ("looooserrrr goooood", "loser good"),
        ("5 t u p 1 d", "stupid"),
        ("st*pid id!ot sc\u200bum", "stupid idiot scum"),
        ("A well-known fellow in 2026!!", "a well known fellow in"),
        ("", ""),
    ],
)
def test_restore_deobfuscates_text_and_preserves_plain_words(channel, seen, meant):
    assert channel.restore(pa.array([seen])) == [meant]


def test_viterbi_finds_minimum_cost_path(channel):
    rng = np.random.default_rng(1)
    outputs = rng.choice([0, *b" idots"], (12, 3))
    costs = rng.uniform(0, 4, outputs.shape)

    def compute_path_cost(positions, arcs):
        prev2 = 0
        prev1 = 0
        total = costs[positions, arcs].sum()
        for symbol in (
            int(channel._symbols[code]) for code in outputs[positions, arcs] if code
        ):
            total += channel._surprise[prev2 * 64 + prev1, symbol]
            prev2, prev1 = (prev1, symbol) if symbol else (0, 0)
        return total

    decoded = channel._viterbi(outputs, costs, np.array([0, 5]), np.zeros(2, int))
    for positions in np.arange(5), np.arange(5, 12):
        paths = product(range(3), repeat=len(positions))
        _, best_path = min((compute_path_cost(positions, arcs), arcs) for arcs in paths)
        assert list(decoded[positions]) == list(outputs[positions, best_path])


@given(st.lists(st.text("aai 1$!.*É\x00\n", max_size=20), min_size=1, max_size=4))
@settings(deadline=None)
def test_restore_is_independent_of_batching(channel, texts):
    batch_result = channel.restore(pa.array(texts))
    assert batch_result == [channel.restore(pa.array([text]))[0] for text in texts]


def create_labels_df(spark, pairs):
    ids, values = zip(*pairs, strict=True) if pairs else ((), ())
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "toxic": pa.array(values, pa.int32())}
        )
    )


def test_detects_obfuscated_insults_in_held_out_texts(spark):
    def generate_toxic_text(seed):
        return f"{generate_text(seed, 40)} {' '.join(random.Random(seed).sample(INSULTS, 2))}"

    training_rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 40))
        for n in range(300)
    ]
    obfuscated_texts = ["1d10t l0$er", "s c u m, t.r.a.s.h", "stuuuupid looooser"]
    rows = [
        *((-1, f"{generate_text(text, 40)} {text}") for text in obfuscated_texts),
        *make_edge_case_rows(),
    ]
    rows.append((9009, "x" + "1" * 20_000))
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (None, 1),
        (9008, None),
    ]
    model = train_toxicity_model(
        create_documents_df(spark, training_rows + rows),
        create_labels_df(spark, labels),
    )
    for row in collect_and_verify(
        score_toxicity(create_documents_df(spark, rows), model), rows, *ADDED_COLUMNS
    ):
        assert (
            0.9 < row["score"] <= 1 if row["doc_id"] == -1 else 0 <= row["score"] < 0.1
        )
    restored = (
        normalize_texts(create_documents_df(spark, rows[:1]), model.channel)
        .first()
        .restored
    )
    assert restored.endswith(" idiot loser")


def test_empty_training_set_produces_low_scores(spark):
    model = train_toxicity_model(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert (
        collect_and_verify(
            score_toxicity(create_documents_df(spark, []), model), [], *ADDED_COLUMNS
        )
        == []
    )
    assert (
        score_toxicity(create_documents_df(spark, [(1, "idiot")]), model).first().score
        < 0.3
    )


def test_training_uses_all_labelled_texts(spark):
    insults = ["".join(letters) + "ux" for letters in product("bcdfghjklmnp", repeat=3)]
    insults = [word for word in insults if len(set(word)) == 5]
    insults += [f"v{word[:2]}ux" for word in insults[::10]]
    toxic_texts = [f"you {word} {'.' * n}" for word in insults for n in range(3)]
    clean_texts = [
        f"you and they are in the old town by a wide river {n}" for n in range(20_000)
    ]
    rows = list(enumerate(toxic_texts + clean_texts))
    labels_df = create_labels_df(
        spark, [(n, int(n < len(toxic_texts))) for n, _ in rows]
    )
    model = train_toxicity_model(create_documents_df(spark, rows), labels_df)
    assert sorted(model.cues.stems) == sorted(f"{word} " for word in insults)


def test_character_model_is_identical_for_dataframe_and_list_input(spark):
    texts = [f"{generate_text(n, 40)} café" for n in range(30)]
    channel_from_df = NoisyChannel(
        create_documents_df(spark, list(enumerate(texts))).select("text").repartition(4)
    )
    assert np.array_equal(channel_from_df._surprise, NoisyChannel(texts)._surprise)
