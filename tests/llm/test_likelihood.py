import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flightbook.llm.batches import split_words
from flightbook.llm.gru import END, GruNetwork
from flightbook.llm.likelihood import score_documents, train_language_model
from tests.llm import plain
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text

BOUNDS = np.array([0, 1, 2, 5, 9])


def random_weights(network):
    size = len(network.initial_weights(np.ones(BOUNDS[-1])))
    return np.random.default_rng(1).normal(0, 0.7, size)


def read(network, weights, sequences):
    return np.concatenate(list(network.read(weights, np.array(sequences).T)))


def test_backpropagation_matches_finite_differences():
    network = GruNetwork(BOUNDS, width=3, window=6)
    weights = random_weights(network)
    sequences = [[3, 8, END, 1, 4, 5], [2, 2, 7, 6, END, 3]]
    gradient = np.zeros_like(weights)
    next(network.read(weights, np.array(sequences).T, gradient))
    numerical_gradient = [
        (
            read(network, weights - delta, sequences)
            - read(network, weights + delta, sequences)
        ).sum()
        / 2e-6
        for delta in 1e-6 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_next_symbol_probabilities_sum_to_one():
    network = GruNetwork(BOUNDS, width=3)
    log_probs = read(
        network, random_weights(network), [[4, 7, symbol] for symbol in range(9)]
    )
    assert np.exp(log_probs[-1]).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_documents():
    short_window_gru = GruNetwork(BOUNDS, width=3, window=2)
    long_window_gru = GruNetwork(BOUNDS, width=3, window=50)
    weights = random_weights(short_window_gru)
    symbols = [3, 8, 1, 4, 5, 2, END]
    log_probs = read(short_window_gru, weights, [symbols + symbols])
    assert log_probs == pytest.approx(
        read(long_window_gru, weights, [symbols + symbols])
    )
    assert log_probs[:7] == pytest.approx(log_probs[7:])


def generate_predictable_text(seed):
    """Generate a cyclic word sequence followed by two rare words."""
    start = random.Random(seed).randrange(40)
    return (
        " ".join(f"w{(start + n) % 40}" for n in range(80))
        + " "
        + generate_text(seed, 2)
    )


@pytest.fixture(scope="module")
def training():
    return [
        *((n, generate_predictable_text(n)) for n in range(1500)),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_language_model(create_documents_df(spark, training), shortlist=100)


@pytest.mark.parametrize("head_words", [0, 60, 10_000])
def test_scores_match_reference_regardless_of_head_words(
    spark, training, model, head_words
):
    counts = Counter(token for _, text in training for token in plain.tokens(text))
    assert (model.tokens, model.distinct) == (counts.total(), len(counts))

    def compute_expected_scores(text):
        tokens = plain.tokens(text)
        symbols = model.vocabulary.stream(split_words(pa.array([text or ""])))
        emission_probs = (
            np.array([counts[token] + 0.1 for token in tokens]) / model.masses[symbols]
        )
        gru_log_prob = read(model.network, model.weights, [symbols]).sum(
            dtype=float
        ) / np.log(10)
        n_known = sum(token in counts for token in tokens)
        base_score = plain.unigram_score(text, counts)
        return (
            len(tokens),
            n_known,
            base_score,
            gru_log_prob + np.log10(emission_probs).sum(),
        )

    rows = [
        (1, generate_predictable_text(-1)),
        (2, "never Seen w1 never"),
        *make_edge_case_rows(),
    ]
    scored_rows = score_documents(
        create_documents_df(spark, rows), model, head_words=head_words
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    expected = sorted(compute_expected_scores(text) for _, text in rows)
    assert sorted(row[1:] for row in scored_rows) == [
        pytest.approx(row, rel=1e-5) for row in expected
    ]


def test_model_outperforms_unigram_baseline_and_is_sensitive_to_word_order(
    spark, model
):
    held_out_text = generate_predictable_text(-2)
    rows = [(1, held_out_text), (2, " ".join(reversed(held_out_text.split())))]
    original_row, reversed_row = sorted(
        score_documents(create_documents_df(spark, rows), model).collect()
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < original_row.base_score < 2 * original_row.score


def test_model_trained_on_empty_input_can_score_documents(spark):
    empty_model = train_language_model(create_documents_df(spark, []))
    assert score_documents(create_documents_df(spark, []), empty_model).count() == 0
    row = score_documents(create_documents_df(spark, [(1, "a b")]), empty_model).first()
    assert (row.n_tokens, row.n_known) == (3, 0)
    assert row.score < row.base_score == pytest.approx(0)
