import math
import re
from collections import Counter

import numpy as np
import pytest

from starsift.llm import gru, language_model
from starsift.llm.arrays import lengths_to_offsets
from starsift.llm.gru import END, Gru
from starsift.llm.language_model import fit_language_model, score_documents
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_tuples


def tokens(text: str | None) -> list[bytes]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), b""]


@pytest.fixture
def network() -> tuple[Gru, np.ndarray]:
    frequencies = 1 / np.arange(1, 31)
    model = Gru(frequencies / frequencies.sum(), hidden=3, window=4, learning_rate=0.01)
    return model, np.random.default_rng(0).normal(size=len(model.initial_vector(0)))


def reference_token_distributions(
    model: Gru, params: np.ndarray, token_ids: list[int]
) -> list[np.ndarray]:
    """Compute the token distribution at each position of a sequence using the standard GRU equations."""
    weights = model.unpack(params)
    state = np.zeros(model.hidden)
    distributions = []
    for previous_token in [END, *token_ids[:-1]]:
        input_proj = (
            weights.entry @ weights.embedding[previous_token] + weights.bias[:, 0]
        ).reshape(3, -1)
        hidden_proj = (weights.recurrent @ state).reshape(3, -1)
        update_gate, reset_gate = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update_gate * state + (1 - update_gate) * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_scores = np.exp(weights.classes @ state + model.class_bias)
        word_scores = np.exp(weights.words @ state + model.word_bias)
        distributions.append(
            word_scores
            * (
                class_scores
                / class_scores.sum()
                / np.bincount(model.class_of, word_scores)
            )[model.class_of]
        )
    return distributions


def test_hidden_state_persists_across_windows_and_resets_between_sequences(
    network, monkeypatch
):
    monkeypatch.setattr(gru, "SCORED_AT_ONCE", 10)
    model, params = network
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.integers(1, 30, size=length), END] for length in (0, 60, 7, 33, 1, 41, 20)
    ]
    expected = []
    for sequence in sequences:
        distributions = reference_token_distributions(model, params, sequence)
        assert np.sum(distributions, axis=1) == pytest.approx(1)
        expected.append(
            sum(math.log(probs[token]) for probs, token in zip(distributions, sequence))
        )
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    assert model.log_likelihoods(
        params, np.concatenate(sequences), offsets
    ) == pytest.approx(expected)


def test_backpropagation_matches_finite_differences(network):
    model, params = network
    sequences = [[3, 29, 1, END], [12, END], [5, 5, 17, 2, 25, END]]
    token_ids = np.concatenate(sequences)
    offsets = lengths_to_offsets([len(sequence) for sequence in sequences])
    inputs, targets = (
        ids.reshape(2, -1).T for ids in (np.roll(token_ids, 1), token_ids)
    )
    gradient, _ = model.gradient(params, inputs, targets, np.zeros((3, 2)))

    def loss(delta: np.ndarray) -> float:
        return -model.log_likelihoods(params + delta, token_ids, offsets).sum()

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(len(params))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


@pytest.mark.parametrize("common_words", [0, 100])
def test_counts_are_exact_whether_broadcast_or_joined(spark, monkeypatch, common_words):
    monkeypatch.setattr(language_model, "MAX_COMMON_WORDS", common_words)
    rows = [*edge_case_rows(), (50, "Unseen words and TA")]
    model = fit_language_model(
        with_conflicting_columns(documents(spark, rows[:-1])), merges=1
    )
    counts = Counter(token for _, text in rows[:-1] for token in tokens(text))
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))

    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        train_counts = [counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in train_counts
        )
        expected.append(
            (doc_id, len(train_counts), sum(map(bool, train_counts)), base_score)
        )
    actual = to_tuples(
        score_documents(with_conflicting_columns(documents(spark, rows)), model)
    )
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_gru_outperforms_unigram_model_on_held_out_texts(spark):
    rows = [
        (seed, generate_text(seed, 150, SYLLABLES[seed % 2 :: 2]))
        for seed in range(440)
    ]
    model = fit_language_model(documents(spark, rows[:400]))
    interleaved_text = " ".join(
        word for pair in zip(*[text.split() for _, text in rows[-2:]]) for word in pair
    )
    scored_rows = to_tuples(
        score_documents(documents(spark, [*rows[400:], (-1, interleaved_text)]), model)
    )
    gains = {
        doc_id: (score - base_score) / length
        for doc_id, length, _, base_score, score in scored_rows
    }
    assert gains.pop(-1) < 0
    assert np.mean(list(gains.values())) > 0.8 * math.log10(2)


@pytest.mark.parametrize("common_words", [0, 100])
def test_words_outside_predicted_vocabulary_are_scored_in_context(
    spark, monkeypatch, common_words
):
    monkeypatch.setattr(language_model, "MAX_COMMON_WORDS", common_words)
    original_text, reversed_text = (
        " a ".join(words) for words in (SYLLABLES, SYLLABLES[::-1])
    )
    model = fit_language_model(
        documents(spark, enumerate([original_text] * 200)), predicted_words=1
    )
    scored_df = score_documents(
        documents(spark, enumerate([original_text, reversed_text])), model
    )
    original_row, reversed_row = scored_df.orderBy("doc_id").collect()
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > reversed_row.score + 5


def test_probabilities_sum_to_one_over_all_buckets(spark):
    model = fit_language_model(
        documents(spark, [(0, generate_text(0, 60))]), predicted_words=3, merges=0
    )
    texts = ["", "unseen", *set(generate_text(0, 60).split())]
    scored_df = score_documents(documents(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    end_prob, unseen_prob, *seen_probs = (10**row.score for row in scored_df.collect())
    num_buckets = model.vocabulary.value.alphabet.buckets
    assert end_prob + (
        num_buckets * unseen_prob + sum(seen_probs)
    ) / end_prob == pytest.approx(1, abs=1e-5)


def test_empty_tables(spark):
    model = fit_language_model(documents(spark, []))
    assert to_tuples(score_documents(documents(spark, []), model)) == []
    [row] = to_tuples(score_documents(documents(spark, [(1, "two words")]), model))
    assert row == pytest.approx((1, 3, 0, 0.0, 0.0), abs=1e-6)
