"""Tests for the GRU network and the language model. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fundmood.llm.gru import END_SLOT, MEMBERS, SLOTS, Network
from fundmood.llm.language_model import fit_language_model, score_documents
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_DOCS, documents, prose
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def network() -> Network:
    return Network(5, np.random.default_rng(8).normal(0, 0.5, len(Network(5).flat)))


def reference_log_likelihood(network: Network, slots: np.ndarray) -> float:
    """Compute the log-likelihood one token at a time in double precision."""

    def log_softmax(logits: np.ndarray) -> np.ndarray:
        return logits - np.log(np.exp(logits).sum())

    total = 0.0
    state = np.zeros(network.units)
    prev_slot = END_SLOT
    for slot in slots:
        state = state * (prev_slot != END_SLOT)
        input_proj = network.inputs[:, prev_slot]
        hidden_proj = state @ network.recurrent
        update_gate, reset_gate = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update_gate) * state + update_gate * np.tanh(
            input_proj[2] + reset_gate * hidden_proj[2]
        )
        class_index, member_index = divmod(slot, MEMBERS)
        total += log_softmax(np.append(state, 1) @ network.to_class)[class_index]
        total += log_softmax(np.append(state, 1) @ network.to_member[class_index])[
            member_index
        ]
        prev_slot = slot
    return total


def test_log_likelihood_is_invariant_to_windowing_and_batching(network):
    rng = np.random.default_rng(9)
    lengths = np.array([3, 1, 6_000, 40, 40])
    docs = [
        np.append(rng.integers(1, SLOTS, length - 1), END_SLOT) for length in lengths
    ]
    expected = [reference_log_likelihood(network, doc) for doc in docs]
    batched = network.log_likelihoods(np.concatenate(docs), lengths)
    assert batched == pytest.approx(expected, rel=1e-6)


def test_gradient_matches_finite_differences(network):
    sequences = np.array(
        [[70, 5, END_SLOT, 70, 4000, END_SLOT], [5, 5, 130, 71, 9, END_SLOT]]
    )
    state = np.zeros((2, network.units), np.float32)
    gradient, _ = network.gradient(np.roll(sequences, 1, axis=1).T, sequences.T, state)

    def compute_loss() -> float:
        return -reference_log_likelihood(network, sequences.ravel())

    for name in ("inputs", "recurrent", "to_class", "to_member"):
        weights = getattr(network, name)
        grads = getattr(gradient, name)
        for index in random.Random(1).sample(list(zip(*grads.nonzero())), 40):
            base_loss = compute_loss()
            original_weight = weights[index]
            weights[index] += 2**-12
            assert (compute_loss() - base_loss) * 2**12 == pytest.approx(
                grads[index], abs=2e-3
            )
            weights[index] = original_weight


def test_counts_and_base_scores_with_edge_case_rows_and_vocabulary_join(
    spark, either_join
):
    rng = random.Random(10)
    train_rows = [(n, prose(rng, 40).title()) for n in range(100)] + EDGE_CASE_DOCS[:-1]
    eval_rows = (
        train_rows[:20]
        + [(n, prose(rng, 40) + " unseen") for n in range(20)]
        + EDGE_CASE_DOCS
    )
    model = fit_language_model(
        documents(spark, train_rows), carried_words=30, tokens_per_copy=1_000
    )
    result = score_documents(documents(spark, eval_rows), model).toArrow()
    expected = brute_force.unigram_scores([text for _, text in train_rows], eval_rows)
    assert_same_rows(collect_rows(result.drop_columns("score")), expected)
    assert all(-np.inf < score < 0 for (score,) in collect_rows(result, "score"))


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(11)

    def make_counting_sequence() -> list[str]:
        start = rng.randrange(12)
        return [f"n{(start + step) % 12}" for step in range(rng.randint(10, 40))]

    train_df = documents(
        spark, [(n, " ".join(make_counting_sequence())) for n in range(1_500)]
    )
    model = fit_language_model(train_df, tokens_per_copy=12_000)
    held_out = [make_counting_sequence() for _ in range(20)]
    texts = held_out + [rng.sample(words, len(words)) for words in held_out]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    scores = sorted(score_documents(docs_df, model).collect())
    for ordered, shuffled in zip(scores[:20], scores[20:]):
        assert (
            ordered.score > ordered.base_score / 3 > ordered.base_score > shuffled.score
        )


def test_text_probabilities_sum_to_one(spark):
    words = ["walking", "talking", "king", "ran"]
    texts = random.Random(12).choices(["", *words], [1, 2, 3, 4, 5], k=4_500)
    model = fit_language_model(documents(spark, enumerate(texts)), carried_words=1)
    scores = sorted(
        collect_rows(score_documents(documents(spark, enumerate(["", *words])), model))
    )
    probabilities = [10 ** row[-1] for row in scores]
    assert 0.97 < sum(probabilities) <= 1
    assert probabilities == pytest.approx([n / 15 for n in range(1, 6)], abs=0.05)


def test_extra_shuffle_partitions_do_not_add_model_replicas(spark, monkeypatch):
    def with_min_partitions(repartition):
        return lambda df, num_partitions, *keys: repartition(
            df, max(num_partitions, 23), *keys
        )

    rng = random.Random(14)
    train_df = documents(spark, [(n, prose(rng, 40)) for n in range(100)])
    expected = fit_language_model(train_df, tokens_per_copy=1_200).parameters
    for name in ("repartition", "repartitionByRange"):
        monkeypatch.setattr(
            type(train_df), name, with_min_partitions(getattr(type(train_df), name))
        )
    actual = fit_language_model(train_df, tokens_per_copy=1_200).parameters
    assert np.abs(actual - expected).max() < 1e-6


def test_empty_table(spark):
    model = fit_language_model(documents(spark, []))
    assert model.tokens == 0 and score_documents(documents(spark, []), model).isEmpty()
    oov_scores_df = score_documents(documents(spark, [(1, "a")]), model).drop("score")
    assert_same_rows(oov_scores_df, brute_force.unigram_scores([], [(1, "a")]))
