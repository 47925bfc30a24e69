"""Test the factorisation machine and quality classifier on synthetic good and junk texts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from fundmood.llm.quality import (
    FactorisationMachine,
    SparseFeatures,
    fit_quality_model,
    score_quality,
)
from tests.llm.support import EDGE_CASE_DOCS, documents, prose, with_conflicting_columns
from tests.support import make_dataframe, collect_rows


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        make_dataframe(spark, "doc_id long, quality int", rows)
    )


def junk(rng: random.Random, words: int) -> str:
    text = prose(rng, words)
    corrupted_texts = [text.upper(), text.replace(" ", " | "), text.replace(" ", "## ")]
    return rng.choice([*corrupted_texts, f"{text.split()[0]} " * words])


@pytest.fixture
def machine_and_rows():
    rng = np.random.default_rng(5)
    dense = rng.normal(size=(4, 6)) * (rng.random((4, 6)) < 0.7)
    model = FactorisationMachine(*(rng.normal(size=shape) for shape in (1, 6, (3, 6))))
    return model, dense, SparseFeatures(4, *dense.nonzero(), dense[dense.nonzero()])


def test_linear_time_score_matches_explicit_pairwise_sum(machine_and_rows):
    model, dense, sparse = machine_and_rows
    v = model.factors.T
    interactions = sum(
        v[i] @ v[j] * dense[:, i] * dense[:, j] for i, j in combinations(range(6), 2)
    )
    margins, _ = model.margins(sparse)
    assert margins == pytest.approx(model.bias + dense @ model.weights + interactions)


def test_gradients_match_finite_differences(machine_and_rows):
    model, _, sparse = machine_and_rows
    labels = np.array([0, 1, 1, 0])

    def compute_loss() -> float:
        margins = model.margins(sparse)[0]
        return np.mean(np.logaddexp(0, margins) - labels * margins)

    for parameter, gradient in zip(
        vars(model).values(), model.gradients(sparse, labels)
    ):
        for idx in np.ndindex(parameter.shape):
            base_loss = compute_loss()
            parameter[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[idx], abs=1e-4
            )


def test_held_out_accuracy_on_full_texts(spark):
    rng = random.Random(6)
    texts = [(prose if n % 4 else junk)(rng, rng.randint(20, 400)) for n in range(400)]
    texts.append(prose(rng, 1_000) + " CLICK!!" * 30_000)
    docs_df = documents(spark, enumerate(texts))
    labels_df = make_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(300)])
    model = fit_quality_model(docs_df, labels_df, max_examples=200)
    scores = collect_rows(
        score_quality(docs_df.filter("doc_id >= 300"), model), "doc_id", "quality_score"
    )
    assert [
        doc_id for doc_id, score in scores if (score >= 0.5) != (doc_id % 4 > 0)
    ] == []


def test_learns_nonlinear_interaction_between_words_and_metadata(spark):
    rows = [
        (n, ("goal", "stock")[n % 2], ("sports", None)[n // 2 % 2]) for n in range(200)
    ]
    docs_df = documents(spark, rows, "section string")
    labels_df = make_labels_df(
        spark, [(n, int(n % 2 == n // 2 % 2)) for n in range(200)]
    )
    scored_df = score_quality(
        docs_df.filter("doc_id < 4"), fit_quality_model(docs_df, labels_df, ["section"])
    )
    scores = sorted(collect_rows(scored_df, "doc_id", "quality_score"))
    assert [round(score) for _, score in scores] == [1, 0, 0, 1]


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    edge_case_labels = [
        (9001, 0),
        (9004, 1),
        (9004, 0),
        (9004, 1),
        (9002, None),
        (None, 1),
        (5, 1),
    ]
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, make_labels_df(spark, edge_case_labels))
    )
    scores = collect_rows(scored_df, "text", "quality_score")
    assert scored_df.columns == docs_df.columns and len(scores) == len(EDGE_CASE_DOCS)
    assert all(0 <= score <= 1 for _, score in scores) and len(set(scores)) == len(
        dict(scores)
    )
    assert dict(scores)[None] == dict(scores)[""]


def test_empty_tables(spark):
    model = fit_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert score_quality(documents(spark, []), model).isEmpty()
    assert collect_rows(
        score_quality(documents(spark, [(1, None)]), model), "quality_score"
    ) == [(0.5,)]
