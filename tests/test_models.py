"""Model tests using held-out data, closed-form solutions and known synthetic patterns."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from fundmood.models import title_classifier
from fundmood.models.forecast import forecast_sector_index
from fundmood.models.outlet_slant import compute_source_adjusted_sentiment
from fundmood.models.peer_groups import cluster_funding_profiles
from fundmood.models.series_a import predict_series_a, score_new_records
from fundmood.models.title_classifier import TitleClassifier
from fundmood.operators.mood import COUNT_COLUMNS
from fundmood.operators.sentiment import label_sentiment
from fundmood.plans.inputs import Inputs
from fundmood.schemas import STAGE_COLUMNS
from fundmood.sources.published import VersionedTable
from fundmood.sources.scratch import checkpoint
from tests.support import (
    assert_same_rows,
    make_dataframe,
    headline,
    collect_rows,
    utc_datetime,
)

BEFORE = utc_datetime(2024, 3, 31, 23, 59)
AFTER = utc_datetime(2024, 4, 1)


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


def test_sentiment_model_beats_the_baseline_and_can_be_loaded(spark, data, tmp_path):
    predictions_df = title_classifier.train_and_evaluate_sentiment_model(
        data.ratings, str(tmp_path)
    )
    label_pairs = collect_rows(predictions_df, "rated_label", "predicted_label")
    model_table = VersionedTable(spark, str(tmp_path))
    metrics = model_table.read("metrics").first()
    assert metrics.accuracy == pytest.approx(np.mean([a == b for a, b in label_pairs]))
    assert metrics.accuracy >= metrics.baseline_accuracy + 0.15

    holdout_df = data.ratings.join(predictions_df, "rating_id", "left_semi")
    reloaded_predictions_df = TitleClassifier.load(model_table).predict(holdout_df)
    expected = collect_rows(predictions_df.drop("rated_label"))
    assert_same_rows(
        reloaded_predictions_df.select("rating_id", "predicted", "confidence"), expected
    )


def test_sentiment_model_beats_baseline_by_30_points_on_large_sample(
    spark, large_sample_dir, tmp_path
):
    title_classifier.train_and_evaluate_sentiment_model(
        Inputs(spark, large_sample_dir).ratings, str(tmp_path)
    )
    metrics = VersionedTable(spark, str(tmp_path)).read("metrics").first()
    assert metrics.accuracy >= metrics.baseline_accuracy + 0.30


def test_sector_model_beats_both_baselines(spark, data, tmp_path):
    predictions = collect_rows(
        title_classifier.train_and_evaluate_sector_model(data.ratings, str(tmp_path))
    )
    metrics = VersionedTable(spark, str(tmp_path)).read("metrics").first()
    assert metrics.accuracy == pytest.approx(
        np.mean([row[1] == row[3] for row in predictions])
    )
    assert metrics.accuracy >= max(
        metrics.baseline_accuracy + 0.15, metrics.keyword_accuracy
    )


@pytest.mark.parametrize(
    "training, expected",
    [([], (None, None)), ([(0, "?", "negative", None, BEFORE)], ("negative", 1.0))],
)
def test_training_excludes_ratings_at_or_after_cutoff(
    spark, tmp_path, training, expected
):
    holdout_rows = [(n, "up", "positive", None, AFTER) for n in range(1, 9)]
    ratings_df = make_dataframe(spark, "headline_ratings", training + holdout_rows)
    predictions_df = title_classifier.train_and_evaluate_sentiment_model(
        ratings_df, str(tmp_path)
    )
    assert (
        collect_rows(predictions_df, "predicted_label", "confidence") == [expected] * 8
    )


def test_model_index_treats_blank_titles_as_neutral(spark, lexicon):
    ratings = [
        (0, "good", "positive", None, BEFORE),
        (1, "churn", "negative", None, BEFORE),
    ] * 3
    model = title_classifier.fit_sentiment_model(
        make_dataframe(spark, "headline_ratings", ratings)
    )
    headlines_df = make_dataframe(
        spark, "headlines", map(headline, ["good", "good", "churn", "", None])
    )
    labelled_df = title_classifier.with_lexicon_and_model_labels(
        headlines_df, lexicon, model
    )
    index_df = title_classifier.model_sentiment_index(labelled_df)
    assert collect_rows(index_df) == [("other", 5, 40.0, 2, 1, 20.0, 80.0)]


def test_series_a_model_meets_auc_and_calibration_thresholds(spark, data, tmp_path):
    predictions = collect_rows(
        predict_series_a(data.funding, str(tmp_path)), "reached_a", "probability"
    )
    labels, probabilities = map(np.array, zip(*predictions))
    auc = (
        np.mean(np.sign(probabilities[labels, None] - probabilities[~labels])) / 2 + 0.5
    )
    assert len(predictions) == data.funding.filter("seed > 0").count()
    assert auc >= 0.62 and abs(probabilities.mean() - labels.mean()) <= 0.05
    reported_auc = VersionedTable(spark, str(tmp_path)).read("metrics").first().roc_auc
    assert reported_auc == pytest.approx(auc, abs=0.005)

    unseen_df = make_dataframe(
        spark, "startup_funding", [(1, "New", "Space", "ATA", 9999, 1.0, 1e12), (2,)]
    )
    unseen_predictions = collect_rows(
        score_new_records(unseen_df, str(tmp_path)), "probability"
    )
    assert len(unseen_predictions) == 2 and all(
        0 < p < 1 for (p,) in unseen_predictions
    )


def test_series_a_model_does_not_leak_labels_between_same_name_records(spark, tmp_path):
    def predict_acme_probabilities(round_a):
        acme_rows = [
            {"record_id": n, "name": "Acme", "seed": 1.0, "round_a": round_a}
            for n in range(9)
        ]
        other_rows = [
            {"record_id": n, "seed": 1.0, "round_a": float(n > 30)}
            for n in range(9, 40)
        ]
        predictions_df = predict_series_a(
            make_dataframe(spark, "startup_funding", acme_rows + other_rows),
            str(tmp_path),
        )
        return collect_rows(predictions_df.filter("record_id < 9"), "probability")

    assert predict_acme_probabilities(5.0) == predict_acme_probabilities(None)


def test_clusters_explain_most_of_the_variance(spark, data, tmp_path):
    profiles = {
        record_id: np.log10([1 + max(amount or 0, 0) for amount in amounts])
        for record_id, *amounts in collect_rows(
            data.funding, "record_id", *STAGE_COLUMNS
        )
    }
    profiles = {record_id: p for record_id, p in profiles.items() if p.any()}
    assignments = collect_rows(cluster_funding_profiles(data.funding, str(tmp_path)))
    members = defaultdict(list)
    for record_id, _, cluster, _ in assignments:
        members[cluster].append(profiles[record_id])
    centroids = {
        cluster: np.mean(vectors, axis=0) for cluster, vectors in members.items()
    }

    assert sorted(members) == list(range(8)) and len(assignments) == len(profiles)
    for record_id, stage_count, cluster, distance in assignments:
        assert stage_count == np.count_nonzero(profiles[record_id])
        assert distance == pytest.approx(
            math.dist(profiles[record_id], centroids[cluster]), abs=1e-9
        )
    total_sum_of_squares = np.var(list(profiles.values()), axis=0).sum() * len(profiles)
    assert sum(row[3] ** 2 for row in assignments) <= 0.3 * total_sum_of_squares
    clusters_df = VersionedTable(spark, str(tmp_path)).read()
    assert_same_rows(
        clusters_df.select("cluster_no", "size"),
        [(c, len(m)) for c, m in members.items()],
    )


@pytest.mark.parametrize("distinct", [0, 1, 3, 8, 9])
def test_cluster_count_is_min_of_distinct_profiles_and_k(spark, tmp_path, distinct):
    seed_amounts = [
        1e9 if n == 1 else 1000 + n / 10 ** (8 - n) for n in range(distinct)
    ] * 3
    records = [
        {"record_id": n, "seed": seed}
        for n, seed in enumerate([*seed_amounts, -1.0, None])
    ]
    clustered_df = cluster_funding_profiles(
        make_dataframe(spark, "startup_funding", records), str(tmp_path)
    )
    assignments = {
        (seed_amounts[n], cluster)
        for n, cluster in collect_rows(clustered_df, "record_id", "cluster_no")
    }
    assert len(assignments) == distinct
    assert len({cluster for _, cluster in assignments}) == min(distinct, 8)


def test_forecast_has_no_lookahead_bias(spark):
    def run_forecast(last_day_positives):
        daily_counts = [
            ("web", date(2024, 3, 20) + timedelta(n), 20, n, 0) for n in range(10)
        ]
        daily_counts.append(("web", date(2024, 4, 2), 20, last_day_positives, 0))
        daily_counts.append(("new", date(2024, 4, 1), 1, 1, 0))
        schema = "sector string, publish_day date, " + ", ".join(
            f"{c} long" for c in COUNT_COLUMNS
        )
        forecast_df = forecast_sector_index(make_dataframe(spark, schema, daily_counts))
        return sorted(
            collect_rows(forecast_df, "sector", "last_index", "mean_index", "forecast")
        )

    assert (
        run_forecast(0)
        == run_forecast(20)
        == [("new", 0, 0, 0), ("web", 45.0, 22.5, 45.0)]
    )


def test_source_and_sector_effects_match_closed_form_ridge_solution(spark):
    rng = random.Random(12)
    sources = [None, "", "a", "b", "web"]
    sectors = ["web", "other", "mobile"]
    rows = [
        (rng.choice(sources), rng.choice(sectors), rng.random()) for _ in range(300)
    ]
    levels = [
        [("source", source or ""), ("sector", sector)] for source, sector, _ in rows
    ]
    counts = Counter(level for pair in levels for level in pair)
    design_matrix = np.array(
        [[level in pair for level in counts] for pair in levels], dtype=float
    )
    scores = np.array([row[2] for row in rows])
    penalised_gram = design_matrix.T @ design_matrix + 10 * np.eye(len(counts))
    effects = np.linalg.solve(
        penalised_gram, design_matrix.T @ (scores - scores.mean())
    )
    scored_df = make_dataframe(
        spark, "source string, sector string, sentiment_score double", rows
    )
    assert_same_rows(
        compute_source_adjusted_sentiment(label_sentiment(scored_df)),
        [
            (*level, n, scores.mean(), effect)
            for (level, n), effect in zip(counts.items(), effects)
        ],
    )
