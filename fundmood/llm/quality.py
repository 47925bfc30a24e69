"""A quality classifier: a factorisation machine (Rendle 2010) over words, structure and metadata.

Each feature has a weight and a short vector of latent factors, and the interaction of two features
is the dot product of their vectors. The sum over all pairs is half the difference between the
square of the sum and the sum of the squares, so a text is scored in time linear in its number of
features. Scoring requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmood.llm.words import Words, as_lists, hash_words, splitmix64, map_text_batches
from fundmood.operators.lookup import Lookup
from fundmood.sources.scratch import checkpoint_and_sum

MAX_EXAMPLES = 10_000
WORD_BUCKETS = 2**13
METADATA_BUCKETS = 2**10

# The fraction of a text's words matching each pattern is used as a structural feature.
_WORD_KINDS = {
    "in capitals": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "without a letter": r"^\PL+$",
    "with a digit": r"[0-9]",
    "with a symbol": r"[#$%&*+<=>@\\^_{|}~]|[!?]{2}",
    "ending a sentence": r"\pL[.!?]$",
}
_NUM_STATISTICS = len(_WORD_KINDS) + 6
_NUM_FEATURES = _NUM_STATISTICS + METADATA_BUCKETS + WORD_BUCKETS

_BATCH_ROWS = 64
_EPOCHS = 4
_MIN_STEPS = 300
_LEARNING_RATE = 0.1
_REG_PARAM = 1e-3


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse feature matrix with ``size`` rows, in coordinate (COO) format."""

    size: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Raise the matrix values to ``power`` and multiply by the vector ``weights``."""
        return np.bincount(
            self.rows, weights[self.columns] * self.values**power, self.size
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with a ``bias``, per-feature ``weights`` and ``factors`` of shape (rank, features)."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, x: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and factor sums."""
        sums = np.stack([x.times(factor) for factor in self.factors])
        squares = x.times((self.factors**2).sum(axis=0), power=2)
        return (
            self.bias + x.times(self.weights) + ((sums**2).sum(axis=0) - squares) / 2,
            sums,
        )

    def gradients(self, x: SparseFeatures, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to bias, weights and factors."""
        margins, sums = self.margins(x)
        errors = (_sigmoid(margins) - labels) / x.size
        weighted_errors = errors[x.rows] * x.values

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(x.columns, values, len(self.weights))

        all_interactions = np.stack(
            [
                sum_by_feature(weighted_errors * factor_sum[x.rows])
                for factor_sum in sums
            ]
        )
        self_interactions = self.factors * sum_by_feature(weighted_errors * x.values)
        return [
            errors.sum(keepdims=True),
            sum_by_feature(weighted_errors),
            all_interactions - self_interactions,
        ]


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns it uses alongside the text."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 4,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    ``metadata`` names categorical columns of ``docs``; null is its own category. Training uses at
    most ``max_examples`` labelled documents, sampled by a hash of their id. Features are extracted
    from the full texts on the executors, at most ``WORD_BUCKETS`` plus a few more per document.

    Null labels and ids are ignored, and duplicate labels for an id are averaged. With no training
    examples, the model scores every document 0.5.
    """
    sample_key = F.xxhash64(F.lit(seed), "doc_id") / 2.0**64 + 0.5
    mean_labels = labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    matched_labels, n_labels = checkpoint_and_sum(matched_labels, F.lit(1))
    # Pre-filter, or every task would send its own top ``max_examples`` rows to the final limit task.
    candidates = matched_labels.filter(sample_key * n_labels < 2 * max_examples + 100)
    sampled_labels = Lookup(
        candidates.orderBy(sample_key).limit(max_examples), "doc_id"
    )

    texts = docs.select("doc_id", "text", _metadata_buckets(metadata).alias("metadata"))
    examples = sampled_labels.join_onto(texts, spread_by="text")
    schema = "columns array<int>, values array<float>"
    examples = map_text_batches(
        examples, _feature_lists, schema, "text", F.col("metadata")
    )
    examples = examples.select("doc_id", "label", "columns", "values")
    sample = (
        examples.orderBy(sample_key, "values", "columns").limit(max_examples).toArrow()
    )
    return QualityModel(_train(sample.combine_chunks(), rank, seed), tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, the probability of label 1 given the full text and the metadata.

    Null text is scored as empty text, and identical rows get identical scores.
    """

    def score_batch(texts: pa.Array, metadata: pa.Array) -> dict[str, np.ndarray]:
        margins, _ = model.machine.margins(extract_features(texts, metadata))
        return {"quality_score": _sigmoid(margins)}

    metadata = _metadata_buckets(model.metadata)
    return map_text_batches(docs, score_batch, "quality_score double", "text", metadata)


def extract_features(texts: pa.Array, metadata: pa.ListArray) -> SparseFeatures:
    """Extract text statistics, one-hot metadata buckets and L2-normalised hashed word features."""
    n_texts, words = len(texts), Words.of(texts)
    hashes = hash_words(pc.utf8_lower(words.vocabulary))
    buckets = (hashes % WORD_BUCKETS).astype(np.int64)[words.codes]
    flat_indices, _ = np.unique(
        words.owners * WORD_BUCKETS + buckets, return_counts=True
    )
    word_rows, word_columns = np.divmod(flat_indices, WORD_BUCKETS)
    word_values = 1 / np.sqrt(np.bincount(word_rows)[word_rows])

    metadata_rows = np.repeat(
        np.arange(n_texts), pc.list_value_length(metadata).to_numpy()
    )
    blocks = [
        (
            *np.divmod(np.arange(n_texts * _NUM_STATISTICS), _NUM_STATISTICS),
            _compute_text_statistics(texts, words, hashes),
        ),
        (
            metadata_rows,
            metadata.flatten().to_numpy() + _NUM_STATISTICS,
            np.ones(len(metadata_rows)),
        ),
        (word_rows, word_columns + _NUM_STATISTICS + METADATA_BUCKETS, word_values),
    ]
    return SparseFeatures(n_texts, *map(np.concatenate, zip(*blocks)))


def _compute_text_statistics(
    texts: pa.Array, words: Words, hashes: np.ndarray
) -> np.ndarray:
    """Compute ``_NUM_STATISTICS`` ratios per text, scaled so the many word features do not dominate."""
    n_texts = len(texts)
    n_words = np.maximum(words.counts, 1)
    masks = (
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in _WORD_KINDS.values()
    )
    totals = [words.total(mask.to_numpy(zero_copy_only=False)) for mask in masks]

    def count_repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        packed_keys = words.owners << 40 | (keys >> 24).astype(np.int64)
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        return packed_keys >> 40, counts - 1

    token_hashes = hashes[words.codes]
    has_previous = np.diff(words.owners, prepend=-1) == 0
    previous_hashes = np.roll(token_hashes, 1) * has_previous
    text_indices, repeat_counts = count_repeats(token_hashes)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, text_indices, repeat_counts)
    totals += [
        max_repeats,
        np.bincount(text_indices, repeat_counts, n_texts),
        np.bincount(
            *count_repeats(splitmix64(previous_hashes) + token_hashes), n_texts
        ),
        np.bincount(words.owners, previous_hashes == token_hashes, n_texts),
        pc.count_substring(texts, "\n").to_numpy(),
        words.total(pc.utf8_length(words.vocabulary).to_numpy()) / 20,
    ]
    return 3 * np.minimum(np.stack(totals, axis=1) / n_words[:, None], 1).ravel()


def _metadata_buckets(column_names: Sequence[str]) -> Column:
    hashes = (
        F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in column_names
    )
    buckets = (F.pmod(value, F.lit(METADATA_BUCKETS)) for value in hashes)
    return F.array(*buckets).cast("array<long>")


def _feature_lists(texts: pa.Array, metadata: pa.ListArray) -> dict[str, pa.Array]:
    x = extract_features(texts, metadata)
    order = x.rows.argsort(kind="stable")
    lengths = np.bincount(x.rows, minlength=x.size)
    return {
        "columns": as_lists(x.columns[order].astype(np.int32), lengths),
        "values": as_lists(x.values[order].astype(np.float32), lengths),
    }


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _train(examples: pa.Table, rank: int, seed: int) -> FactorisationMachine:
    """Minimise the L2-regularised logistic loss with AdaGrad."""
    rng = np.random.default_rng(seed)
    parameters = [np.zeros(1), np.zeros(_NUM_FEATURES), np.zeros((rank, _NUM_FEATURES))]
    model = FactorisationMachine(*parameters)
    if not len(examples):
        return model

    model.factors[:] = rng.normal(0, 0.01, model.factors.shape)
    accumulators = [np.full_like(parameter, 1e-2) for parameter in parameters]
    steps_per_epoch = math.ceil(len(examples) / _BATCH_ROWS)
    for _ in range(max(_EPOCHS, _MIN_STEPS // steps_per_epoch)):
        for batch_indices in np.array_split(
            rng.permutation(len(examples)), steps_per_epoch
        ):
            batch = examples.take(batch_indices)
            flattened = (
                pc.list_flatten(batch[name]).to_numpy()
                for name in ("columns", "values")
            )
            x = SparseFeatures(
                len(batch),
                pc.list_parent_indices(batch["columns"]).to_numpy(),
                *flattened,
            )
            gradients = model.gradients(x, batch["label"].to_numpy())
            for parameter, accumulator, gradient in zip(
                parameters, accumulators, gradients
            ):
                gradient += _REG_PARAM * parameter
                accumulator += gradient**2
                parameter -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model
