"""Document scoring with a gated recurrent (GRU) language model trained on the whole corpus.

Tokens are ASCII-lower-cased words, plus one end token per document. The network predicts a token's
slot (word class): the most frequent words have dedicated slots, and all others are hashed into
shared slots by their last three characters. Within a slot, a word's probability is proportional to
its exact, smoothed count. This keeps the network size fixed while giving every word in the corpus
its own probability.

Training is a single epoch, split into phases. In each phase, replicas of the network train on
different documents in parallel and their parameters are averaged (McDonald, Hall and Mann 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmood.llm.columns import uniform_draw
from fundmood.llm.gru import END_SLOT, SLOTS, Network, Trainer
from fundmood.llm.words import (
    SLICE_BYTES,
    Words,
    as_lists,
    count_words,
    hash_words,
    text_slices,
    map_text_batches,
)
from fundmood.operators.lookup import Lookup
from fundmood.session import get_shuffle_partitions
from fundmood.sources.scratch import checkpoint

SMOOTHING = 0.1
MAX_COMMON_WORDS = 2**18
TOKENS_PER_REPLICA = 2_000_000

_DEDICATED_SLOTS = SLOTS // 2
_PHASE_GROWTH = 4
_LEARNING_RATE = 0.02
_MAX_LANES = 512
_TARGET_STEPS = 600
_CHUNK_SIZE = 1024
_ENCODING_BYTES = 4 * SLICE_BYTES
_SCORING_BYTES = 32 * SLICE_BYTES

_PARTIAL_SCORES_SCHEMA = """
    n_tokens long, n_known long, log_counts double, log_slots double, rare_words array<string>
"""


@dataclass(frozen=True)
class CommonWords:
    """The most frequent training ``words``, sorted by descending count and sent to every task."""

    words: pa.Array
    counts: np.ndarray

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's zero-based frequency rank, or -1 if it is not in the list."""
        return pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` stays distributed and covers every word in the corpus."""

    counts: Lookup
    common: CommonWords
    slot_masses: (
        np.ndarray
    )  # Per slot: total smoothed count of its words plus one unseen word
    units: int
    parameters: np.ndarray
    documents: int
    tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame,
    units: int = 16,
    window: int = 16,
    carried_words: int = MAX_COMMON_WORDS,
    tokens_per_copy: int = TOKENS_PER_REPLICA,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens in ``docs``, then train a network of ``units`` hidden units for one epoch.

    Backpropagation is truncated to ``window`` tokens. The counts of up to ``carried_words`` words
    are sent to each task with the model; the rest are joined at scoring time. The first phase
    trains one replica on ``tokens_per_copy`` tokens, so all later replicas warm-start from the
    same network.

    Null texts are treated as empty and rows are not deduplicated. Empty input returns an
    untrained model.
    """
    counts = Lookup(count_words(docs, F.lit("")).drop("group"), "word")
    common_words = _collect_common_words(counts.table, carried_words)

    n_docs = docs.count()
    slot_tokens, slot_words = _slot_totals(counts.table, common_words)
    slot_tokens[END_SLOT], slot_words[END_SLOT] = n_docs, min(n_docs, 1)
    slot_masses = slot_tokens + SMOOTHING * (slot_words + 1)
    slot_masses[END_SLOT] = n_docs + SMOOTHING
    n_tokens = int(slot_tokens.sum())

    network = Network.untrained(units, slot_masses, seed)
    encoded = checkpoint(_encode(docs, common_words, seed))
    n_lanes = min(_MAX_LANES, n_tokens // (window * _TARGET_STEPS) + 1)
    for start, end in pairwise(_phase_limits(n_tokens, tokens_per_copy)):
        phase_docs = encoded.filter(
            (F.col("draw") >= start / n_tokens) & (F.col("draw") < end / n_tokens)
        )
        n_replicas = min(
            get_shuffle_partitions(docs.sparkSession),
            math.ceil((end - start) / tokens_per_copy),
        )
        network = _train_phase(phase_docs, network, n_replicas, n_lanes, window)

    corpus_stats = n_docs, n_tokens, int(slot_words.sum())
    return LanguageModel(
        counts, common_words, slot_masses, units, network.flat, *corpus_stats
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` per row, without truncating texts.

    ``score`` is the log10 probability of the full text, ``base_score`` is the same under a smoothed
    unigram model, and ``n_known`` is the number of tokens seen in training. A null or empty text
    has only its end token. Rows with a null or duplicate id are scored like any other.
    """
    partial_scores = _compute_partial_scores(docs, model)
    partial_scores = checkpoint(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    rare_words = partial_scores.select("row", F.explode("rare_words").alias("word"))
    log_lift = F.log10((F.col("count") + SMOOTHING) / SMOOTHING)
    corrections = (
        model.counts.join_onto(rare_words, spread_by="row")
        .groupBy("row")
        .agg(F.count("*").alias("n_joined"), F.sum(log_lift).alias("log_lift"))
    )

    log_counts = F.col("log_counts") + F.zeroifnull("log_lift")
    log_total = math.log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1))
    return partial_scores.join(corrections.hint("shuffle_hash"), "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("n_joined")).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_slots")).alias("score"),
    )


def _collect_common_words(counts: DataFrame, limit: int) -> CommonWords:
    """Collect all words above the lowest count cutoff that leaves at most ``limit`` words.

    A top-k would send ``limit`` words from every task to a single one. The cutoff comes from a
    histogram of the counts instead, which has fewer than ``sqrt(2 * n_tokens)`` rows.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("words"))
    cumulative = histogram.withColumn(
        "words", F.sum("words").over(Window.orderBy(F.desc("count")))
    )
    cutoff = (
        cumulative.filter(F.col("words") > limit).agg(F.max("count")).first()[0] or 0
    )
    top_words = counts.filter(F.col("count") > cutoff).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    return CommonWords(
        top_words["word"].combine_chunks(), top_words["count"].to_numpy()
    )


def _assign_slots(words: pa.Array, ranks: np.ndarray) -> np.ndarray:
    suffix_hashes = hash_words(pc.utf8_slice_codeunits(words, -3))
    shared_slots = _DEDICATED_SLOTS + (
        suffix_hashes % (SLOTS - _DEDICATED_SLOTS)
    ).astype(np.int64)
    return np.where(
        (ranks >= 0) & (ranks + 1 < _DEDICATED_SLOTS), ranks + 1, shared_slots
    ).astype(np.int16)


def _build_token_stream(words: Words, ranks: np.ndarray) -> np.ndarray:
    """Return the slots of all tokens as a flat array, with ``END_SLOT`` after each text."""
    return np.insert(
        _assign_slots(words.vocabulary, ranks)[words.codes],
        words.counts.cumsum(),
        END_SLOT,
    )


def _limit_to_dedicated_slots(common_words: CommonWords) -> CommonWords:
    return CommonWords(
        pa.concat_arrays([common_words.words[:_DEDICATED_SLOTS]]),
        common_words.counts[:_DEDICATED_SLOTS],
    )


def _slot_totals(counts: DataFrame, common_words: CommonWords) -> np.ndarray:
    """Count the tokens and distinct words in each slot."""
    dedicated_words = _limit_to_dedicated_slots(common_words)

    def assign_batch_slots(words: pa.Array) -> dict[str, np.ndarray]:
        return {"slot": _assign_slots(words, dedicated_words.ranks(words))}

    with_slots = map_text_batches(counts, assign_batch_slots, "slot short", "word")
    slot_stats = with_slots.groupBy("slot").agg(F.sum("count"), F.count("*")).toArrow()
    slots, *sums = (column.to_numpy() for column in slot_stats.columns)
    totals = np.zeros((2, SLOTS), np.int64)
    totals[:, slots] = sums
    return totals


def _encode(docs: DataFrame, common_words: CommonWords, seed: int) -> DataFrame:
    """Encode each document as ``slots``, with a random ``draw`` that sets the training order."""
    dedicated_words = _limit_to_dedicated_slots(common_words)

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        words = Words.of(pc.ascii_lower(texts))
        return {
            "slots": as_lists(
                _build_token_stream(words, dedicated_words.ranks(words.vocabulary)),
                words.counts + 1,
            )
        }

    with_draw = docs.select(uniform_draw(seed).alias("draw"), "text")
    schema = "slots array<short>"
    return map_text_batches(
        with_draw, encode_batch, schema, "text", max_bytes=_ENCODING_BYTES
    ).drop("text")


def _phase_limits(n_tokens: int, first_phase_tokens: int) -> list[int]:
    """Return the training phase boundaries as cumulative token counts, starting at 0."""
    boundaries = [0]
    while boundaries[-1] < n_tokens:
        boundaries.append(
            min(n_tokens, max(first_phase_tokens, boundaries[-1] * _PHASE_GROWTH))
        )
    return boundaries


def _train_phase(
    docs: DataFrame, network: Network, n_replicas: int, n_lanes: int, window: int
) -> Network:
    """Train replicas on random shards of the documents and return their token-weighted average.

    Every non-empty partition emits a full set of parameters. Documents are therefore partitioned
    by replica id, so at most ``n_replicas`` partitions have data, however many the shuffle creates.
    """
    units, parameters = network.units, network.flat

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(Network(units, parameters), n_lanes, window)
        n_tokens = 0
        for batch in batches:
            slots = batch["slots"].flatten().to_numpy()
            learning_rates = _LEARNING_RATE * (1 - 0.9 * batch["draw"].to_numpy())
            trainer.learn(slots, learning_rates[0], learning_rates[-1])
            n_tokens += len(slots)
        if n_tokens:
            offsets = np.arange(0, len(parameters), _CHUNK_SIZE)
            values = as_lists(
                trainer.network.flat, np.diff(offsets, append=len(parameters))
            )
            weights = np.full(len(offsets), n_tokens)
            yield pa.record_batch(
                {"offset": offsets, "tokens": weights, "values": values}
            )

    def average_parameters(chunks: pa.Table) -> pa.Table:
        values = pc.list_flatten(chunks["values"]).to_numpy().reshape(len(chunks), -1)
        mean = np.average(values, axis=0, weights=chunks["tokens"].to_numpy())
        return pa.table({"offset": chunks["offset"][:1], "values": [mean]})

    # Hash partitioning would co-locate some replicas. With spare ranges, each gets its own partition.
    with_replica_id = docs.withColumn("copy", F.pmod(F.hash("draw"), F.lit(n_replicas)))
    partitioned = with_replica_id.repartitionByRange(
        2 * n_replicas - 1, "copy"
    ).sortWithinPartitions("draw")
    replica_chunks = partitioned.mapInArrow(
        train_partition, "offset long, tokens long, values array<float>"
    )
    means = replica_chunks.groupBy("offset").applyInArrow(
        average_parameters, "offset long, values array<double>"
    )
    mean_parameters = pc.list_flatten(
        means.toArrow().sort_by("offset")["values"]
    ).to_numpy()
    return Network(units, mean_parameters) if len(mean_parameters) else network


def _compute_partial_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the score components that need no join, treating ``rare_words`` as unseen.

    ``log_counts`` sums the log10 smoothed count of each token. ``log_slots`` sums the log10 ratio
    of each token's slot probability to that slot's total smoothed count.
    """
    common_words = model.common
    units = model.units
    parameters = model.parameters
    log_masses = np.log10(model.slot_masses)
    n_docs = model.documents

    def extract_features(texts: pa.Array) -> pa.RecordBatch:
        words = Words.of(pc.ascii_lower(texts))
        ranks = common_words.ranks(words.vocabulary)
        log_counts = words.total(
            np.log10(np.append(common_words.counts, 0)[ranks] + SMOOTHING)
        )
        n_rare = words.total(ranks < 0).astype(np.int64)
        rare_words = words.vocabulary.take(words.codes[(ranks < 0)[words.codes]])
        columns = {
            "n_tokens": words.counts + 1,
            "n_known": words.counts - n_rare + min(n_docs, 1),
            "log_counts": log_counts + math.log10(n_docs + SMOOTHING),
            "rare_words": as_lists(rare_words, n_rare),
            "slots": as_lists(_build_token_stream(words, ranks), words.counts + 1),
        }
        return pa.record_batch(columns)

    def score_batch(texts: pa.Array) -> dict[str, object]:
        batches = [
            extract_features(texts[part])
            for part in text_slices(texts, _ENCODING_BYTES)
        ]
        features = pa.concat_batches(batches)
        slots = features["slots"].flatten().to_numpy()
        lengths = features["n_tokens"].to_numpy()
        log_slots = Network(units, parameters).log_likelihoods(
            slots, lengths
        ) / math.log(10)
        log_slots -= np.add.reduceat(log_masses[slots], lengths.cumsum() - lengths)
        return {
            **dict(zip(features.column_names, features.columns)),
            "log_slots": log_slots,
        }

    texts = docs.select("doc_id", "text")
    scored = map_text_batches(
        texts, score_batch, _PARTIAL_SCORES_SCHEMA, "text", max_bytes=_SCORING_BYTES
    )
    return scored.drop("text")
