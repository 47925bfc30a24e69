"""Shingling, MinHash signatures, and an inverted-index similarity join within a document tile."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundmood.llm.words import (
    Words,
    as_lists,
    hash_words,
    positions_within_runs,
    splitmix64,
)

SKETCH_SCHEMA = "n_shingles long, digest binary, signature array<long>"

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their shingle sets have a Jaccard similarity of at least ``percent``. The
    false negative probability is below ``miss_chance`` at exactly that similarity, and far lower
    for more similar pairs. Pairs below the threshold are never linked.
    """

    percent: int = 75
    shingle_words: int = 5
    coordinates: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or self.shingle_words < 1
            or self.min_collisions < 1
        ):
            raise ValueError(f"no match threshold meets {self}")

    @property
    def min_collisions(self) -> int:
        """The match threshold: the number of coordinates in which two signatures must agree."""
        n, p = self.coordinates, self.percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))

    def alike(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Check the exact Jaccard similarity of two sorted, non-empty sets against the threshold."""
        intersection_size = np.count_nonzero(
            b.take(b.searchsorted(a), mode="clip") == a
        )
        return 100 * intersection_size >= self.percent * (
            len(a) + len(b) - intersection_size
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = Words.of(pc.ascii_lower(texts))
        hashes = hash_words(words.vocabulary)[words.codes]
        remaining_words = (
            np.repeat(words.counts, words.counts)
            - positions_within_runs(words.counts)
            - 1
        )
        shingles = hashes
        for offset in range(1, self.shingle_words):
            extended = splitmix64(shingles) + np.roll(hashes, -offset)
            shingles = np.where(remaining_words >= offset, extended, shingles)
        shingles = splitmix64(shingles).view(np.int64)

        starts = words.counts.cumsum() - words.counts
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        return [
            _distinct(shingles[start : start + n]) for start, n in zip(starts, counts)
        ]

    def sketch(self, texts: pa.Array) -> dict[str, object]:
        """Compute the ``SKETCH_SCHEMA`` columns and the ``shingles`` for each text.

        Signature values also encode their coordinate, so each can serve as a posting list key.
        """
        shingle_sets = self.shingle_sets(texts)
        multipliers = (
            splitmix64(np.arange(1, self.coordinates + 1, dtype=np.uint64)) | 1
        )[:, None]
        min_hashes = np.full(
            (len(shingle_sets), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for doc_min_hashes, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[
                    start : start + _SHINGLE_BATCH_SIZE
                ].view(np.uint64)
                np.minimum(doc_min_hashes, permuted.min(axis=1), out=doc_min_hashes)

        sizes = np.array([len(shingles) for shingles in shingle_sets])
        signatures = (min_hashes + multipliers.T).view(np.int64)
        return {
            "n_shingles": sizes,
            "digest": [
                hashlib.blake2b(shingles, digest_size=16).digest()
                for shingles in shingle_sets
            ],
            "signature": as_lists(
                signatures.ravel(), np.full(len(shingle_sets), self.coordinates)
            ),
            "shingles": as_lists(np.concatenate(shingle_sets), sizes),
        }


class Tile:
    """A bounded group of documents, searched for near-duplicates of those marked ``probe``.

    Probes are matched against non-probes, or against each other if all documents are probes. Each
    probe generates candidates by merging only the short posting lists of its ``prefix`` and
    counting collisions. Its long lists are checked only for those candidates (Li, Lu and Lu 2008).
    """

    def __init__(
        self, docs: pa.Table, similarity: SimilarityConfig, min_collisions: int
    ):
        self._similarity = similarity
        self._min_collisions = min_collisions
        self._nodes = docs["node"].to_numpy()
        self._components = docs["component"].to_numpy().copy()
        self._sets = _to_numpy_arrays(docs["shingles"])
        self._prefixes = _to_numpy_arrays(docs["prefix"])
        self._signatures = np.stack(_to_numpy_arrays(docs["signature"]))

        is_probe = docs["probe"].to_numpy()
        self._probes = np.flatnonzero(is_probe)
        self._among_themselves = is_probe.all()
        indexed_rows = (
            self._probes if self._among_themselves else np.flatnonzero(~is_probe)
        )
        values = self._signatures[indexed_rows].ravel()
        order = values.argsort()
        self._values = values[order]
        self._posted = indexed_rows[order // similarity.coordinates]

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield verified near-duplicate edges, skipping pairs already in the same component."""
        components = self._components
        for probe in self._probes:
            for candidate in self._matches(probe):
                is_disconnected = components[probe] != components[candidate]
                if is_disconnected and self._similarity.alike(
                    self._sets[probe], self._sets[candidate]
                ):
                    components[components == components[candidate]] = components[probe]
                    yield self._nodes[probe], self._nodes[candidate]

    def _matches(self, probe: int) -> list[int]:
        """Return the candidates that reach the match threshold, by descending collision count."""
        signature = self._signatures[probe]
        prefix = self._prefixes[probe]
        starts = self._values.searchsorted(signature[prefix])
        lengths = self._values.searchsorted(signature[prefix], side="right") - starts
        postings = self._posted[
            np.repeat(starts, lengths) + positions_within_runs(lengths)
        ]
        prefix_collisions = np.bincount(postings, minlength=len(self._nodes))
        if self._among_themselves:
            prefix_collisions[probe:] = 0
        candidates = np.flatnonzero(
            (prefix_collisions > 0) & (self._components != self._components[probe])
        )

        suffix_mask = np.ones(len(signature), bool)
        suffix_mask[prefix] = False
        suffix_collisions = (
            (self._signatures[candidates] == signature) & suffix_mask
        ).sum(axis=1)
        collisions = prefix_collisions[candidates] + suffix_collisions
        order = np.argsort(-collisions)
        return candidates[order][collisions[order] >= self._min_collisions].tolist()


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _to_numpy_arrays(list_column: pa.ChunkedArray) -> Sequence[np.ndarray]:
    return [row.values.to_numpy() for row in list_column]
