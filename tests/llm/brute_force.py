"""Brute-force reference implementations of the corpus operators on lists of rows."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def split_on_non_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def contamination(
    docs: Iterable[tuple], benchmark_items: Iterable[tuple], window: int = 10
) -> list[tuple]:
    """Return each document's ID, word count, matched word count and matching benchmark item IDs."""
    ngram_index: dict[tuple, set] = {}
    for item_id, text in benchmark_items:
        words = split_on_non_alphanumeric(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )

    results, lengths = [], set(map(len, ngram_index))
    for doc_id, text in docs:
        words = split_on_non_alphanumeric(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return results


def near_duplicates(docs: Sequence[tuple]) -> list[tuple]:
    """Compare all pairs and return each document's ID, shingle count and cluster's minimum ID."""

    def build_shingles(text: str | None) -> set[str]:
        words = split_on_whitespace(text)
        return {
            " ".join(words[i : i + 5])
            for i in range(max(len(words) - 4, 1) if words else 0)
        }

    shingle_sets = [build_shingles(text) for _, text in docs]
    clusters = list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            clusters = [
                clusters[a] if cluster == clusters[b] else cluster
                for cluster in clusters
            ]

    min_doc_ids: dict[int, int] = {}
    for (doc_id, _), cluster in zip(docs, clusters):
        if doc_id is not None:
            min_doc_ids[cluster] = min(doc_id, min_doc_ids.get(cluster, doc_id))
    return [
        (doc[0], len(shingles), min_doc_ids.get(cluster))
        for doc, shingles, cluster in zip(docs, shingle_sets, clusters)
    ]


def unigram_scores(
    train_texts: Iterable[str | None], docs: Iterable[tuple]
) -> list[tuple]:
    """Return each document's ID, token count, in-vocabulary token count and smoothed score."""
    end_token = object()
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_on_whitespace(text), end_token]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    results = []
    for doc_id, text in docs:
        token_counts = [
            counts[token] for token in [*split_on_whitespace(text), end_token]
        ]
        score = math.fsum(math.log10((count + 0.1) / total) for count in token_counts)
        results.append((doc_id, len(token_counts), sum(map(bool, token_counts)), score))
    return results


def capped_targets(
    sizes: dict, weights: dict, budget_share: float, max_copies: int
) -> dict:
    """Allocate the budget by weight, redistributing any excess until no target exceeds its cap."""
    targets: dict = {}
    while uncapped_sources := [source for source in sizes if source not in targets]:
        remaining_budget = budget_share * sum(sizes.values()) - sum(targets.values())
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in uncapped_sources
        )
        over_cap = [
            s
            for s in uncapped_sources
            if budget_per_weight * weights[s] > max_copies * sizes[s]
        ]
        if not over_cap:
            return {
                **targets,
                **{
                    source: budget_per_weight * weights[source]
                    for source in uncapped_sources
                },
            }
        targets.update(
            {source: float(max_copies * sizes[source]) for source in over_cap}
        )
    return targets
