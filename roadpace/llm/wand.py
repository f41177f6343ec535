"""A BM25 index that returns every entry above a threshold, using block-max WAND (Ding and Suel, 2011).

Scores are normalized by the entry's score against its own terms, so one threshold works for entries of any length.
Posting lists are split into blocks at the same entry IDs, and each block stores its maximum impact. For a batch of
queries, sums of these maxima prune nearly all blocks. WAND cursors then scan only the remaining blocks.
"""

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np

from roadpace.llm.arrays import lengths_to_offsets, owners, concat_ranges, split_by_size

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 4
_MAX_BOUNDS_PER_BATCH = 1 << 21
# Upper bounds assume that an entry's most common terms match, up to this fraction of the threshold.
# This avoids scanning the longest posting lists.
_GRANTED_SHARE = 0.25

Postings = list[tuple[int, float]]


class CollectionStatistics(NamedTuple):
    """Collection-level BM25 statistics: entry count, total word count and per-term document frequency (`holders`)."""

    n_entries: int
    n_words: int
    holders: Mapping[int, int]


def compute_bm25_impacts(
    entries: Sequence[Sequence[int]], whole: CollectionStatistics | None = None
) -> list[dict[int, float]]:
    """Return each entry's BM25 term weights, normalized to sum to 1.

    If `entries` is a subset of a larger collection, pass that collection's statistics as `whole`.
    """
    if whole is None:
        doc_freqs = Counter(term for entry in entries for term in set(entry))
        whole = CollectionStatistics(len(entries), sum(map(len, entries)), doc_freqs)
    idf = {
        term: math.log(1 + (whole.n_entries - n + 0.5) / (n + 0.5))
        for term, n in whole.holders.items()
    }
    mean_length = whole.n_words / max(whole.n_entries, 1)
    impacts = []
    for entry in entries:
        length_norm = K1 * (1 - B + B * len(entry) / mean_length)
        weights = {
            term: idf[term] * tf * (K1 + 1) / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        total = sum(weights.values())
        impacts.append({term: weight / total for term, weight in weights.items()})
    return impacts


class BlockMaxIndex:
    """A block-max inverted index. Each entry is a sequence of term IDs less than `n_terms`."""

    def __init__(
        self,
        entries: Sequence[Sequence[int]],
        n_terms: int,
        threshold: float,
        whole: CollectionStatistics | None = None,
    ) -> None:
        self._threshold = threshold
        self._blocks: list[dict[int, tuple[Postings, float]]] = []
        base_bounds, maxima = [], defaultdict(float)
        for block, block_entries in enumerate(
            batched(enumerate(compute_bm25_impacts(entries, whole)), BLOCK_ENTRIES)
        ):
            posting_lists, base_bound = defaultdict(list), 0.0
            for entry, weights in block_entries:
                sorted_terms = sorted(weights, key=weights.get)
                for term, cumulative_weight in zip(
                    sorted_terms,
                    accumulate(map(weights.get, sorted_terms)),
                    strict=True,
                ):
                    posting_lists[term].append((entry, weights[term]))
                    if cumulative_weight <= _GRANTED_SHARE * threshold:
                        base_bound = max(base_bound, cumulative_weight)
                    else:
                        maxima[term, block] = max(maxima[term, block], weights[term])
            self._blocks.append(
                {
                    term: (postings, max(impact for _, impact in postings))
                    for term, postings in posting_lists.items()
                }
            )
            base_bounds.append(base_bound)
        keys = sorted(maxima)
        terms, self._block_numbers = np.array(keys, np.int64).reshape(-1, 2).T
        self._maxima = np.array([maxima[key] for key in keys])
        self._list_lengths = np.bincount(terms, minlength=n_terms)
        self._list_starts = lengths_to_offsets(self._list_lengths)
        self._granted = np.array(base_bounds)

    def search(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield all (query, entry, score) with score >= threshold. Query `i` is the set `terms[offsets[i]:offsets[i+1]]`."""
        query_costs = np.diff(
            lengths_to_offsets(self._list_lengths[terms])[offsets]
        ) + len(self._blocks)
        for start, end in split_by_size(query_costs, _MAX_BOUNDS_PER_BATCH):
            bounds = self._bounds(
                terms[offsets[start] : offsets[end]], np.diff(offsets[start : end + 1])
            )
            for query, block in (
                np.argwhere(bounds >= self._threshold - 1e-9) + (start, 0)
            ).tolist():
                posting_lists = self._blocks[block]
                query_terms = terms[offsets[query] : offsets[query + 1]].tolist()
                for entry, score in _wand(
                    [
                        posting_lists[term]
                        for term in query_terms
                        if term in posting_lists
                    ],
                    self._threshold,
                ):
                    yield query, entry, score

    def _bounds(self, terms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return an upper bound on the entry scores for each (query, block) pair."""
        counts = self._list_lengths[terms]
        positions = concat_ranges(self._list_starts[terms], counts)
        flat_indices = (
            np.repeat(owners(lengths) * len(self._blocks), counts)
            + self._block_numbers[positions]
        )
        sums = np.bincount(
            flat_indices, self._maxima[positions], len(lengths) * len(self._blocks)
        )
        return sums.reshape(len(lengths), len(self._blocks)) + self._granted


def _wand(
    cursors: list[tuple[Postings, float]], threshold: float
) -> Iterator[tuple[int, float]]:
    """Run WAND and yield (entry, score) for each entry that scores at least `threshold`.

    Each cursor holds a list's remaining postings and its maximum impact. Entries before the pivot are skipped
    because they cannot reach the threshold.
    """
    while True:
        cursors.sort(key=lambda cursor: cursor[0][0][0])
        pivot_idx = bisect_left(
            list(accumulate(max_impact for _, max_impact in cursors)), threshold
        )
        if pivot_idx == len(cursors):
            return
        target = pivot = cursors[pivot_idx][0][0][0]
        if cursors[0][0][0][0] == pivot:
            score = sum(
                postings[0][1] for postings, _ in cursors if postings[0][0] == pivot
            )
            if score >= threshold:
                yield pivot, score
            target += 1
        cursors = [
            (postings[bisect_left(postings, (target,)) :], max_impact)
            for postings, max_impact in cursors
            if postings[-1][0] >= target
        ]
