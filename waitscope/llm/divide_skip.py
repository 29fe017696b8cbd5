"""T-occurrence search using DivideSkip (Li, Lu and Lu, 2008).

Finds the documents that appear in at least T of a query's posting lists. The short lists are merged
with a heap that skips ahead to the next document that could appear in enough of them. The resulting
candidates are then looked up in the long lists by binary search.

Near-duplicates share almost all their shingles, so the index is compressed in two ways: identical
posting lists are collapsed into one weighted list, and each list is run-length encoded.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np

from waitscope.llm.arrays import (
    Ragged,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
)

# The paper's coefficient that controls how much of T is allocated to the long lists.
_MU = 0.0085


class InvertedLists:
    """Posting lists for the shingles that occur in at least two documents, longest first."""

    def __init__(
        self, shingles: np.ndarray, doc_indices: np.ndarray, num_docs: int
    ) -> None:
        """Build the index from distinct (shingle, document index) pairs in ascending order."""
        starts, lengths = runs(shingles)
        signatures = np.add.reduceat(
            splitmix64(doc_indices.astype(np.uint64) + np.uint64(1)), starts
        )
        shared = np.flatnonzero(lengths > 1)
        _, first_idx, weights = np.unique(
            signatures[shared], return_index=True, return_counts=True
        )
        order = np.argsort(-lengths[shared[first_idx]])
        unique_lists = shared[first_idx[order]]
        self._weights = weights[order]
        self._lengths = lengths[unique_lists]

        postings = doc_indices[concat_ranges(starts[unique_lists], self._lengths)]
        list_ids = np.repeat(np.arange(len(unique_lists)), self._lengths)
        self._lists_of = Ragged(
            list_ids[np.argsort(postings, kind="stable")],
            lengths_to_offsets(np.bincount(postings, minlength=num_docs)),
        )

        # Concatenate all lists. A document is in a list if an odd number of bounds are <= its entry.
        self._stride = num_docs + 1
        entries = list_ids * self._stride + postings
        is_run_start = np.diff(entries, prepend=-2) > 1
        self._bounds = np.column_stack(
            [entries[is_run_start], entries[np.roll(is_run_start, -1)] + 1]
        ).ravel()
        self._bound_list = [*self._bounds.tolist(), math.inf]

    def search(
        self, query: int, threshold: int, allowed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return documents sharing at least ``threshold`` shingles with the query, and the counts.

        ``allowed`` is a mask of eligible documents. It must select at least one, and not the query.
        """
        list_ids = self._lists_of.values[
            slice(*self._lists_of.offsets[query : query + 2])
        ]
        weights = self._weights[list_ids]
        max_length = self._lengths[list_ids[0]] if len(list_ids) else 1
        long_weight = min(threshold - 1, threshold / (_MU * math.log2(max_length) + 1))
        num_long = np.searchsorted(np.cumsum(weights), long_weight, "right")

        allowed_docs = np.flatnonzero(allowed)
        short_lists = zip(
            (list_ids[num_long:] * self._stride).tolist(), weights[num_long:].tolist()
        )
        min_weight = threshold - int(weights[:num_long].sum())
        merged = list(
            self._merge_skip(
                list(short_lists),
                min_weight,
                int(allowed_docs[0]),
                int(allowed_docs[-1]) + 1,
            )
        )
        starts, sizes, counts = np.array(merged, np.int64).reshape(-1, 3).T
        candidates = concat_ranges(starts, sizes)
        counts = np.repeat(counts, sizes)
        candidates, counts = (
            candidates[allowed[candidates]],
            counts[allowed[candidates]],
        )

        probes = list_ids[:num_long, None] * self._stride + candidates
        counts += weights[:num_long] @ (
            np.searchsorted(self._bounds, probes, "right") & 1
        )
        return candidates[counts >= threshold], counts[counts >= threshold]

    def _merge_skip(
        self, lists: list[tuple[int, int]], min_weight: int, position: int, stop: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, length, weight) for each document range whose lists reach ``min_weight``.

        Each list is a (base offset, weight) pair tracked in one of two heaps. Lists containing the
        current document are keyed by the end of that run, and the others by their next run's start.
        """
        bounds = self._bound_list
        active = [(stop,)]
        upcoming = [(stop,)]
        active_weight = 0
        while position < stop:
            while active[0][0] <= position:
                lists.append(heappop(active)[1])
                active_weight -= lists[-1][1]
            while upcoming[0][0] <= position:
                lists.append(heappop(upcoming)[1])
            while lists:
                offset, weight = entry = lists.pop()
                bound_idx = bisect_right(bounds, offset + position)
                heappush(
                    active if bound_idx & 1 else upcoming,
                    (bounds[bound_idx] - offset, entry),
                )
                active_weight += weight * (bound_idx & 1)

            if active_weight >= min_weight:
                end = min(active[0][0], upcoming[0][0])
                yield position, end - position, active_weight
                position = end
            weight_upper_bound = active_weight
            while (
                weight_upper_bound < min_weight and (position := upcoming[0][0]) < stop
            ):
                lists.append(heappop(upcoming)[1])
                weight_upper_bound += lists[-1][1]
