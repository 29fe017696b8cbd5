"""Suffix array, longest common prefix (LCP) array and maximal repeats for a batch of texts.

Suffixes are sorted within each text, so a repeat never crosses a text boundary.
"""

import numpy as np

from waitscope.llm.arrays import Ragged, run_start_mask, runs


def find_maximal_repeats(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of every repeated span not contained in a longer one.

    Suffixes that share their first n symbols form a suffix array interval with LCP values of at
    least n. The deepest LCP interval containing a suffix gives the longest repeat starting there;
    it is maximal unless the repeat at the previous position extends just as far. Occurrences may
    overlap. Starts are indices into ``texts.values``; both starts and ends are in ascending order.
    """
    suffix_array, lcp = build_suffix_array(texts)
    repeat_lengths = np.empty(len(suffix_array), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (repeat_lengths >= np.append(0, repeat_lengths[:-1]))
    )
    return starts, repeat_lengths[starts]


def build_suffix_array(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each suffix with its predecessor.

    Uses prefix doubling: pairs of ranks for n-symbol prefixes give the ranks for 2n-symbol
    prefixes. Each round re-sorts only the suffixes that are still tied, which are usually few.
    """
    rows = texts.row_numbers().astype(np.int64)
    text_ends = texts.offsets[rows + 1]
    suffix_array = np.arange(len(rows))
    # The extra final element is a sentinel rank for the empty suffix.
    rank = np.full(len(rows) + 1, -1, np.int32)
    ranks_by_level = []
    tied = suffix_array.copy()
    keys = rows << 32 | texts.values
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied[sort_order]]
        run_starts, run_lengths = runs(keys[sort_order])
        rank = rank.copy()
        rank[suffix_array[tied]] = np.repeat(tied[run_starts], run_lengths)
        ranks_by_level.append(rank)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        suffixes = suffix_array[tied]
        second_starts = suffixes + (1 << len(ranks_by_level) - 1)
        second_rank = rank[
            np.where(second_starts < text_ends[suffixes], second_starts, -1)
        ]
        keys = rank[suffixes].astype(np.int64) << 32 | second_rank + 1
    return suffix_array, _build_lcp_array(suffix_array, ranks_by_level, text_ends)


def _build_lcp_array(
    suffix_array: np.ndarray, ranks_by_level: list[np.ndarray], text_ends: np.ndarray
) -> np.ndarray:
    """Compute LCP lengths by binary lifting: equal ranks at level k mean 2**k equal symbols."""
    lcp = np.zeros(len(suffix_array), np.int64)
    if not ranks_by_level:
        return lcp
    pair_indices = np.flatnonzero(~run_start_mask(ranks_by_level[0][suffix_array]))
    left = suffix_array[pair_indices - 1]
    right = suffix_array[pair_indices]
    end = text_ends[right]
    for level in reversed(range(len(ranks_by_level) - 1)):
        step, rank = 1 << level, ranks_by_level[level]
        match_length = step * (
            (np.maximum(left, right) + step <= end) & (rank[left] == rank[right])
        )
        left = left + match_length
        right = right + match_length
    lcp[pair_indices] = right - suffix_array[pair_indices]
    return lcp
