"""The log-frequency Bloom filter of Talbot and Osborne (2007).

A key with count c is inserted once for each binary digit of c, as the events (key, 1), (key, 2) and
so on. A lookup probes those events in order until one is absent. The level is never underestimated,
and each additional level of overestimation is about fifty times less likely than the previous one.
All the bits of an event are in one 64-bit word, so a probe is a single memory access.
"""

import numpy as np

from waitscope.llm.arrays import Ragged, splitmix64, concat_ranges

BITS_PER_EVENT = 10
_NUM_HASHES = 5
_MAX_LEVELS = 63


def quantise(counts: np.ndarray) -> np.ndarray:
    """Return each count's quantisation level, which is its bit length."""
    return np.frexp(counts.astype(np.float64))[1]


def dequantise(levels: np.ndarray) -> np.ndarray:
    """Return the geometric mean of each level's minimum and maximum count, or 0 for level 0."""
    powers = np.exp2(np.arange(_MAX_LEVELS + 1))
    return np.sqrt(powers / 2 * (powers - 1))[levels]


def build_filter(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Build a filter over the keys as an array of 64-bit words, sized for the number of events."""
    words = np.zeros(int(levels.sum()) * BITS_PER_EVENT // 64 + 1, np.uint64)
    event_levels = concat_ranges(np.ones(len(keys), np.int64), levels).astype(np.uint64)
    np.bitwise_or.at(
        words,
        *_locate_bits(np.repeat(keys, levels), event_levels, np.uint64(len(words)))
    )
    return words


def read_levels(filters: Ragged, chosen: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up each key's level by repeated probing. ``chosen`` holds each key's filter index."""
    starts = filters.offsets[:-1]
    sizes = filters.lengths.astype(np.uint64)
    levels = np.zeros(len(keys), np.uint8)
    active = np.arange(len(keys))
    for level in range(1, _MAX_LEVELS + 1):
        filter_idx = chosen[active]
        word_idx, masks = _locate_bits(
            keys[active], np.array([level], np.uint64), sizes[filter_idx]
        )
        active = active[filters.values[starts[filter_idx] + word_idx] & masks == masks]
        if not len(active):
            break
        levels[active] = level
    return levels


def _locate_bits(
    keys: np.ndarray, levels: np.ndarray, num_words: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the word index and bit mask of each event in a filter of ``num_words`` words."""
    hashes = splitmix64(keys + levels * np.uint64(0x9E3779B97F4A7C15))
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_NUM_HASHES):
        masks |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * num_words >> np.uint64(32)).astype(
        np.intp
    ), masks
