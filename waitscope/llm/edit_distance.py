"""Approximate matching using the bit-parallel algorithm of Myers (1999)."""

from collections.abc import Hashable, Iterable, Sequence


def best_match_distance(pattern: Sequence[Hashable], text: Iterable[Hashable]) -> int:
    """Return the minimum Levenshtein distance between the pattern and any substring of the text.

    A column of the edit-distance matrix is stored as two bit vectors, marking its positive and
    negative vertical deltas. Python's arbitrary-precision integers allow any pattern length.
    """
    symbol_masks: dict[Hashable, int] = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    high_bit = full_mask - (full_mask >> 1)

    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return min_distance
