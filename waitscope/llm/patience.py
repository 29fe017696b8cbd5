"""Patience diff alignment of two line sequences."""

from bisect import bisect_left
from collections.abc import Hashable, Iterator, Sequence

Lines = Sequence[Hashable]


def find_common_blocks(later: Lines, earlier: Lines) -> Iterator[range]:
    """Yield the index ranges of ``later`` that also appear as contiguous blocks in ``earlier``.

    Most blocks come from the alignment. Because it preserves order and matches each line once, it
    can miss moved or repeated lines. These are matched against their first occurrence in
    ``earlier``.
    """
    alignment = align(later, earlier)
    first_positions = {line: pos for pos, line in reversed(list(enumerate(earlier)))}
    end = min_start = 0
    for pos, line in enumerate(later):
        if pos < end or line not in first_positions:
            continue
        offset = alignment.get(pos, first_positions[line]) - pos
        start = end = pos
        while (
            start > max(min_start, -offset)
            and later[start - 1] == earlier[start - 1 + offset]
        ):
            start -= 1
        while (
            end < min(len(later), len(earlier) - offset)
            and later[end] == earlier[end + offset]
        ):
            end += 1
        min_start = pos
        yield range(start, end)


def align(left: Lines, right: Lines) -> dict[int, int]:
    """Map the position of each matched line in ``left`` to its position in ``right``.

    Match the common prefix and suffix first, then the longest common subsequence of lines that are
    unique on both sides. Repeat on the gaps between those anchors.
    """
    matches = {}
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and left[a] == right[b]:
            matches[a] = b
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and left[a_end - 1] == right[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches[a_end] = b_end
        if a == a_end or b == b_end:
            continue
        left_unique, right_unique = _unique_line_positions(
            left, a, a_end
        ), _unique_line_positions(right, b, b_end)
        pairs = [
            (pos, right_unique[line])
            for line, pos in left_unique.items()
            if line in right_unique
        ]
        for a_anchor, b_anchor in _longest_increasing_subsequence(pairs):
            matches[a_anchor] = b_anchor
            gaps.append((a, a_anchor, b, b_anchor))
            a, b = a_anchor + 1, b_anchor + 1
        if pairs:
            gaps.append((a, a_end, b, b_end))
    return matches


def _unique_line_positions(lines: Lines, start: int, end: int) -> dict[Hashable, int]:
    """Map each line that occurs exactly once in the range to its position, in position order."""
    positions: dict[Hashable, int | None] = {}
    for pos in range(start, end):
        positions[lines[pos]] = None if lines[pos] in positions else pos
    return {line: pos for line, pos in positions.items() if pos is not None}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    top_nodes: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        top_nodes[pile : pile + 1] = [(pair, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
