"""A DFA that accepts exactly the token sequences produced by byte-pair encoding (BPE).

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts from one state with a self-loop for every base symbol, and applies the merge
rules in order. Applying ``left + right -> merged``

1. adds a shortcut transition ``merged`` for every path ``left, right``, and
2. redirects the ``left`` transitions to a copy of their target that has no ``right`` transition.

All transitions with the same label lead to the same state, so the transition table is stored as one
target per token and, per state, the tokens that have no transition. Those tokens form a few column
ranges, because each token's column is adjacent to those of the shortcuts later derived from it.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

START_STATE = 0
_PREFIX_ONLY = -1


class TokenAutomaton:
    """A BPE DFA compiled from a vocabulary and its merges. Each merge must produce a new token."""

    def __init__(
        self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]
    ) -> None:
        vocab_size = max(vocabulary.values(), default=-1) + 1
        merge_rules = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges
        ]
        symbols = [token for label, token in vocabulary.items() if len(label) == 1]
        _validate_merge_order(symbols, merge_rules)
        self._columns, subtree_ends = _assign_token_columns(
            vocab_size, symbols, merge_rules
        )
        self._targets = [START_STATE] * vocab_size
        # Per state, the sorted start and end bounds of the column ranges with no transition.
        self._missing = [array("i")]
        self._apply(merge_rules, subtree_ends)

        labels = [label for label in vocabulary if len(label) == 1] + [
            a + b for a, b in merges
        ]
        self._tokens = {
            label[:n]: _PREFIX_ONLY for label in labels for n in range(1, len(label))
        }
        self._tokens.update((label, vocabulary[label]) for label in labels)

    def step(self, state: int, token: int) -> int | None:
        """Return the next state, or None if the state has no transition for the token."""
        is_missing = bisect_right(self._missing[state], self._columns[token]) & 1
        return None if is_missing else self._targets[token]

    def encode(self, word: str) -> list[int]:
        """Return the token IDs on the unique path from the start state that spells the word.

        Tries the longest match first and backtracks on failure. Only one path spells any prefix,
        so no position is visited twice and the running time is linear in the word's length.
        """
        tokens = self._tokens
        step = self.step
        word_length = len(word)
        path, backtrack_stack = [], []
        state, start, end = START_STATE, 0, 0
        while start < word_length:
            while end < word_length and word[start : end + 1] in tokens:
                end += 1
            while True:
                if end == start:
                    if not path:
                        raise ValueError(
                            "the word has a symbol that is not in the vocabulary"
                        )
                    path.pop()
                    state, start = backtrack_stack.pop()
                elif (token := tokens[word[start:end]]) != _PREFIX_ONLY and (
                    next_state := step(state, token)
                ) is not None:
                    break
                end -= 1
            path.append(token)
            backtrack_stack.append((state, start))
            state, start = next_state, end
        return path

    def _apply(
        self, merge_rules: list[tuple[int, int, int]], subtree_ends: list[int]
    ) -> None:
        targets = self._targets
        missing_ranges = self._missing
        columns = self._columns
        incoming_label_counts = [len(targets) + 1]
        for left, right, merged in merge_rules:
            targets[merged] = targets[right]
            incoming_label_counts[targets[right]] += 1
            if self.step(targets[left], right) is None:
                raise ValueError(
                    "an earlier merge keeps one of the merges from ever applying"
                )
            # Copy the state only if other labels also lead to it; otherwise update it in place.
            if incoming_label_counts[targets[left]] > 1:
                incoming_label_counts[targets[left]] -= 1
                incoming_label_counts.append(1)
                missing_ranges.append(missing_ranges[targets[left]][:])
                targets[left] = len(missing_ranges) - 1
            # Removing ``right`` from the copy also excludes future shortcuts that start with it.
            _add_range(
                missing_ranges[targets[left]], columns[right], subtree_ends[right]
            )
            subtree_ends[left] = columns[merged]


def _validate_merge_order(
    symbols: list[int], merge_rules: list[tuple[int, int, int]]
) -> None:
    known_tokens = set(symbols)
    for left, right, merged in merge_rules:
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError("each merge must join two earlier tokens into a new one")
        known_tokens.add(merged)


def _assign_token_columns(
    vocab_size: int, symbols: list[int], merge_rules: list[tuple[int, int, int]]
) -> tuple[list[int], list[int]]:
    """Return each token's column and the end column of its subtree (tokens merged onto its right).

    Later merges come first, so tokens from pending merges are always adjacent to their parent.
    """
    subtree_sizes = [1] * vocab_size
    for left, _, merged in reversed(merge_rules):
        subtree_sizes[left] += subtree_sizes[merged]
    columns = [0] * vocab_size
    free_end = [0] * vocab_size
    total = 0
    for symbol in symbols:
        columns[symbol] = total
        free_end[symbol] = total = total + subtree_sizes[symbol]
    for left, _, merged in merge_rules:
        free_end[merged] = free_end[left]
        columns[merged] = free_end[left] = free_end[left] - subtree_sizes[merged]
    return columns, [column + size for column, size in zip(columns, subtree_sizes)]


def _add_range(bounds: array, start: int, end: int) -> None:
    first = bisect_left(bounds, start)
    last = bisect_right(bounds, end)
    bounds[first:last] = array(
        "i", [start] * (first % 2 == 0) + [end] * (last % 2 == 0)
    )
