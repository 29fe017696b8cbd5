"""Test the suffix array and repetition rules against brute-force sorting and counting."""

import os
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    random_text,
    split_words,
)
from waitscope.llm.arrays import Ragged, lengths_to_offsets
from waitscope.llm.repetition import (
    RepetitionRules,
    flag_repetition,
    measure_repetition,
)
from waitscope.llm.suffix_array import build_suffix_array


def covered(words: list[str], length: int) -> set[int]:
    """Return the word positions covered by repeated n-grams of the given length."""
    ngrams = [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(length)
    }


def numbered_words(count: int, start: int = 0) -> str:
    return " ".join(f"{n:04}" for n in range(start, start + count))


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=4))
def test_suffixes_are_sorted_within_each_text(texts):
    symbols = np.array([symbol for text in texts for symbol in text], np.int32)
    suffix_array, lcp = build_suffix_array(
        Ragged(symbols, lengths_to_offsets([len(text) for text in texts]))
    )
    suffixes = [
        [n, *text[start:]] for n, text in enumerate(texts) for start in range(len(text))
    ]
    sorted_suffixes = sorted(suffixes)
    assert [suffixes[pos] for pos in suffix_array] == sorted_suffixes
    expected_lcp = [
        len(os.path.commonprefix(pair)[1:])
        for pair in zip([[]] + sorted_suffixes, sorted_suffixes)
    ]
    assert lcp.tolist() == expected_lcp


def test_repetition_metrics_match_brute_force(spark, small_batches):
    rng = random.Random(0)
    fragments = ["a ", "é ", "b#\n", "A\t"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments[: rng.randint(1, 4)], k=rng.randint(0, 80)))
        for _ in range(150)
    ]
    for row in sort_by_id(measure_repetition(documents(spark, texts))):
        words = split_words(row.text)
        lines = [line for line in (row.text or "").split("\n") if split_words(line)]
        repeated = covered(words, 5)
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert row.n_symbols == sum(char in "#*$%&|<>" for char in row.text or "")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert [pos for span in row.repeat_spans for pos in range(*span)] == sorted(
            repeated
        )
        assert row.n_repeat_words == len(repeated)
        assert row.repeat_chars == sum(len(words[pos]) for pos in repeated)
        assert row.longest_repeat == max(
            (n for n in range(len(words)) if covered(words, n)), default=0
        )


def test_repetition_thresholds_are_inclusive(spark):
    five_words = numbered_words(5)
    long_words = " ".join(letter * 30 for letter in "abcde")
    cases = [
        (numbered_words(9), True, False),
        (numbered_words(10), False, True),
        (f"{five_words} {numbered_words(40, 10)} {five_words}", False, True),
        (f"{five_words} {numbered_words(39, 10)} {five_words}", True, False),
        (f"{long_words} {numbered_words(100)} {long_words}", False, False),
        (f"{numbered_words(900)} {numbered_words(20)}", False, True),
        (f"{numbered_words(900)} {numbered_words(21)}", False, False),
        (None, True, False),
    ]
    docs_df = documents(spark, [text for text, *_ in cases])
    flagged_df = flag_repetition(docs_df, RepetitionRules(max_repeat_words=20))
    assert [
        (row.text, row.base_failed, row.kept) for row in sort_by_id(flagged_df)
    ] == cases


def test_long_texts_are_measured_without_truncation(spark):
    text = random_text(random.Random(1), 60_000)
    repeated_text, repeated_word = sort_by_id(
        measure_repetition(documents(spark, [f"{text} {text}", "la " * 100_000]))
    )
    assert (repeated_text.longest_repeat, repeated_text.n_repeat_words) == (
        60_000,
        120_000,
    )
    assert (repeated_word.longest_repeat, repeated_word.n_repeat_words) == (
        99_999,
        100_000,
    )


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs_df = documents(
        spark, [numbered_words(12)] * 3, [None, 1, 1], kept=["x"] * 3, n_words=["y"] * 3
    )
    rows = sort_by_id(flag_repetition(docs_df.coalesce(1)))
    assert [(row.n_words, row.longest_repeat, row.kept) for row in rows] == [
        (12, 0, True)
    ] * 3
    assert flag_repetition(documents(spark, [])).collect() == []
