"""Test fuzzy matching of benchmark items against a dynamic-programming edit distance."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_id, documents, random_text
from waitscope.llm.decontamination import MatchRules, decontaminate, find_leaks
from waitscope.llm.edit_distance import best_match_distance


def reference_edit_distance(pattern, text) -> int:
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for symbol in text:
        previous, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[i] + (symbol != pattern_symbol),
                    previous[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def items(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def leaks(spark, texts, item_texts, **options) -> list[list[tuple]]:
    leaks_df = find_leaks(documents(spark, texts), items(spark, item_texts), **options)
    return [[tuple(leak) for leak in row.leaks] for row in sort_by_id(leaks_df)]


@given(st.text("abc", max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert best_match_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("edits_pct, block_bytes", [(20, 10**6), (35, 300), (0, 10**6)])
def test_leaks_match_brute_force(spark, small_batches, edits_pct, block_bytes):
    rng = random.Random(edits_pct)
    patterns = [rng.choices("abcde", k=rng.randint(5, 40)) for _ in range(12)]
    texts = []
    for _ in range(120):
        mutated = list(rng.choice(patterns))
        for _ in range(rng.randint(0, 9)):
            pos = rng.randrange(len(mutated) + 1)
            num_deleted = rng.randint(0, 1)
            mutated[pos : pos + num_deleted] = rng.choices("abz", k=rng.randint(0, 1))
        prefix, suffix = (rng.choices("abcde", k=rng.choice([0, 30])) for _ in range(2))
        texts.append(prefix + mutated + suffix)

    expected = [
        sorted(
            (distance, item_id)
            for item_id, pattern in enumerate(patterns)
            if (distance := reference_edit_distance(pattern, text))
            <= len(pattern) * edits_pct // 100
        )
        for text in texts
    ]
    joined_texts = [[" ".join(words) for words in group] for group in (texts, patterns)]
    assert (
        leaks(
            spark, *joined_texts, rules=MatchRules(edits_pct), block_bytes=block_bytes
        )
        == expected
    )
    assert any(expected) and not all(expected)


def test_matching_ignores_case_punctuation_and_line_breaks(spark):
    questions = ["Which planet, of the eight, is “Élan” on?", "東京は日本の首都ですか"]
    texts = [
        "Q: WHICH planet of\nthe eight is élan on",
        "質問:東京は日本の首府ですか。",
        "Which planet is it?",
    ]
    assert leaks(spark, texts, questions) == [[(0, 0)], [(1, 1)], []]


def test_short_item_matches_only_whole_document(spark):
    texts = ["Yes, please!", "oh yes please", "no"]
    assert leaks(spark, texts, ["yes please"]) == [[(0, 0)], [], []]


def test_finds_item_at_end_of_long_text(spark):
    item = random_text(random.Random(1), 100, "xyz")
    assert leaks(
        spark, [f"{random_text(random.Random(2), 200_000)} {item}"], [item]
    ) == [[(0, 0)]]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = "one two three four five six"
    df = documents(
        spark, [item, item, item, None], [None, 1, 1, 2], leaks=["x"] * 4, row=["y"] * 4
    )
    items_df = items(spark, [item, item, item, None, "", "?!"], [5, 5, None, 6, 7, 8])
    actual = [
        [tuple(leak) for leak in row.leaks]
        for row in sort_by_id(find_leaks(df, items_df))
    ]
    assert actual == [[(0, None), (0, 5)]] * 3 + [[]]
    assert [tuple(row) for row in decontaminate(df, items_df).collect()] == [
        (2, None, "x", "y")
    ]
    assert not any(leaks(spark, EDGE_CASE_TEXTS, [item]))


def test_handles_empty_input(spark):
    assert leaks(spark, [], ["a b c d e"]) == []
    assert leaks(spark, ["a b c d e", None], []) == [[], []]
