"""Test DivideSkip, connected components and the Jaccard join against all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    random_text,
    split_words,
)
from waitscope.llm import jaccard_tiles
from waitscope.llm.components import connected_components
from waitscope.llm.divide_skip import InvertedLists
from waitscope.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    jaccard_join,
)


def brute_force_jaccard_join(
    texts: dict[int, str], config: JaccardJoinConfig = JaccardJoinConfig()
) -> list[tuple]:
    """Return each document's ID, distinct shingle count, component ID and link count."""
    size, shingles = config.shingle_words, {}
    for doc, text in texts.items():
        words = split_words(text, lower=True)
        starts = range(max(len(words) - size + 1, bool(words)))
        shingles[doc] = {" ".join(words[start : start + size]) for start in starts}
    component, link_counts = {doc: doc for doc in texts}, dict.fromkeys(texts, 0)
    for (a, left), (b, right) in itertools.combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= config.min_similarity_pct * (
            len(left) + len(right) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((component[a], component[b]))
            component = {
                doc: low if label == high else label for doc, label in component.items()
            }
    return [
        (doc, len(shingles[doc]), component[doc], link_counts[doc])
        for doc in sorted(texts)
    ]


def run_jaccard_join(
    df, config: JaccardJoinConfig = JaccardJoinConfig()
) -> list[tuple]:
    return [tuple(row)[:4] for row in sort_by_id(jaccard_join(df, config))]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 25), min_size=1), min_size=2, max_size=25),
    st.integers(1, 12),
)
def test_divide_skip_finds_all_sets_meeting_overlap_threshold(sets, threshold):
    pairs = np.array(
        sorted(
            (shingle, doc) for doc, shingles in enumerate(sets) for shingle in shingles
        )
    )
    index = InvertedLists(pairs[:, 0], pairs[:, 1], len(sets))
    for query, shingles in enumerate(sets):
        overlaps = {
            doc: len(shingles & other) for doc, other in enumerate(sets) if doc != query
        }
        actual = dict(
            zip(*index.search(query, threshold, np.arange(len(sets)) != query))
        )
        assert actual == {
            doc: count for doc, count in overlaps.items() if count >= threshold
        }


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(20), 20)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(100, 400)),
        (7, 7),
        (900, 900),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(range(1, 20), 0) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )


@pytest.mark.parametrize(
    "rules",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(2, 50, part_documents=7, part_shingles=500),
    ],
)
def test_links_and_components_match_brute_force(spark, small_batches, rules):
    rng = random.Random(rules.shingle_words)
    boilerplate = random_text(rng, 30)
    texts = [
        f"{random_text(rng, rng.randint(1, 90))} {boilerplate * (n % 2)}"
        for n in range(40)
    ]
    for _ in range(260):
        words = rng.choice(texts[-25:] + texts[:40:8]).split()
        for _ in range(rng.randint(0, 2)):
            pos = rng.randrange(len(words) + 1)
            inserted = random_text(rng, rng.randint(0, 2)).split()
            words[pos : pos + rng.randint(0, 2)] = inserted
        texts.append(" ".join(words))
    texts += EDGE_CASE_TEXTS * 2 + ["A b", "a\nB", "x y " * 5, "x y " * 9]
    rng.shuffle(texts)
    expected = brute_force_jaccard_join(dict(enumerate(texts)), rules)
    assert run_jaccard_join(documents(spark, texts), rules) == expected
    rows_without_counts = sort_by_id(
        jaccard_join(documents(spark, texts), rules, count_links=False)
    )
    assert [row[:4] for row in rows_without_counts] == [
        (*row[:3], None) for row in expected
    ]


def test_groups_large_near_duplicate_cluster_without_searching_every_tile(
    spark, monkeypatch
):
    rng, search_results = random.Random(0), []
    words = random_text(rng, 80).split()
    texts = [" ".join([*words, f"own{i}"]) for i in range(400)]
    for start in range(0, 60, 3):
        mutated = [*words[:start], *random_text(rng, 10).split(), *words[start + 10 :]]
        texts += [" ".join([*mutated, suffix]) for suffix in "xy"]

    original_search = jaccard_tiles._searched
    monkeypatch.setattr(
        jaccard_tiles,
        "_searched",
        lambda *args: search_results.append(original_search(*args))
        or search_results[-1],
    )
    rows = sort_by_id(
        jaccard_join(
            documents(spark, texts), JaccardJoinConfig(part_documents=8), False
        )
    )
    expected = brute_force_jaccard_join(dict(enumerate(texts)))
    assert [row.component_id for row in rows] == [row[2] for row in expected]
    links_seen = sum(row.links for df in search_results for row in df.collect())
    assert links_seen < sum(row[3] for row in expected) / 8


def test_similarity_threshold_is_inclusive_for_long_texts(spark):
    words = [str(n) for n in range(80_004)]
    texts = [" ".join(words), " ".join(words[:60_004]), " ".join(words[20_001:])]
    assert run_jaccard_join(documents(spark, texts)) == [
        (0, 80_000, 0, 1),
        (1, 60_000, 0, 1),
        (2, 59_999, 2, 0),
    ]


def test_keeps_one_row_per_group_with_edge_case_ids_and_conflicting_columns(spark):
    text = random_text(random.Random(0), 60)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (3, None),
        (4, None),
        (5, "other"),
    ]
    ids, texts = zip(*rows)
    extra_columns = {
        name: ["e"] * len(rows) for name in ("row", "version", "component_id")
    }
    deduped_rows = sort_by_id(
        drop_near_duplicates(documents(spark, texts, ids, **extra_columns))
    )
    assert [tuple(row) for row in deduped_rows] == [
        (*rows[n], "e", "e", "e") for n in (0, 1, 4, 5, 6)
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
