"""Test patience diff alignment and removal of line blocks duplicated from earlier documents."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_id, documents, random_text
from waitscope.llm import line_dedup
from waitscope.llm.line_dedup import remove_repeated_blocks
from waitscope.llm.patience import align, find_common_blocks

LONG = "A line that is long enough alone."
OTHER = "Another one, also of some length."


def run_line_dedup(spark, texts, **options) -> list:
    return [
        row.text
        for row in sort_by_id(
            remove_repeated_blocks(documents(spark, texts), **options)
        )
    ]


def test_alignment_prefers_unique_lines_over_longer_repeated_run():
    assert align("a}}}}Ub", "cU}}}}d") == {5: 1}
    assert align("xAoBoCy", "zAoBoCw") == {n: n for n in range(1, 6)}


@given(st.text("abcdef", max_size=30), st.text("abcdef", max_size=30))
def test_alignment_preserves_order_and_blocks_cover_all_shared_lines(later, earlier):
    pairs = sorted(align(later, earlier).items())
    assert all(later[a] == earlier[b] for a, b in pairs)
    assert [b for _, b in pairs] == sorted({b for _, b in pairs})
    blocks = list(find_common_blocks(later, earlier))
    assert all(later[block.start : block.stop] in earlier for block in blocks)
    assert set().union(*blocks) == {
        i for i, line in enumerate(later) if line in earlier
    }


@pytest.mark.parametrize("max_rare_holders", [1, 3, 100])
def test_keeps_long_lines_only_in_earliest_document(
    spark, many_partitions, max_rare_holders
):
    rng = random.Random(max_rare_holders)
    lines = [random_text(rng, 8) for _ in range(300)]
    weights = [1 / rank for rank in range(1, 301)]
    corpus = [rng.choices(lines, weights, k=rng.randint(1, 12)) for _ in range(80)]
    expected = [
        "\n".join(
            line for line in doc if not any(line in other for other in corpus[:n])
        )
        for n, doc in enumerate(corpus)
    ]
    texts = ["\n".join(doc) for doc in corpus]
    assert run_line_dedup(spark, texts, max_rare_holders=max_rare_holders) == expected


def test_removes_short_lines_only_within_duplicate_blocks(spark):
    texts = [
        "if (x) {\n  first();\n}\nend\n0123456789\n9876543210",
        "mine\nif (x) {\n\n\tfirst();\r\n}\nend\n\nmine too",
        "end\nown\n}\nif (x) {",
        "0123456789\n9876543210\nexactly twenty",
        "0123456789\nbetween\n9876543210",
    ]
    result = sort_by_id(remove_repeated_blocks(documents(spark, texts)))
    assert [row.text for row in result] == [
        texts[0],
        "mine\nmine too",
        texts[2],
        "exactly twenty",
        texts[4],
    ]
    assert [row.n_removed_lines for row in result] == [0, 4, 0, 2, 0]
    assert [row.n_removed_chars + len(row.text) for row in result] == list(
        map(len, texts)
    )


def test_deduplicates_long_documents_with_many_sources(spark):
    lines = [f"This is the line with number {n}." for n in range(20_000)]
    texts = lines[:300] + ["\n".join(lines), "\n".join([*reversed(lines), "new"])]
    assert run_line_dedup(spark, texts) == lines[:300] + ["\n".join(lines[300:]), "new"]


def test_pruning_source_signatures_does_not_change_results(spark, monkeypatch):
    rng = random.Random(0)
    lines = [random_text(rng, 2) for _ in range(25)]
    texts = ["\n".join(rng.choices(lines, k=length)) for length in range(120, 0, -3)]
    expected = run_line_dedup(spark, texts)
    monkeypatch.setattr(line_dedup, "_ABRIDGE_LINES", 0)
    assert run_line_dedup(spark, texts) == expected != texts


def test_prunes_long_source_signature_to_shared_lines_for_each_match(spark):
    lines = [f"This is the line with number {n}." for n in range(5000)]
    texts = [
        "\n".join(lines),
        *(f"{line}\nown {n}" for n, line in enumerate(lines[1:2001])),
    ]
    signatures_df = line_dedup._line_signatures(documents(spark, texts))
    source_rows = line_dedup._partner_signatures(
        line_dedup._find_line_sources(signatures_df, 100), signatures_df
    ).collect()
    assert [len(row.hashes) for row in source_rows] == [3] * 2000
    assert run_line_dedup(spark, texts) == [
        texts[0],
        *(f"own {n}" for n in range(2000)),
    ]


def test_edge_case_texts_are_unchanged(spark):
    assert run_line_dedup(spark, EDGE_CASE_TEXTS) == EDGE_CASE_TEXTS


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, OTHER),
        (1, LONG),
        (1, LONG),
        (2, f"{LONG}\n{OTHER}"),
        (2, f"x\n{LONG}"),
        (3, LONG),
        (3, LONG),
    ]
    ids, texts = zip(*rows)
    extra_columns = {
        name: ["e"] * len(rows) for name in ("version", "repeated", "n_removed_lines")
    }
    result = remove_repeated_blocks(
        documents(spark, texts, ids, **extra_columns)
    ).collect()
    assert sorted(
        (row.doc_id or 0, row.text, row.n_removed_lines) for row in result
    ) == [
        (0, OTHER, 0),
        *[(1, LONG, 0)] * 2,
        (2, OTHER, 1),
        (2, "x", 1),
        *[(3, "", 1)] * 2,
    ]
    assert {(row.version, row.repeated) for row in result} == {("e", "e")}


def test_handles_empty_input(spark):
    assert run_line_dedup(spark, []) == []
