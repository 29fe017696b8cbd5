"""Test the built-in queries on the sample tables against SQL, the tokenizers library, or labels."""

import hashlib
import itertools
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import sort_by_id
from waitscope.llm import queries
from waitscope.llm.tables import tokenizer_file
from waitscope.statements import statement

# Each reference statement covers only the query columns that can be expressed in SQL.
QUERIES_WITH_SQL = {
    "unigram_scores": queries.language_model_scores,
    "repetition_figures": queries.repetition_verdicts,
    "url_verdicts": queries.url_verdicts,
    "archived_pages": queries.archive_round_trip,
    "near_duplicate_groups": queries.near_duplicate_groups,
}


@pytest.fixture(scope="module")
def corpus(sample_tables) -> list[dict]:
    return (
        pq.read_table(f"{sample_tables}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )


def reference_token_ids(tokenizer_name: str, corpus: list[dict]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        for doc in corpus
    ]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_tables, name):
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{sample_tables}/{table}.parquet").create_view(table)
        expected = conn.sql(statement(name))
        actual_df = QUERIES_WITH_SQL[name](spark, sample_tables).select(
            expected.columns
        )
        assert_same_rows(actual_df.collect(), expected.fetchall())


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, sample_tables):
    held_out = (
        queries.language_model_scores(spark, sample_tables)
        .filter("held_out")
        .toPandas()
    )
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_flags_documents_containing_benchmark_items(spark, sample_tables, corpus):
    items = pq.read_table(f"{sample_tables}/benchmark.parquet")["text"].to_pylist()
    expected = [any(item in doc["text"] for item in items) for doc in corpus]
    rows = sort_by_id(queries.benchmark_leaks(spark, sample_tables))
    assert [row.contaminated for row in rows] == expected and any(expected)


def test_bpe_digests_match_reference_tokenizer(spark, sample_tables, corpus):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert sort_by_id(queries.bpe_round_trip(spark, sample_tables)) == [
        (doc["doc_id"], len(ids), sha256(",".join(map(str, ids))), sha256(doc["text"]))
        for doc, ids in zip(corpus, reference_token_ids("byte_bpe_50k.json", corpus))
    ]


def test_token_file_digests_match_reference_tokenizer(spark, sample_tables, corpus):
    ids_with_eos = [
        np.array([*ids, 2], "<u4")
        for ids in reference_token_ids("word_bpe_49k.json", corpus)
    ]
    offsets = itertools.accumulate(map(len, ids_with_eos), initial=0)
    assert sort_by_id(queries.token_file_round_trip(spark, sample_tables)) == [
        (doc["doc_id"], offset, len(ids), zlib.crc32(ids))
        for doc, offset, ids in zip(corpus, offsets, ids_with_eos)
    ]


def test_language_detection_is_accurate_on_held_out_documents(
    spark, sample_tables, corpus
):
    rows = sort_by_id(queries.document_languages(spark, sample_tables))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == doc["lang"] for row, doc in zip(rows, corpus) if row.held_out
    ]
    assert np.mean(is_correct) >= 0.98
