"""Test the pipeline end to end on a synthetic corpus with cases targeting each stage."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import sort_by_id, random_text
from waitscope.llm.tables import tokenizer_file

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = ("row", "score", "version", "leaks", "n_removed_lines")


@pytest.fixture(scope="module")
def texts() -> dict[str, str | None]:
    rng = random.Random(0)
    original, item, shared_line = (
        random_text(rng, num_words) for num_words in (200, 30, 20)
    )
    return {
        **{f"clean {i}": random_text(rng, 60) for i in range(20)},
        **{f"greek {i}": random_text(rng, 60, "αβγδε") for i in range(20)},
        "very long": random_text(rng, 100_000),
        "original": f"{original}\n{shared_line}",
        "null": None,
        "empty": "",
        "digits": "12 34",
        "exact copy": f"{original}\n{shared_line}",
        "borrower": f"{shared_line}\n{random_text(rng, 50)}",
        "near copy": f"{original} bag",
        "leak": f"{random_text(rng, 40)} {item.upper()}",
        "item": item,
    }


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    languages = {"clean": "en", "greek": "el"}
    rows = [
        (
            doc_id,
            text,
            languages.get(name.split()[0]),
            name,
            len(text) if text else None,
        )
        for doc_id, (name, text) in enumerate(texts.items())
    ]
    rows += [rows[0], (None, random_text(random.Random(1), 60), None, None, None)]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", *(f"7 {n}" for n in CONFLICTING_COLUMNS)
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    items_df = spark.createDataFrame(
        [(0, texts["item"]), (None, None)], "item_id long, text string"
    )
    items_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tables, tmp_path):
    input_df = spark.read.parquet(f"{tables}/documents.parquet")
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, input_df, tables).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.dtypes == input_df.dtypes
        removed_rows = (
            input_df.select("source").exceptAll(output_df.select("source")).collect()
        )
        input_df, removed_by_stage[name] = output_df, sorted(
            row.source for row in removed_rows
        )
    assert removed_by_stage == {
        "language_id": ["digits", "empty", "null"],
        "line_dedup": ["exact copy"],
        "jaccard_join": ["clean 0", "near copy"],
        "decontamination": ["item", "leak"],
    }


def test_tokenizes_retained_documents(spark, tables, texts):
    reference_tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    null_id_row, *rows = sort_by_id(corpus_pipeline.run(spark, tables))
    expected = texts | {"borrower": texts["borrower"].partition("\n")[2]}
    assert len(rows) == 43 and null_id_row.n_chars is None
    for row in rows:
        assert (row.text, row.n_chars) == (expected[row.source], len(row.text))
        assert row.ids == reference_tokenizer.encode(
            row.text
        ).ids and row.n_tokens == len(row.ids)
        assert {row[name] for name in CONFLICTING_COLUMNS} == {7}


def test_every_stage_handles_empty_input(spark, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, spark.createDataFrame([], DOCUMENT_SCHEMA), tables).collect()
            == []
        )
