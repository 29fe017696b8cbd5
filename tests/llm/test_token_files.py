"""Test token file format guarantees, and check round trips against the tokenizers library."""

import io
import itertools
import random

import numpy as np
import pytest
import zstandard
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_id, documents, random_text
from waitscope.llm.arrays import Ragged
from waitscope.llm.seekable import CorruptFileError, TokenFileReader, TokenFileWriter
from waitscope.llm.tables import tokenizer_file
from waitscope.llm.token_files import read_token_files, write_token_files

TOKENS = np.random.default_rng(0).integers(60_000, size=1000)


def build_ten_document_file() -> bytearray:
    """Build a token file with five frames, each containing two 100-token documents."""
    sink = io.BytesIO()
    writer = TokenFileWriter(sink, width=2, frame_tokens=200)
    writer.add(np.ma.array(range(10)), Ragged(TOKENS, np.arange(0, 1001, 100)))
    writer.finish()
    return bytearray(sink.getvalue())


def test_standard_zstd_decompressor_reads_raw_tokens():
    stream = zstandard.ZstdDecompressor().stream_reader(
        build_ten_document_file(), read_across_frames=True
    )
    assert stream.read() == TOKENS.astype("<u2").tobytes()


def test_corruption_raises_only_when_affected_frame_is_read():
    data = build_ten_document_file()
    data[50] ^= 1  # Simulate a bit flip in the first frame.
    reader = TokenFileReader(io.BytesIO(data))
    ((_, tokens),) = reader.read(np.array([7]))
    assert tokens.values.tolist() == TOKENS[700:800].tolist()
    with pytest.raises(CorruptFileError):
        list(reader.read(np.array([1])))


@pytest.mark.parametrize("size", [0, 5, 1000, -1])
def test_rejects_truncated_file(size):
    with pytest.raises(CorruptFileError):
        TokenFileReader(io.BytesIO(build_ten_document_file()[:size]))


@pytest.mark.parametrize(
    "name, end_id", [("word_bpe_49k.json", 2), ("byte_bpe_50k.json", 70_000)]
)
def test_round_trip_across_multiple_files(
    spark, many_partitions, small_batches, tmp_path, name, end_id
):
    rng = random.Random(0)
    fragments = [*" \n\t\u00a0\u0301,.'sSdéΣ1日-", "The", "'LL", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=40)) for _ in range(400)
    ]
    texts.append(random_text(rng, 40_000))
    ids = rng.sample(range(-500, 5000), len(texts))
    output_dir = str(tmp_path / "token files")
    tokenizer_path = tokenizer_file(name)
    manifest_df = write_token_files(
        documents(spark, texts, ids), output_dir, tokenizer_path, end_id, 100, 2000
    )
    assert manifest_df.count() > 8

    tokenizer = Tokenizer.from_file(tokenizer_path)
    sorted_docs = sorted(zip(ids, texts))
    tokens = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for _, text in sorted_docs
    ]
    expected = list(
        zip(sorted(ids), itertools.accumulate(map(len, tokens), initial=0), tokens)
    )
    assert [
        tuple(row) for row in sort_by_id(read_token_files(spark, output_dir))
    ] == expected

    subset = [expected[0], expected[200], expected[-1]]
    requested_df = documents(
        spark, [""] * 6, [*(row[0] for row in subset), subset[0][0], None, 9999]
    )
    assert [
        tuple(row)
        for row in sort_by_id(read_token_files(spark, output_dir, requested_df))
    ] == subset


def test_handles_null_ids_duplicate_ids_and_column_collisions(spark, tmp_path):
    docs_df = documents(
        spark, ["a", None, "a"], [4, None, 4], ids=["x"] * 3, start=["y"] * 3
    )
    write_token_files(docs_df, str(tmp_path), tokenizer_file("word_bpe_49k.json"), 2)
    rows = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [tuple(row) for row in rows] == [
        (None, 0, [2]),
        (4, 1, [320, 2]),
        (4, 3, [320, 2]),
    ]


def test_empty_corpus_round_trips_and_is_not_overwritten(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), tokenizer_file("word_bpe_49k.json"), 2
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException):
        write_token_files(*args)
