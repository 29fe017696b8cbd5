"""Test the tokenization automaton against a reference BPE merge and the tokenizers library."""

import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_id, documents, random_text
from waitscope.llm import pieces
from waitscope.llm.automaton import START_STATE, TokenAutomaton
from waitscope.llm.bpe import ByteBpe, decode_ids, encode_texts
from waitscope.llm.tables import tokenizer_file

MERGES = [
    ("a", "a"),
    ("a", "b"),
    ("b", "a"),
    ("aa", "aa"),
    ("b", "b"),
    ("ab", "a"),
    ("aa", "b"),
]
VOCABULARY = {
    token: n for n, token in enumerate(["a", "b", *(a + b for a, b in MERGES)])
}


@pytest.fixture(scope="module")
def tokenizer() -> ByteBpe:
    return ByteBpe(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


def reference_bpe_merge(word: str) -> list[str]:
    tokens = list(word)
    for pair in MERGES:
        for i in range(len(tokens)):
            if tuple(tokens[i : i + 2]) == pair:
                tokens[i : i + 2] = ["".join(pair)]
    return tokens


def test_automaton_accepts_exactly_the_canonical_tokenizations():
    automaton = TokenAutomaton(VOCABULARY, MERGES)
    for tokens in itertools.product(VOCABULARY, repeat=3):
        state = START_STATE
        for token in tokens:
            state = None if state is None else automaton.step(state, VOCABULARY[token])
        assert (state is not None) == (
            reference_bpe_merge("".join(tokens)) == list(tokens)
        )


@given(st.text("ab", max_size=60))
def test_automaton_encoding_matches_reference_merge(word):
    expected = [VOCABULARY[token] for token in reference_bpe_merge(word)]
    assert TokenAutomaton(VOCABULARY, MERGES).encode(word) == expected


@settings(deadline=None)
@given(st.lists(st.lists(st.text("ab ,.\né", max_size=20), max_size=4), max_size=5))
def test_piece_cache_eviction_does_not_change_results(batches):
    encoder = pieces.PieceEncoder(
        lambda texts: pa.array(
            [list(text.encode()) for text in texts], pa.list_(pa.int32())
        ),
        memory_bytes=100,
    )
    for texts in batches:
        ids = encoder(pa.array(texts, pa.string())).to_lists().to_pylist()
        assert ids == [list(text.encode()) for text in texts]


def test_encoding_matches_tokenizers_library_and_round_trips(
    spark, small_batches, tokenizer, library
):
    rng = random.Random(0)
    fragments = [*" \n\t\u00a0\u2003,.'sdéè1日-=", "the", "'ll", "<|endoftext|>"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=40)) for _ in range(500)
    ]
    texts += [random_text(rng, 50_000), "ab" * 50_000, "-" * 20_001]
    texts += [library.decode(rng.choices(range(50_256), k=200)) for _ in range(200)]
    rows = sort_by_id(
        decode_ids(encode_texts(documents(spark, texts), tokenizer), tokenizer)
    )
    for row in rows:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
    assert [row.decoded for row in rows] == [text or "" for text in texts]


def test_decoding_edge_case_ids_matches_tokenizers_library(spark, tokenizer, library):
    id_lists = [None, [], [64, None, -5, 99_999, 65], [127], [162, 245, 64], [50_256]]
    df = spark.createDataFrame(list(enumerate(id_lists)), "doc_id long, ids array<int>")
    filtered_ids = [
        [token for token in ids or [] if token is not None and token >= 0]
        for ids in id_lists
    ]
    expected = library.decode_batch(filtered_ids, skip_special_tokens=False)
    assert [row.decoded for row in sort_by_id(decode_ids(df, tokenizer))] == expected


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, tokenizer):
    df = documents(spark, ["a"] * 3, [None, 1, 1], ids=["x"] * 3)
    encoded_df = encode_texts(df, tokenizer)
    assert [tuple(row) for row in sort_by_id(encoded_df)] == [
        (None, "a", [64]),
        (1, "a", [64]),
        (1, "a", [64]),
    ]
    assert (
        decode_ids(encode_texts(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        ByteBpe(tokenizer_file("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="two earlier tokens"):
        TokenAutomaton(VOCABULARY, MERGES[::-1])
