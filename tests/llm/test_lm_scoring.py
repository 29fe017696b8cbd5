"""Test the log-frequency Bloom filter and n-gram scoring against exact counts."""

import math
import random
from collections import Counter
from functools import partial

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    random_text,
    split_words,
)
from waitscope.llm import bloom, lm_scoring
from waitscope.llm.arrays import Ragged, lengths_to_offsets
from waitscope.llm.lm_scoring import fit_ngram_model, score_texts

END_TOKEN = " "


def ngrams(text: str | None, order: int) -> list[list[tuple]]:
    """Return the n-grams ending at each token, shortest first."""
    tokens = [END_TOKEN, *split_words(text, lower=True), END_TOKEN]
    return [
        [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]
        for end in range(2, len(tokens) + 1)
    ]


def reference_scores(
    train_texts: list, texts: list, order: int, prior: float
) -> list[tuple]:
    counts = Counter(
        gram for text in train_texts for grams in ngrams(text, order) for gram in grams
    )
    upper_bounds = {gram: 2 ** count.bit_length() for gram, count in counts.items()}
    approx_counts = Counter(
        {
            gram: math.sqrt(upper / 2 * (upper - 1))
            for gram, upper in upper_bounds.items()
        }
    )
    vocab = [gram for gram in counts if len(gram) == 1]
    total, approx_total = (
        round(sum(table[word] for word in vocab)) for table in (counts, approx_counts)
    )
    scores = []
    for text in texts:
        tokens = ngrams(text, order)
        base_score = score = 0
        for word, *higher_order_grams in tokens:
            base_score += math.log10((counts[word] + 1) / (total + len(vocab) + 1))
            prob = (approx_counts[word] + 1) / (approx_total + len(vocab) + 1)
            for gram in higher_order_grams:
                prob = (approx_counts[gram] + prior * prob) / (
                    approx_counts[gram[:-1]] + prior
                )
            score += math.log10(prob)
        scores.append(
            (len(tokens), sum(word in counts for word, *_ in tokens), base_score, score)
        )
    return scores


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    levels = bloom.quantise(rng.zipf(1.8, len(keys)))
    bitset = bloom.build_filter(keys, levels)
    filters = Ragged(bitset, lengths_to_offsets([len(bitset)]))
    read_levels = partial(bloom.read_levels, filters, np.zeros_like(levels))
    overcounts = read_levels(keys) - levels
    assert overcounts.min() == 0 and (overcounts > 0).mean() < 0.03
    assert (read_levels(absent_keys) > 0).mean() < 0.03
    assert bloom.quantise(np.array([1, 2, 3, 4, 7, 8])).tolist() == [1, 2, 2, 3, 3, 4]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_with_and_without_broadcast(spark, small_batches, order):
    rng = random.Random(order)
    train_texts = [
        random_text(rng, rng.randint(1, 200), "aB") for _ in range(40)
    ] + EDGE_CASE_TEXTS * 2
    texts = train_texts[::3] + EDGE_CASE_TEXTS + [random_text(rng, 30_000, "abc")]
    model = fit_ngram_model(documents(spark, train_texts), order)
    scored = sort_by_id(score_texts(documents(spark, texts), model, prior_count=50))

    expected = reference_scores(train_texts, texts, order, 50)
    for row, (*counts, base_score, score) in zip(scored, expected, strict=True):
        assert [row.n_tokens, row.n_known] == counts
        assert row.base_score == pytest.approx(base_score)
        assert row.score == pytest.approx(score, rel=0.02, abs=0.7)
    assert (
        sort_by_id(score_texts(documents(spark, texts), model, 50, broadcast_bytes=0))
        == scored
    )


def test_chunked_model_broadcast_does_not_change_scores(spark, monkeypatch):
    df = documents(spark, [random_text(random.Random(seed), 12) for seed in range(5)])
    model = fit_ngram_model(df.filter("doc_id < 2"))
    expected = sort_by_id(score_texts(df, model))
    monkeypatch.setattr(lm_scoring, "_BYTES_PER_PART", model.totals.size // 4)
    assert sort_by_id(score_texts(df, model)) == expected


@pytest.mark.parametrize("shards", [1, 3, 5_000_000])
def test_scores_match_reference_for_any_shard_count(spark, monkeypatch, shards):
    monkeypatch.setattr(
        lm_scoring, "shards_for", lambda documents, keys_per_word: shards
    )
    texts = [random_text(random.Random(seed), 100, "ab") for seed in range(3)] + [None]
    model = fit_ngram_model(documents(spark, texts[:2]))
    scored = sort_by_id(
        score_texts(documents(spark, texts), model, 50, broadcast_bytes=0)
    )
    expected = reference_scores(texts[:2], texts, 2, 50)
    for row, (*exact_metrics, score) in zip(scored, expected, strict=True):
        assert [row.n_tokens, row.n_known, row.base_score] == pytest.approx(
            exact_metrics
        )
        assert row.score == pytest.approx(score, rel=0.02)


def test_word_order_affects_model_score_but_not_baseline(spark):
    model = fit_ngram_model(documents(spark, ["the cat sat on the mat"] * 500))
    fluent, reordered = sort_by_id(
        score_texts(documents(spark, ["the cat sat", "sat cat the"]), model)
    )
    assert fluent.base_score == pytest.approx(reordered.base_score)
    assert fluent.score > reordered.score + 0.5


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    df = documents(spark, ["a b"] * 3, [None, 7, 7], score=["x"] * 3, shard=["y"] * 3)
    scored = sort_by_id(score_texts(df, fit_ngram_model(df)))
    assert [row[:3] for row in scored] == [(None, 3, 3), (7, 3, 3), (7, 3, 3)]


def test_handles_empty_input(spark):
    model = fit_ngram_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    assert tuple(score_texts(documents(spark, ["a b"]), model).first()) == (
        0,
        3,
        0,
        0.0,
        0.0,
    )
