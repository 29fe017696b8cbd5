"""Test GRU gradients and language identification accuracy on held-out synthetic text."""

import random

import numpy as np
import pytest

from tests.llm.corpus import sort_by_id, documents, random_text
from waitscope.llm import gru
from waitscope.llm.language_id import (
    fit_language_model,
    identify_language,
    keep_identified,
)

# Two of the languages share an alphabet, so only character order distinguishes them.
SYLLABLES = {"up": ["abc", "def"], "down": ["cba", "fed"], "greek": "αβγδ"}


def corpus(spark, seed: int, size: int):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [6, 1, 1], k=size)
    texts = [
        random_text(rng, rng.randint(3, 40), SYLLABLES[lang]) for lang in languages
    ]
    return documents(
        spark, texts + [None, "123", "abc"], lang=languages + ["up", "down", None]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(corpus(spark, 0, 300))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [param.shape for param in gru.initial_weights(3, 4, rng)]
    weights = gru.Weights(*(rng.normal(0, 0.7, shape) for shape in shapes))
    windows = rng.integers(3, size=(7, 5))
    labels = rng.integers(4, size=5)
    windows[4:, 0] = gru.PAD

    def compute_loss(perturbed: gru.Weights) -> float:
        probs = gru.predict_label_probabilities(perturbed, windows)[
            :, labels, np.arange(5)
        ]
        return -np.log(probs[windows != gru.PAD]).mean()

    for name, gradient in (
        gru.compute_gradients(weights, windows, labels)._asdict().items()
    ):
        param, delta = getattr(weights, name), rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(weights._replace(**{name: param + s * delta})) for s in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_held_out_accuracy(spark, model):
    rows = sort_by_id(identify_language(corpus(spark, 1, 300), model))[:300]
    assert np.mean([row.lang == row.lang_pred for row in rows]) >= 0.99
    assert all(1 / 3 <= row.score <= 1 for row in rows)


def test_model_is_independent_of_partitioning(spark, model):
    retrained_model = fit_language_model(corpus(spark, 0, 300).repartition(7))
    assert all(map(np.array_equal, retrained_model.weights, model.weights))


def test_classifies_long_text_without_truncation(spark, model):
    rng = random.Random(2)
    text = random_text(rng, 20_000, SYLLABLES["up"]) + random_text(
        rng, 60_000, SYLLABLES["down"]
    )
    row = identify_language(documents(spark, [text]), model).first()
    assert row.lang_pred == "down" and row.score == pytest.approx(0.75, abs=0.03)


def test_handles_texts_without_letters_duplicate_rows_and_conflicting_columns(
    spark, model
):
    texts = ["αβγ γδ", None, "", "12 ?! 🙂", "abcdef abc", "abcdef abc"]
    df = documents(spark, texts, [None, 1, 2, 3, 4, 4], score=["x"] * 6, row=["y"] * 6)
    predictions = sort_by_id(identify_language(df, model))
    assert [row.lang_pred for row in predictions] == [
        "greek",
        "und",
        "und",
        "und",
        "up",
        "up",
    ]
    assert [row.score for row in predictions[1:4]] == [0, 0, 0]
    filtered_rows = keep_identified(df, model, languages=["up"]).collect()
    assert [tuple(row) for row in filtered_rows] == [(4, "abcdef abc", "x", "y")] * 2


def test_handles_single_language_empty_training_set_and_empty_input(spark):
    df = documents(spark, ["abc", "1"], lang=["en", None])
    en_model = fit_language_model(df)
    empty_model = fit_language_model(df.limit(0))
    assert [row[-2:] for row in sort_by_id(identify_language(df, en_model))] == [
        ("en", 1),
        ("und", 0),
    ]
    assert [row[-2:] for row in sort_by_id(identify_language(df, empty_model))] == [
        ("und", 0)
    ] * 2
    assert [row.text for row in keep_identified(df, empty_model).collect()] == ["abc"]
    assert identify_language(df.limit(0), en_model).collect() == []
