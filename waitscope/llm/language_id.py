"""Language identification with a byte-level bidirectional recurrent network.

The network is trained on a bounded sample of labelled documents and broadcast; its size depends
only on its hyperparameters and the number of languages. Inference covers each full text in
consecutive windows and averages the per-byte probabilities. It requires no shuffle.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitscope.llm import gru
from waitscope.llm.arrays import Ragged, concat_ranges
from waitscope.llm.batches import share, sanitise_text, with_arrow_columns

UNDETERMINED = "und"

_WINDOW_BYTES = 64
_WINDOWS_PER_BATCH = 2048
_WINDOWS_PER_STEP = 64
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """Trained network weights and the language for each label index."""

    languages: tuple[str, ...]
    weights: gru.Weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities of shape (texts, languages). Empty texts get a row of zeros."""
        text_bytes = Ragged.of_bytes(texts)
        window_counts = -(-text_bytes.lengths // _WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = text_bytes.offsets[text_indices] + _WINDOW_BYTES * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = _extract_windows(
                text_bytes.values,
                starts[batch],
                text_bytes.offsets[text_indices[batch] + 1],
            )
            np.add.at(
                totals,
                text_indices[batch],
                gru.predict_label_probabilities(self.weights, windows).sum(0).T,
            )
        return np.minimum(totals / np.maximum(text_bytes.lengths, 1)[:, None], 1)


def fit_language_model(
    labelled: DataFrame,
    sample_rows: int = 4000,
    excerpt_bytes: int = 1024,
    units: int = 8,
    steps: int = 200,
    seed: int = 0,
) -> LanguageModel:
    """Train a network with ``units`` hidden units per direction on sampled ``text`` and ``lang``.

    The sample has at most ``sample_rows`` rows, stratified equally by language. Each row supplies
    an excerpt of up to ``excerpt_bytes`` from anywhere in its text. Sampling is hash-based, so the
    model is independent of row order and partitioning. Rows with a null ``lang`` or no letters are
    ignored, and duplicates count once. If no rows remain, the model has no languages.
    """
    sample = _sample_training_excerpts(labelled, sample_rows, excerpt_bytes, seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    excerpts = Ragged.of_bytes(sample["excerpt"].combine_chunks())
    rng = np.random.default_rng(seed)
    weights = gru.initial_weights(units, len(languages), rng)
    sampling_probs = 1 / (np.bincount(labels)[labels] * len(languages))

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        rows = rng.choice(len(labels), _WINDOWS_PER_STEP, p=sampling_probs)
        starts = excerpts.offsets[rows] + rng.integers(excerpts.lengths[rows])
        return (
            _extract_windows(excerpts.values, starts, excerpts.offsets[rows + 1]),
            labels[rows],
        )

    if len(languages) > 1:
        gru.fit(weights, sample_batch, steps, rate=0.05)
    return LanguageModel(tuple(languages), weights)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each text, and ``score``, its probability.

    Each row is classified independently, using only its full text. Ties go to the language that
    sorts first. Null texts and texts with no letters get ``und`` and a score of 0, as do all texts
    if the model has no languages.
    """
    broadcast_model = share(documents.sparkSession, model)

    def predict(texts: pa.Array) -> dict:
        labels = np.array([UNDETERMINED, *broadcast_model.value.languages], object)
        probs = np.pad(broadcast_model.value.probabilities(texts), ((0, 0), (1, 0)))
        return {"lang_pred": labels[probs.argmax(axis=1)], "score": probs.max(axis=1)}

    input_text = F.when(F.col("text").rlike(_LETTER), sanitise_text()).otherwise("")
    return with_arrow_columns(
        documents, predict, "lang_pred string, score double", input_text
    )


def keep_identified(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in ``languages`` (default: all model languages), unchanged.

    Rows are dropped if their language is undetermined or scores below ``min_score``. A model with
    no languages cannot classify, so it drops only texts with no letters.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(_LETTER))
    allowed_languages = list(model.languages if languages is None else languages)
    predictions = identify_language(
        documents.select(F.struct("*").alias("row"), "text"), model
    )
    is_accepted = F.col("lang_pred").isin(allowed_languages) & (
        F.col("score") >= min_score
    )
    return predictions.filter(is_accepted).select("row.*")


def _sample_training_excerpts(
    labelled: DataFrame, max_rows: int, excerpt_bytes: int, seed: int
) -> pa.Table:
    valid_rows = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    ).select(F.col("lang").cast("string"), F.col("text").cast("binary"))
    # The sample can't have more languages than rows, which bounds what the driver collects.
    language_counts = (
        valid_rows.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .head(max_rows)
    )
    fractions = F.map_from_arrays(
        F.lit([lang for lang, _ in language_counts]).cast("array<string>"),
        F.lit(
            [max_rows / len(language_counts) / count for _, count in language_counts]
        ).cast("array<double>"),
    )
    text_hash = F.pmod(F.xxhash64("text", F.lit(seed)), 1 << 53)
    n_start_positions = F.greatest(F.length("text") - excerpt_bytes, F.lit(0)) + 1
    excerpt = F.substring(
        "text", (text_hash % n_start_positions).cast("int") + 1, excerpt_bytes
    )
    return (
        valid_rows.filter(text_hash / (1 << 53) < fractions[F.col("lang")])
        .select("lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy(F.xxhash64("excerpt"), "lang")
        .limit(max_rows)
        .toArrow()
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract a fixed-size byte window at each start offset, padding past the end of its text."""
    positions = starts + np.arange(_WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(gru.PAD)
    )
