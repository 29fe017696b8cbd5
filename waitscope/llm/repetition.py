"""Quality filters for repetitive text, based on a word-level suffix array.

Each text is evaluated independently, so no shuffle is needed. Unlike a fixed set of n-gram rules,
the suffix array finds repeats of every length at once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitscope.llm.arrays import Ragged, lengths_to_offsets
from waitscope.llm.batches import sanitise_text, with_arrow_columns
from waitscope.llm.suffix_array import find_maximal_repeats
from waitscope.llm.words import split_words

_REPEAT_STATS_SCHEMA = """
    n_words long, word_chars long, n_repeat_words long, repeat_chars long, longest_repeat long,
    repeat_spans array<struct<start: int, end: int>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Filter thresholds: a text must have at least ``min_words`` and exceed none of the maximums."""

    min_words: int = 10
    # Shorter repeats are ordinary phrases and don't count toward the repeated spans.
    min_repeat_words: int = 5
    max_repeated_words_pct: int = 20
    max_repeated_chars_pct: int = 20
    max_repeat_words: int = 200


def measure_repetition(documents: DataFrame, min_repeat_words: int = 5) -> DataFrame:
    """Add size and repetition metrics for each text. Words are compared by exact match.

    - ``n_words``, ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols``: the number of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``repeat_spans``: the union of all occurrences, including the first, of every repeated
      sequence of at least ``min_repeat_words`` words, as zero-based, end-exclusive word ranges.
    - ``n_repeat_words``, ``repeat_chars``: the word and code point counts of those spans.
    - ``longest_repeat``: the word count of the longest repeated sequence, with no minimum length.

    A null or empty text has no spans and 0 for every metric. Texts are never truncated, and
    duplicate rows are measured independently.
    """
    lines = F.filter(
        F.split(sanitise_text(), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    with_counts = documents.withColumns(
        {
            "n_symbols": F.regexp_count(sanitise_text(), F.lit("[#*$%&|<>]")).cast(
                "long"
            ),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast(
                "long"
            ),
        }
    )
    return with_arrow_columns(
        with_counts,
        lambda texts: _compute_repeat_stats(texts, min_repeat_words),
        _REPEAT_STATS_SCHEMA,
        sanitise_text(),
    )


def flag_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add the ``measure_repetition`` metrics and two flags. A value equal to a threshold passes.

    ``base_failed`` is true if a text has too few words (including null and empty texts) or too high
    a percentage of repeated words. ``kept`` is true if it passes those checks and is also within
    the limits on repeated characters and on the longest repeat.
    """
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_words_pct * F.col("n_words")
    )
    within_limits = (F.col("longest_repeat") <= rules.max_repeat_words) & (
        100 * F.col("repeat_chars")
        <= rules.max_repeated_chars_pct * F.col("word_chars")
    )
    return measure_repetition(documents, rules.min_repeat_words).withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def _compute_repeat_stats(texts: pa.Array, min_length: int) -> dict:
    words, vocabulary = split_words(texts)
    char_offsets = lengths_to_offsets(
        pc.utf8_length(vocabulary).to_numpy()[words.values]
    )
    starts, lengths = find_maximal_repeats(words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.row_numbers()[starts], lengths)

    meets_min_length = lengths >= min_length
    starts, ends = _merge_overlapping_spans(
        starts[meets_min_length], (starts + lengths)[meets_min_length]
    )
    span_offsets = np.searchsorted(starts, words.offsets)
    text_starts = np.repeat(words.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return {
        "n_words": words.lengths,
        "word_chars": np.diff(char_offsets[words.offsets]),
        "n_repeat_words": Ragged(ends - starts, span_offsets).sums(),
        "repeat_chars": Ragged(
            char_offsets[ends] - char_offsets[starts], span_offsets
        ).sums(),
        "longest_repeat": longest_repeat,
        "repeat_spans": Ragged(spans, span_offsets).to_lists(),
    }


def _merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans. Both ``starts`` and ``ends`` must be in ascending order."""
    is_new_span = starts >= np.append(0, ends[:-1])
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]
