"""Detect test items in training documents by approximate matching.

An item that allows k edits is split into k + 1 pieces, so by the pigeonhole principle any match
contains at least one piece unchanged. Tasks search for the pieces with a rolling hash and compute
the edit distance only around a hit. The items are broadcast in bounded blocks, and documents are
never shuffled.

Edits are counted in terms: lowercased runs of letters and digits, or single characters in scripts
that are written without spaces. Case, punctuation and line breaks are therefore ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitscope.llm.arrays import Ragged, run_start_mask, concat_ranges
from waitscope.llm.batches import (
    iter_hash_blocks,
    share,
    temp_column_name,
    sanitise_text,
    with_arrow_columns,
)
from waitscope.llm.edit_distance import best_match_distance
from waitscope.llm.words import hash_words, split_words
from waitscope.operators.checkpoints import checkpoint_as_parquet

ITEM_BLOCK_BYTES = 16 << 20

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching a document span to a test item."""

    # Maximum edit distance, as a percentage of the item's term count, rounded down.
    max_edits_pct: int = 20
    # Shorter items occur by chance, so they only match an entire document.
    min_terms: int = 5

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits_pct < 100:
            raise ValueError("max_edits_pct must be from 0 to 99")


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    rules: MatchRules = MatchRules(),
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column with the ``distance`` and ``item_id`` of every item found in a text.

    ``items`` has an integer ``item_id`` and a ``text``. The distance is the minimum edit distance
    between the item and any span of the full text. Leaks are sorted by distance, then id. Null and
    empty texts have no leaks, items without terms never match, items without an id are reported
    with a null id, and duplicate items count once. Each document row is checked independently.
    """
    block_leaks_col = temp_column_name()
    items = items.select(F.col("item_id").cast("long"), sanitise_text().alias("text"))
    blocks = iter_hash_blocks(items, F.octet_length("text") + 8, block_bytes)
    annotated = _with_leaks(documents, _PieceIndex(next(blocks), rules), "leaks")
    for block in blocks:
        # Checkpoint between blocks so that a task holds only one block in memory at a time.
        annotated = _with_leaks(
            checkpoint_as_parquet(annotated), _PieceIndex(block, rules), block_leaks_col
        )
        annotated = annotated.withColumn(
            "leaks", F.concat("leaks", block_leaks_col)
        ).drop(block_leaks_col)
    return annotated.withColumn("leaks", F.sort_array("leaks"))


def decontaminate(
    documents: DataFrame, items: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop rows flagged by ``find_leaks``. Others, including null and empty texts, are unchanged."""
    annotated = find_leaks(
        documents.select(F.struct("*").alias("row"), "text"), items, rules
    )
    return annotated.filter(F.size("leaks") == 0).select("row.*")


def _with_leaks(
    documents: DataFrame, index: "_PieceIndex", output_col: str
) -> DataFrame:
    index_bc = share(documents.sparkSession, index)
    ddl = f"{output_col} array<struct<distance: int, item_id: long>>"
    return with_arrow_columns(
        documents, lambda t: {output_col: index_bc.value.leaks(t)}, ddl, sanitise_text()
    )


class _PieceIndex:
    """An index over one block of items, holding their terms and their pieces sorted by hash."""

    def __init__(self, items: pa.Table, rules: MatchRules) -> None:
        self._min_terms = rules.min_terms
        self._ids = items["item_id"].to_pylist()
        self._items = _fingerprint_terms(items["text"].combine_chunks())
        self._sizes = self._items.lengths
        self._budgets = self._sizes * rules.max_edits_pct // 100

        piece_counts = np.where(self._sizes > 0, self._budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        start, end = (
            n * self._sizes[item_idx] // piece_counts[item_idx]
            for n in (piece_idx, piece_idx + 1)
        )
        sums, scales = _rolling_hash_prefixes(self._items.values)
        offset = self._items.offsets[item_idx]
        hashes = (sums[offset + end] - sums[offset + start]) * scales[offset + start]

        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._piece_items = item_idx[order]
        self._piece_starts = start[order]
        self._piece_lengths = np.unique(end - start).tolist()
        # A prefilter on the leading hash bits rejects most windows without a binary search.
        prefix_bits = (16 * len(hashes) + 1).bit_length()
        self._shift = np.uint64(64 - prefix_bits)
        self._sieve = np.zeros(1 << prefix_bits, bool)
        self._sieve[hashes >> self._shift] = True

    def leaks(self, texts: pa.Array) -> list[list[tuple[int, int | None]]]:
        terms = _fingerprint_terms(texts)
        distances: list[dict[int, int]] = [{} for _ in range(len(texts))]
        for row, item, start, end in self._surroundings(terms):
            pattern = self._items.values[
                self._items.offsets[item] : self._items.offsets[item + 1]
            ]
            distance = best_match_distance(
                pattern.tolist(), terms.values[start:end].tolist()
            )
            if distance <= distances[row].get(item, self._budgets[item]):
                distances[row][item] = distance
        return [
            [(edits, self._ids[item]) for item, edits in row.items()]
            for row in distances
        ]

    def _surroundings(self, terms: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Return (row, item, start, end) for each candidate span, merging overlapping spans."""
        positions, pieces = self._piece_hits(terms.values)
        rows = np.searchsorted(terms.offsets, positions, "right") - 1
        items = self._piece_items[pieces]
        aligned_starts = positions - self._piece_starts[pieces]
        sizes = self._sizes[items]
        starts = np.maximum(aligned_starts - self._budgets[items], terms.offsets[rows])
        ends = np.minimum(
            aligned_starts + sizes + self._budgets[items], terms.offsets[rows + 1]
        )

        order = np.lexsort((aligned_starts, items, rows))
        order = order[
            ((sizes >= self._min_terms) | (sizes == terms.lengths[rows]))[order]
        ]
        rows = rows[order]
        items = items[order]
        starts = starts[order]
        ends = ends[order]
        is_new_span = (
            run_start_mask(rows) | run_start_mask(items) | (starts > np.roll(ends, 1))
        )
        merged = (
            rows[is_new_span],
            items[is_new_span],
            starts[is_new_span],
            ends[np.roll(is_new_span, -1)],
        )
        return zip(*(column.tolist() for column in merged))

    def _piece_hits(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and piece index of every exact piece match."""
        sums, scales = _rolling_hash_prefixes(terms)
        positions = [np.zeros(0, np.int64)]
        pieces = [np.zeros(0, np.int64)]
        for length in self._piece_lengths:
            window_hashes = (sums[length:] - sums[:-length]) * scales[:-length]
            candidates = np.flatnonzero(self._sieve[window_hashes >> self._shift])
            first = np.searchsorted(self._hashes, window_hashes[candidates])
            count = (
                np.searchsorted(self._hashes, window_hashes[candidates], "right")
                - first
            )
            positions.append(np.repeat(candidates, count))
            pieces.append(concat_ranges(first, count))
        return np.concatenate(positions), np.concatenate(pieces)


def _fingerprint_terms(texts: pa.Array) -> Ragged:
    """Return each text's term fingerprints. Each distinct word is tokenized only once."""
    words, vocabulary = split_words(texts)
    lowercased = pc.utf8_lower(vocabulary)
    needs_split = pc.invert(pc.ascii_is_alnum(lowercased))
    spaced = pc.replace_substring_regex(
        lowercased.filter(needs_split),
        r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\pL\pM\pN]",
        r" \1 ",
    )
    return words.expand(
        hash_words(pc.replace_with_mask(lowercased, needs_split, spaced))
    )


def _rolling_hash_prefixes(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return arrays such that ``(sums[j] - sums[i]) * scales[i]`` is a hash of ``terms[i:j]``."""
    powers, scales = (
        np.full(len(terms) + 1, b, np.uint64).cumprod()
        for b in (_HASH_BASE, _INVERSE_HASH_BASE)
    )
    return np.append(np.uint64(0), np.cumsum(terms * powers[:-1])), scales
