"""Text scoring with an n-gram language model stored in a log-frequency Bloom filter.

Texts are tokenized into words, with ASCII letters lowercased, plus one end token. All training
n-grams are counted, without pruning, in a single shuffle of per-batch counts. Each shard of the key
space builds its part of the filter and stores exact word counts for a unigram baseline.
Words are identified by 63-bit fingerprints. Longer n-grams use 32 bits within their shard, which
keeps shuffles small while collisions stay 100 times rarer than the filter's false positives.

A small enough model is broadcast, so scoring needs no shuffle. A larger model stays distributed
and the lookup keys are shuffled to its shards. Both strategies produce the same scores.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitscope.llm import bloom
from waitscope.llm.arrays import (
    Ragged,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from waitscope.llm.batches import map_batches, map_groups, sanitise_text
from waitscope.llm.shards import (
    group_by_shard,
    query_shards,
    pack,
    shard_of,
    shards_for,
    unpack,
)
from waitscope.llm.words import hash_words, extend_ngram_hashes
from waitscope.operators.checkpoints import checkpoint_as_parquet

BROADCAST_BYTES = 192 << 20
_BYTES_PER_PART = 16 << 20
# Use smaller text batches in tasks that also hold the model in memory.
_SCORING_BATCH_BYTES = 2 << 20

_END_TOKEN_HASH = np.uint64(0xE7D0F7E87E7D0F7F)
_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4")])
_LOOKUP_RESULT_DTYPE = np.dtype([("level", "u1"), ("word_count", "<i8")])
_SHARD_SCHEMA = """
    shard long, filter binary, words binary, counts binary,
    size long, n_tokens long, n_distinct long, quantised_tokens double
"""
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class ModelStats(NamedTuple):
    """Model size in bytes, and the total, distinct and quantised training token counts."""

    size: int
    n_tokens: int
    n_distinct: int
    quantised_tokens: int


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model stored as a table with one row per non-empty shard."""

    table: DataFrame
    shards: int
    order: int
    totals: ModelStats


def fit_ngram_model(documents: DataFrame, order: int = 2) -> NgramModel:
    """Fit a model by counting all n-grams of up to ``order`` tokens in every text.

    A null or empty text consists of just the end token. Duplicate rows count each time. Empty input
    produces an empty model, which gives every text a probability of 1.
    """
    n_shards = shards_for(documents, max(1, order - 1))

    def count_ngrams(batch: pa.RecordBatch) -> dict:
        keys, counts = np.unique(
            _ngram_keys(batch["text"], order, n_shards)[0], return_counts=True
        )
        shard_ids, offsets = group_by_shard(keys, n_shards)
        sort_order = _shuffle_sort_order(keys, n_shards)
        records = np.rec.fromarrays(
            [keys[sort_order], counts[sort_order]], _COUNT_DTYPE
        )
        return {"shard": shard_ids, "counts": pack(Ragged(records, offsets))}

    texts = documents.select(sanitise_text().alias("text"))
    partial_counts = map_batches(texts, count_ngrams, "shard long, counts binary")
    table = checkpoint_as_parquet(
        map_groups(partial_counts, ["shard"], _build_shard, _SHARD_SCHEMA)
    )
    totals = table.agg(
        *(F.sum(F.round(name).cast("long")) for name in ModelStats._fields)
    ).first()
    return NgramModel(
        table, n_shards, order, ModelStats(*(total or 0 for total in totals))
    )


def score_texts(
    documents: DataFrame,
    model: NgramModel,
    prior_count: float = 2000,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the log-likelihood of its full text.

    - ``n_tokens``, ``n_known``: total and in-vocabulary token counts.
    - ``base_score``: log10 probability from exact unigram counts, with add-one smoothing.
    - ``score``: log10 probability from the Bloom filter's counts. Each order is smoothed towards
      the next lower order, weighted as ``prior_count`` occurrences of the context.

    A null or empty text is just the end token. Rows with null or duplicate ids are all scored.
    """
    scorer = _Scorer(model.order, model.shards, model.totals, prior_count)
    rows = documents.select(F.col("doc_id").cast("long"), sanitise_text().alias("text"))
    score_fn = (
        _score_with_broadcast
        if model.totals.size <= broadcast_bytes
        else _score_with_shuffle
    )
    return score_fn(rows, model.table, scorer)


class _Scorer(NamedTuple):
    """Batch scoring logic shared by the broadcast and shuffle lookup strategies."""

    order: int
    shards: int
    totals: ModelStats
    prior_count: float

    def score(
        self, batch: pa.RecordBatch, look_up: Callable[[np.ndarray], np.ndarray]
    ) -> dict:
        """Score a batch. ``look_up`` maps its distinct keys, in ascending order, to lookup results."""
        keys, offsets = _ngram_keys(batch["text"], self.order, self.shards)
        keys, key_indices = np.unique(keys, return_inverse=True)
        results, totals = look_up(keys), self.totals

        unigrams, key_indices = np.split(key_indices, offsets[-1:])
        estimates = bloom.dequantise(results["level"])
        exact_counts = results["word_count"][unigrams]
        counts = estimates[unigrams]
        base_probs = (exact_counts + 1) / (totals.n_tokens + totals.n_distinct + 1)
        probs = (counts + 1) / (totals.quantised_tokens + totals.n_distinct + 1)
        for length in range(2, self.order + 1):
            ends = _ngram_end_positions(offsets, length)
            ngrams, key_indices = np.split(key_indices, [len(ends)])
            context_counts = counts[ends - 1]
            prior = self.prior_count
            # An n-gram is never more frequent than its parts; capping removes many filter errors.
            counts[ends] = np.minimum(
                estimates[ngrams], np.minimum(context_counts, counts[ends])
            )
            probs[ends] = (counts[ends] + prior * probs[ends]) / (
                context_counts + prior
            )
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": Ragged(exact_counts > 0, offsets).sums(),
            "base_score": Ragged(np.log10(base_probs), offsets).sums(),
            "score": Ragged(np.log10(np.minimum(probs, 1)), offsets).sums(),
        }


class _Shards(NamedTuple):
    """A contiguous range of model shards, with concatenated filters and sorted word keys."""

    filters: np.ndarray
    filter_offsets: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, shard_rows: pa.Table, shard_ids: range) -> "_Shards":
        """Load shards from their stored rows. A shard with no row gets an empty filter."""
        filters = dict.fromkeys(shard_ids, np.zeros(1, np.uint64))
        # Word keys are always odd, so the leading zero sentinel never matches a word.
        words = [np.zeros(1, np.uint64)]
        counts = [np.zeros(1, np.uint8)]
        for row in np.argsort(shard_rows["shard"]).tolist():
            filter_bits, key_buffer, count_buffer = (
                shard_rows[c][row].as_buffer() for c in ("filter", "words", "counts")
            )
            filters[shard_rows["shard"][row].as_py()] = np.frombuffer(
                filter_bits, np.uint64
            )
            if len(key_buffer):
                words.append(np.frombuffer(key_buffer, np.uint64))
                counts.append(
                    np.frombuffer(
                        count_buffer, f"u{len(count_buffer) // len(words[-1])}"
                    )
                )
        filter_bits = list(filters.values())
        offsets = lengths_to_offsets(list(map(len, filter_bits)))
        return cls(
            np.concatenate(filter_bits),
            offsets,
            np.concatenate(words),
            np.concatenate(counts),
        )

    def look_up(self, shard_indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return each key's Bloom filter level, and its exact count if it is a known word."""
        levels = bloom.read_levels(
            Ragged(self.filters, self.filter_offsets), shard_indices, keys
        )
        positions = np.searchsorted(self.words, keys, "right") - 1
        exact_counts = np.where(
            self.words[positions] == keys, self.counts[positions], 0
        )
        return np.rec.fromarrays([levels, exact_counts], _LOOKUP_RESULT_DTYPE)


def _score_with_broadcast(
    rows: DataFrame, table: DataFrame, scorer: _Scorer
) -> DataFrame:
    shards_per_part = -(-scorer.shards // (scorer.totals.size // _BYTES_PER_PART + 1))
    part_starts = range(0, scorer.shards, shards_per_part)

    def broadcast_part(first_shard: int) -> Broadcast:
        """Broadcast a part as plain arrays to avoid a copy. The driver holds one part at a time."""
        shard_rows = table.filter(
            F.col("shard").between(first_shard, first_shard + shards_per_part - 1)
        ).toArrow()
        part = _Shards.of(shard_rows, range(first_shard, first_shard + shards_per_part))
        return rows.sparkSession.sparkContext.broadcast(tuple(part))

    parts = list(map(broadcast_part, part_starts))

    def look_up(keys: np.ndarray) -> np.ndarray:
        shard_ids = shard_of(keys, scorer.shards)
        split_points = np.searchsorted(shard_ids, part_starts[1:])
        loaded_parts = (_Shards(*part.value) for part in parts)
        results = map(
            _Shards.look_up,
            loaded_parts,
            np.split(shard_ids % shards_per_part, split_points),
            np.split(keys, split_points),
        )
        return np.concatenate(list(results))

    return map_batches(
        rows,
        lambda batch: scorer.score(batch, look_up),
        _SCORE_SCHEMA,
        _SCORING_BATCH_BYTES,
    )


def _score_with_shuffle(
    rows: DataFrame, table: DataFrame, scorer: _Scorer
) -> DataFrame:
    def build_requests(
        batch: pa.RecordBatch,
    ) -> tuple[pa.RecordBatch, np.ndarray, pa.Array]:
        keys = np.sort(_ngram_keys(batch["text"], scorer.order, scorer.shards)[0])
        keys = keys[run_start_mask(keys)]
        shard_ids, offsets = group_by_shard(keys, scorer.shards)
        # Texts are half the size of their key indices, so pass the texts and recompute the indices.
        return (
            batch,
            shard_ids,
            pack(Ragged(keys[_shuffle_sort_order(keys, scorer.shards)], offsets)),
        )

    def handle_requests(requests: pa.Table, shard_rows: pa.Table) -> pa.Array:
        keys, offsets = unpack(requests["data"].combine_chunks(), np.uint64)
        shard_id = requests["shard"][0].as_py()
        shard = _Shards.of(shard_rows, range(shard_id, shard_id + 1))
        return pack(Ragged(shard.look_up(np.zeros(len(keys), int), keys), offsets))

    def score_batch(batch: pa.RecordBatch, responses: pa.Array) -> dict:
        def look_up(keys: np.ndarray) -> np.ndarray:
            results = np.empty(len(keys), _LOOKUP_RESULT_DTYPE)
            results[_shuffle_sort_order(keys, scorer.shards)] = unpack(
                responses, _LOOKUP_RESULT_DTYPE
            ).values
            return results

        return scorer.score(batch, look_up)

    return query_shards(
        rows, build_requests, handle_requests, score_batch, _SCORE_SCHEMA, table
    )


def _shuffle_sort_order(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Argsort keys by shard, with unigrams last in each, so the other keys' zero bytes compress."""
    return np.argsort(2 * shard_of(keys, n_shards) + _is_unigram(keys), kind="stable")


def _is_unigram(keys: np.ndarray) -> np.ndarray:
    return (keys & np.uint64(1)).astype(bool)


def _ngram_keys(
    texts: pa.Array, order: int, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all n-gram keys (unigrams, then bigrams, and so on) and each text's token offsets.

    The end token also serves as context for a text's first word. Only unigram keys are odd.
    """
    words, offsets = hash_words(texts)
    ngrams = tokens = np.insert(words, offsets[1:], _END_TOKEN_HASH)
    offsets = offsets + np.arange(len(offsets))
    keys = [tokens | np.uint64(1)]
    unused_bits = np.uint64(max(1, 32 - n_shards.bit_length()))
    for length in range(2, order + 1):
        ngrams = extend_ngram_hashes(np.roll(ngrams, 1), tokens)
        keys.append(
            ngrams[_ngram_end_positions(offsets, length)] >> unused_bits << unused_bits
        )
    return np.concatenate(keys), offsets


def _ngram_end_positions(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return the positions of tokens with enough left context to end an n-gram of ``length``."""
    return concat_ranges(
        offsets[:-1] + length - 2, np.maximum(np.diff(offsets) - length + 2, 0)
    )


def _build_shard(group: pa.Table) -> dict:
    records = unpack(group["counts"].combine_chunks(), _COUNT_DTYPE).values
    sort_order = np.argsort(records["key"], kind="stable")
    keys = records["key"][sort_order]
    starts, _ = runs(keys)
    keys = keys[starts]
    counts = np.add.reduceat(records["count"][sort_order], starts, dtype=np.int64)
    levels = bloom.quantise(counts)
    is_word = _is_unigram(keys)
    buffers = {
        "filter": bloom.build_filter(keys, levels).tobytes(),
        "words": keys[is_word].tobytes(),
        "counts": counts[is_word].astype(np.min_scalar_type(counts.max())).tobytes(),
    }
    stats = {
        "shard": group["shard"][0].as_py(),
        "size": sum(map(len, buffers.values())),
        "n_tokens": counts[is_word].sum(),
        "n_distinct": is_word.sum(),
        "quantised_tokens": bloom.dequantise(levels[is_word]).sum(),
    }
    return {name: [value] for name, value in (buffers | stats).items()}
