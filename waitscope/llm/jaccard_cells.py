"""Assign documents to cells by prefix filtering, so that every similar pair shares a cell.

Shingles are sorted by ascending document frequency. If a match requires T of a document's n
shingles, the first shared one is in its prefix (its n - T + 1 rarest), and likewise for the other
document. Each shingle maps to the cell of the first document that contains it, and a document is
assigned to the cells of its prefix shingles.

Shingles unique to one document need no cell, so most documents get none. Boilerplate sorts last, so
it does not create hot cells. Duplicates map to the same few first documents, so each is assigned to
only a few cells.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from waitscope.llm.arrays import (
    Ragged,
    run_start_mask,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from waitscope.llm.shards import group_by_shard, query_shards, pack, shards_for, unpack
from waitscope.llm.words import shingle_sets

# Shingle keys are 32 bits within a shard. A collision can add an extra cell but never drops a pair.
_REQUEST_DTYPE = np.dtype([("key", "<u4"), ("first_row", "<u4"), ("holders", "u1")])
_RESPONSE_DTYPE = np.dtype(
    [("place", "<u4"), ("first_row", "<u4"), ("holders", "<u2"), ("cell", "<u4")]
)
_CELL_ASSIGNMENT_SCHEMA = (
    "doc_id long, version long, n_shingles long, set_digest binary, cells array<long>"
)


def assign_cells(
    documents: DataFrame, shingle_words: int, min_similarity_pct: int
) -> DataFrame:
    """Return the shingle count, set digest and cells per (``doc_id``, ``version``, ``text``) row."""
    num_shards = shards_for(documents)

    def build_requests(batch: pa.RecordBatch) -> tuple[tuple, np.ndarray, pa.Array]:
        shingles, rows = shingle_sets(batch["text"], shingle_words)
        starts, doc_freqs = runs(shingles)
        shard_ids, offsets = group_by_shard(shingles[starts], num_shards)
        keys = shingles[starts] * np.uint64(num_shards) >> np.uint64(32)
        requests = np.rec.fromarrays(
            [keys, rows[starts], np.minimum(doc_freqs, 0xFF)], _REQUEST_DTYPE
        )
        columns = {
            **batch.select(["doc_id", "version"]).to_pydict(),
            "n_shingles": np.bincount(rows, minlength=len(batch)),
            "set_digest": _shingle_set_digests(shingles, rows, len(batch)),
        }
        # Only a shingle's first row in the batch is sent to its shard. The rest go in the context.
        other_request_idx = np.repeat(
            np.arange(len(starts), dtype=np.int32), doc_freqs - 1
        )
        context = columns, offsets, other_request_idx, rows[~run_start_mask(shingles)]
        return context, shard_ids, pack(Ragged(requests, offsets))

    def merge_responses(context: tuple, packed: pa.Array) -> dict:
        columns, offsets, other_request_idx, other_rows = context
        responses = unpack(packed, _RESPONSE_DTYPE)
        request_to_response = np.full(offsets[-1], -1)
        request_idx = (
            np.repeat(offsets[:-1], responses.lengths) + responses.values["place"]
        )
        request_to_response[request_idx] = np.arange(len(request_idx))
        rows = np.concatenate([responses.values["first_row"], other_rows])
        shared = np.concatenate(
            [responses.values, responses.values[request_to_response[other_request_idx]]]
        )
        min_overlap = -(-columns["n_shingles"] * min_similarity_pct // 100)
        return columns | {
            "cells": _prefix_filter_cells(rows, shared, min_overlap).to_lists()
        }

    return query_shards(
        documents,
        build_requests,
        _lookup_shared_shingles,
        merge_responses,
        _CELL_ASSIGNMENT_SCHEMA,
    )


def _shingle_set_digests(
    shingles: np.ndarray, rows: np.ndarray, num_docs: int
) -> list[bytes]:
    """Return a 128-bit digest for each document that depends only on its shingle set."""
    sums = np.zeros((2, num_docs), np.uint64)
    np.add.at(sums[0], rows, shingles)
    np.add.at(sums[1], rows, splitmix64(shingles))
    return [pair.tobytes() for pair in sums.T]


def _lookup_shared_shingles(asked: pa.Table, _: pa.Table) -> pa.Array:
    """Return, per batch, the document frequency and cell of shingles in multiple documents."""
    requests = unpack(asked["data"].combine_chunks(), _REQUEST_DTYPE)
    records = requests.values
    batch_idx = requests.row_numbers()
    order = np.argsort(records["key"], kind="stable")
    starts, lengths = runs(records["key"][order])
    doc_freqs = np.add.reduceat(records["holders"][order], starts, dtype=np.int64)
    first_idx = order[starts]
    first_docs = (
        asked["batch"].to_numpy()[batch_idx[first_idx]]
        + records["first_row"][first_idx]
    )

    shingle_idx = np.empty(len(order), np.int64)
    shingle_idx[order] = np.repeat(np.arange(len(starts)), lengths)
    shared = np.flatnonzero(doc_freqs[shingle_idx] > 1)
    fields = [
        shared - requests.offsets[batch_idx[shared]],
        records["first_row"][shared],
        np.minimum(doc_freqs[shingle_idx[shared]], 0xFFFF),
        splitmix64(first_docs[shingle_idx[shared]].astype(np.uint64)) >> np.uint64(32),
    ]
    responses = np.rec.fromarrays(fields, _RESPONSE_DTYPE)
    return pack(Ragged(responses, np.searchsorted(shared, requests.offsets)))


def _prefix_filter_cells(
    rows: np.ndarray, shared: np.ndarray, min_overlap: np.ndarray
) -> Ragged:
    """Return the cells of each row's shared shingles, except the ``min_overlap - 1`` most common."""
    counts = np.bincount(rows, minlength=len(min_overlap))
    counts[counts < min_overlap] = 0
    rows, shared = rows[counts[rows] > 0], shared[counts[rows] > 0]
    order = np.lexsort((shared["cell"], shared["holders"], rows))
    prefix_idx = order[
        concat_ranges(
            lengths_to_offsets(counts)[:-1],
            np.where(counts > 0, counts - min_overlap + 1, 0),
        )
    ]
    assignments = np.unique(rows[prefix_idx] << 32 | shared["cell"][prefix_idx])
    return Ragged(
        assignments & 0xFFFFFFFF,
        np.searchsorted(assignments >> 32, np.arange(len(min_overlap) + 1)),
    )
