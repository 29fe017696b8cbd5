"""Exchange of per-word data between document batches and the shards of a 64-bit key space.

Shuffling one row per word or shingle would move several times the size of the corpus. Instead, each
batch pre-aggregates by key, so even a hot key appears only once per batch, and then sends one
packed row to each shard. The shard count scales with the corpus, which keeps shard size roughly
constant for up to a few million batches.
"""

import math
import pickle
from collections.abc import Callable, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitscope.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, runs
from waitscope.llm.batches import map_batches, map_groups

_TEXT_BYTES_PER_SHARD = 6 << 20
_MIN_SHARDS = 32
_MESSAGE_SCHEMA = "shard long, batch long, data binary"


def shards_for(documents: DataFrame, keys_per_word: int = 1) -> int:
    """Estimate the shard count that gives about one million keys per shard."""
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        _MIN_SHARDS, math.ceil(text_bytes * keys_per_word / _TEXT_BYTES_PER_SHARD)
    )


def shard_of(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each key's shard id, partitioning the key space into ``n_shards`` equal ranges."""
    return ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(
        np.int64
    )


def group_by_shard(
    sorted_keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the non-empty shards and their offsets into ``sorted_keys``."""
    shard_ids = shard_of(sorted_keys, n_shards)
    starts, lengths = runs(shard_ids)
    return shard_ids[starts], lengths_to_offsets(lengths)


def pack(records: Ragged) -> pa.Array:
    """Serialize each row's records into one binary value, byte-shuffled for better compression.

    The first bytes of all the row's records come first, then all the second bytes, and so on.
    """
    width = records.values.itemsize
    packed = np.empty(records.values.nbytes, np.uint8)
    positions, strides = _packed_byte_layout(records.offsets, width)
    for byte_plane in (
        np.ascontiguousarray(records.values).view(np.uint8).reshape(-1, width).T
    ):
        packed[positions] = byte_plane
        positions += strides
    return Ragged(packed, records.offsets * width).to_binaries()


def unpack(binaries: pa.Array, dtype: np.dtype) -> Ragged:
    """Deserialize records serialized by ``pack``."""
    packed, offsets = Ragged.of_bytes(binaries)
    width = np.dtype(dtype).itemsize
    records = np.empty(len(packed) // width, dtype)
    positions, strides = _packed_byte_layout(offsets // width, width)
    for byte_plane in records.view(np.uint8).reshape(-1, width).T:
        byte_plane[:] = packed[positions]
        positions += strides
    return Ragged(records, offsets // width)


def query_shards(
    documents: DataFrame,
    build_requests: Callable[[pa.RecordBatch], tuple[Any, np.ndarray, pa.Array]],
    handle_requests: Callable[[pa.Table, pa.Table], pa.Array],
    merge_responses: Callable[[Any, pa.Array], Mapping[str, Any]],
    output_schema: str,
    shard_data: DataFrame | None = None,
) -> DataFrame:
    """Route each batch's requests to their shards and gather the responses, in two shuffles.

    - ``build_requests(batch)`` returns the batch state, ascending shard ids, and one request per
      shard.
    - ``handle_requests(requests, shard_rows)`` receives a shard's requests (``batch`` and ``data``
      columns, sorted by batch) and its rows of ``shard_data``. It returns one response per request.
    - ``merge_responses(state, responses)`` receives a batch's state and its responses in request
      order, and returns the output rows.

    Every row is assigned a unique id, and a batch is identified by the id of its first row.
    """

    def emit_requests(batch: pa.RecordBatch) -> dict:
        state, shard_ids, requests = build_requests(batch)
        batch_id = batch["row"][0].as_py()
        state = pa.array([zstandard.compress(pickle.dumps(state))], requests.type)
        return {
            # Pass the state through as the only request to a negative shard id unique to the batch.
            "shard": np.append(~batch_id, shard_ids),
            "batch": np.full(len(shard_ids) + 1, batch_id),
            "data": pa.concat_arrays([state, requests]),
        }

    def process_shard(group: pa.Table) -> dict:
        requests = group.filter(group["batch"].is_valid()).sort_by("batch")
        responses = requests["data"]
        if len(requests) and requests["shard"][0].as_py() >= 0:
            responses = handle_requests(
                requests, group.filter(group["batch"].is_null())
            )
        return {
            "shard": requests["shard"],
            "batch": requests["batch"],
            "data": responses,
        }

    def finalize_batch(group: pa.Table) -> Mapping[str, Any]:
        messages = group.sort_by("shard")["data"].combine_chunks()
        return merge_responses(
            pickle.loads(zstandard.decompress(messages[0].as_py())), messages[1:]
        )

    # Sort deterministically so that a retried task produces identical batches.
    sorted_docs = documents.sortWithinPartitions(*documents.columns)
    with_row_ids = sorted_docs.withColumn("row", F.monotonically_increasing_id())
    shard_inputs = map_batches(with_row_ids, emit_requests, _MESSAGE_SCHEMA)
    if shard_data is not None:
        shard_inputs = shard_inputs.unionByName(shard_data, allowMissingColumns=True)
    shard_outputs = map_groups(shard_inputs, ["shard"], process_shard, _MESSAGE_SCHEMA)
    return map_groups(shard_outputs, ["batch"], finalize_batch, output_schema)


def _packed_byte_layout(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each record's first byte position and byte stride in the packed buffer."""
    lengths = np.diff(offsets)
    return concat_ranges(offsets[:-1] * width, lengths), np.repeat(lengths, lengths)
