"""Vectorised NumPy and Arrow helpers shared by the operators' tasks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Ragged(NamedTuple):
    """A ragged array of variable-length rows: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build a ragged byte array from Arrow strings or binaries, which must not be null."""
        _, offsets_buffer, data_buffer = (
            binary := texts.cast(pa.large_binary())
        ).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array, null_value: int = 0) -> "Ragged":
        """Build a ragged array from numeric Arrow lists, treating null lists as empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().fill_null(null_value).to_numpy(),
            lengths_to_offsets(lengths),
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=np.int32), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty = self.lengths > 0
        non_empty_sums = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        sums = np.zeros(len(non_empty), non_empty_sums.dtype)
        sums[non_empty] = non_empty_sums
        return sums

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each value v with row v of ``lookup``, flattening the result within each row."""
        lengths = lookup.lengths[self.values]
        values = lookup.values[concat_ranges(lookup.offsets[self.values], lengths)]
        return Ragged(values, lengths_to_offsets(lengths)[self.offsets])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binaries(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the last row's end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash 64-bit keys with the bijective SplitMix64 finaliser."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))
