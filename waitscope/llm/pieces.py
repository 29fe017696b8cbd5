"""Batch tokenization that encodes each distinct piece of text only once.

Texts are split only at boundaries where the tokenizer's pre-tokenizer is guaranteed to split too.
The pieces are roughly word-sized and highly repetitive, so each task caches their token ids and
tokenizes only the cache misses.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waitscope.llm.arrays import Ragged


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_SEPARATOR_BYTE = _byte_mask(b" \n")
_IS_LETTER_BYTE = _byte_mask(b"abcdefghijklmnopqrstuvwxyz")
# The final UTF-8 byte of every whitespace character.
_IS_WHITESPACE_END_BYTE = _byte_mask(
    bytes(c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace())
)


def split_into_pieces(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts into dictionary-encoded pieces; return per-text indices and the dictionary.

    Texts are split before a space or line feed that follows a non-whitespace character, and before
    a comma or period that follows a lowercase ASCII letter.
    """
    data, offsets = Ragged.of_bytes(texts)
    candidates = np.flatnonzero(
        np.logical_or.reduce([data == byte for byte in b" \n,."])
    )
    prev_byte = data.take(candidates - 1, mode="clip")
    lead_byte = data.take(candidates - 2, mode="clip")
    after_non_space = ~_IS_WHITESPACE_END_BYTE[prev_byte] | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        _IS_SEPARATOR_BYTE[data[candidates]],
        after_non_space,
        _IS_LETTER_BYTE[prev_byte],
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = Ragged(data, boundaries).to_binaries().dictionary_encode()
    piece_indices = Ragged(
        encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )
    return piece_indices, encoded.dictionary.view(pa.large_string())


def is_one_piece(text: str) -> bool:
    """Return whether the text has no internal split boundary, regardless of surrounding text."""
    return len(split_into_pieces(pa.array([text]))[0].values) <= 1


class PieceEncoder:
    """Encodes texts with a piece-level encoding function and caches its results.

    When the cache exceeds ``memory_bytes``, the least recently used half is evicted.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[str]], pa.Array],
        memory_bytes: int = 48 << 20,
    ) -> None:
        self._encode_pieces = encode_pieces
        self._memory_bytes = memory_bytes
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._idle_batches = np.zeros(0, np.int32)

    def __call__(self, texts: pa.Array) -> Ragged:
        piece_indices, distinct_pieces = split_into_pieces(texts)
        return piece_indices.expand(Ragged.of_lists(self._ids_of(distinct_pieces)))

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.Array:
        input_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        new_pieces = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(new_pieces)
        )

        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        new_ids = self._encode_pieces(
            new_pieces.to_numpy(zero_copy_only=False).tolist()
        )
        self._ids = pa.concat_arrays([self._ids, new_ids])
        self._idle_batches = np.pad(self._idle_batches + 1, (0, len(new_pieces)))
        self._idle_batches[hit_indices] = 0
        ids = self._ids.take(cache_indices)
        if self._pieces.nbytes + self._ids.nbytes > self._memory_bytes:
            retained = np.argsort(self._idle_batches, kind="stable")[
                : len(self._pieces) // 2
            ]
            self._pieces, self._ids = self._pieces.take(retained), self._ids.take(
                retained
            )
            self._idle_batches = self._idle_batches[retained]
        return ids
