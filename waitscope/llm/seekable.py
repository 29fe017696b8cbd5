"""The token file format: independent Zstandard frames with a trailing seek table.

    frame ... frame      tokens of whole documents, as fixed-width little-endian integers
    skippable frame      document index: token width, then each document's id, frame and token count
    skippable frame      seek table: compressed size, decompressed size and checksum per prior frame

The seek table follows the Zstandard seekable format, and ``zstd -d`` outputs the raw tokens.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from waitscope.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, runs

# Magic numbers for the document index and for the seekable format's seek table and footer.
_INDEX_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEAD, _FOOTER = "<II", "<IBI"
_FRAME_DTYPE = np.dtype([("compressed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("frame", "<u4"), ("n_tokens", "<u4")]
)


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


class TokenFileWriter:
    """Appends documents to a stream. ``finish`` writes the index and the seek table."""

    def __init__(self, sink: BinaryIO, width: int, frame_tokens: int) -> None:
        self._sink = sink
        self._width = width
        self._frame_tokens = frame_tokens
        self._compressor = zstandard.ZstdCompressor()
        self._frames: list[tuple[int, int, int]] = []
        self._documents = [np.zeros(0, _DOCUMENT_DTYPE)]

    def add(self, doc_ids: np.ma.MaskedArray, tokens: Ragged) -> None:
        """Write documents in frames of about ``frame_tokens``, split at document boundaries."""
        run_starts, run_lengths = runs(tokens.offsets[:-1] // self._frame_tokens)
        entries = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
        entries["doc_id"], entries["has_id"] = doc_ids.filled(0), ~np.ma.getmaskarray(
            doc_ids
        )
        entries["frame"] = len(self._frames) + np.repeat(
            np.arange(len(run_lengths)), run_lengths
        )
        entries["n_tokens"] = tokens.lengths
        self._documents.append(entries)

        values = tokens.values.astype(f"<u{self._width}")
        for start, end in zip(
            tokens.offsets[run_starts], tokens.offsets[run_starts + run_lengths]
        ):
            uncompressed = values[start:end].tobytes()
            self._write_frame(self._compressor.compress(uncompressed), uncompressed)

    def finish(self) -> None:
        index = bytes([self._width]) + np.concatenate(self._documents).tobytes()
        compressed_index = zstandard.ZstdCompressor(write_checksum=True).compress(index)
        self._write_frame(_build_skippable_frame(_INDEX_MAGIC, compressed_index), b"")
        footer = struct.pack(_FOOTER, len(self._frames), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        seek_table = np.array(self._frames, _FRAME_DTYPE).tobytes()
        self._sink.write(_build_skippable_frame(_TABLE_MAGIC, seek_table + footer))

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._sink.write(frame)
        self._frames.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class TokenFileReader:
    """Reads a seekable stream, loading the seek table and index eagerly and data frames lazily."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = source.seek(0, 2) - struct.calcsize(_FOOTER)
        n_frames, _, magic = struct.unpack(
            _FOOTER, self._bytes(footer_offset, struct.calcsize(_FOOTER))
        )
        if magic != _FOOTER_MAGIC:
            raise CorruptFileError("the file does not end in a seek table")
        table_size = n_frames * _FRAME_DTYPE.itemsize
        self._frames = np.frombuffer(
            self._bytes(footer_offset - table_size, table_size), _FRAME_DTYPE
        )
        self._frame_offsets = lengths_to_offsets(self._frames["compressed"])

        index = self._decompressed(
            self._stored(n_frames - 1)[struct.calcsize(_SKIPPABLE_HEAD) :]
        )
        self._width = index[0]
        self._documents = np.frombuffer(index[1:], _DOCUMENT_DTYPE)
        self._frame_starts = lengths_to_offsets(self._frames["plain"]) // self._width
        self.doc_ids = np.ma.array(
            self._documents["doc_id"], mask=~self._documents["has_id"]
        )
        self.starts = lengths_to_offsets(self._documents["n_tokens"])

    def read(self, doc_indices: np.ndarray) -> Iterator[tuple[np.ndarray, Ragged]]:
        """Yield the requested documents' indices and tokens per frame. Indices must be ascending."""
        frame_indices = self._documents["frame"][doc_indices]
        for run_start, run_length in zip(*runs(frame_indices)):
            frame_index = frame_indices[run_start]
            frame_docs = doc_indices[run_start : run_start + run_length]
            uncompressed = self._decompressed(self._stored(frame_index))
            if _checksum(uncompressed) != self._frames["checksum"][frame_index]:
                raise CorruptFileError(
                    f"frame {frame_index} does not match its checksum"
                )
            lengths = self.starts[frame_docs + 1] - self.starts[frame_docs]
            token_indices = concat_ranges(
                self.starts[frame_docs] - self._frame_starts[frame_index], lengths
            )
            tokens = np.frombuffer(uncompressed, f"<u{self._width}")[token_indices]
            yield frame_docs, Ragged(
                tokens.astype(np.int32), lengths_to_offsets(lengths)
            )

    def _stored(self, frame_index: int) -> bytes:
        return self._bytes(
            int(self._frame_offsets[frame_index]),
            int(self._frames["compressed"][frame_index]),
        )

    def _bytes(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("the file is cut off")
        self._source.seek(offset)
        return self._source.read(size)

    def _decompressed(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(str(error)) from error


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEAD, magic, len(payload)) + payload


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF
