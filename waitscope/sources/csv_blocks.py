"""Block-level functions for reading multiline CSV files of any size in parallel.

A task can't tell from its own bytes whether its block starts inside a quoted field, so reading
takes two passes. The first counts each block's quotes and validates them for both starting states.
A running total then determines each block's actual state and whether the file's quoting is valid.
The second reads the records that start in each block, continuing past the block boundary to
complete the last one.
"""

import sys
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from waitscope.sources.file_access import open_file

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTE, _LINE_FEED, _RETURN = b'"\n\r'
# RFC 4180: a quote must be at a field boundary or part of an escaped quote pair.
_QUOTE_ADJACENT_BYTES = list(b',\n"')

_FIRST_READ_BYTES, _READ_BYTES = 1 << 12, 1 << 22


def count_quotes(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a ``quotes`` count and ``sound`` validity flags for starting outside/inside quotes."""
    for batch in blocks:
        counts, validity_flags = zip(*map(_check_quotes, batch.to_pylist()))
        with_counts = batch.append_column("quotes", pa.array(counts))
        yield with_counts.append_column("sound", pa.array(validity_flags))


def read_headers(files: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each file's first record as ``header``; null if it has none or ``sound`` is false."""
    for batch in files:
        headers = [
            _read_header(file["path"]) if file["sound"] else None
            for file in batch.to_pylist()
        ]
        yield batch.append_column("header", pa.array(headers, pa.binary()))


def read_records(blocks: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``path``, ``layout`` and ``record`` for non-header records. Requires ``in_quotes``."""
    for batch in blocks:
        for index, block in enumerate(batch.to_pylist()):
            with open_file(block["path"]) as file:
                header_start, _ = _read_first_record(file)
                for records in _iter_record_batches(
                    file, block["start"], block["end"], block["in_quotes"]
                ):
                    data_records = [
                        record for start, record in records if start > header_start
                    ]
                    rows = batch.select(["path", "layout"]).take(
                        np.full(len(data_records), index)
                    )
                    yield rows.append_column(
                        "record", pa.array(data_records, pa.binary())
                    )


def _check_quotes(block: dict) -> tuple[int, list[bool]]:
    count, valid = 0, [True, True]
    with open_file(block["path"]) as file:
        data_start = _bom_length(file)
        for start in range(max(block["start"], data_start), block["end"], _READ_BYTES):
            size = min(_READ_BYTES, block["end"] - start)
            prev_byte = file.read_at(1, start - 1) if start > data_start else b"\n"
            data = np.frombuffer(
                prev_byte + file.read_at(size + 2, start) + b"\n\n", np.uint8
            )
            quote_idx = np.flatnonzero(data[1 : size + 1] == _QUOTE) + 1
            can_open = np.isin(data[quote_idx - 1], _QUOTE_ADJACENT_BYTES)
            can_close = np.isin(data[quote_idx + 1], _QUOTE_ADJACENT_BYTES)
            can_close |= (data[quote_idx + 1] == _RETURN) & (
                data[quote_idx + 2] == _LINE_FEED
            )
            for in_quotes in (0, 1):
                parity = (count + in_quotes) % 2
                valid[in_quotes] &= bool(
                    can_open[parity::2].all() and can_close[1 - parity :: 2].all()
                )
            count += len(quote_idx)
    return count, valid


def _read_header(path: str) -> bytes | None:
    with open_file(path) as file:
        return _read_first_record(file)[1]


def _read_first_record(file: pa.NativeFile) -> tuple[int, bytes | None]:
    return next(
        (
            records[0]
            for records in _iter_record_batches(file, 0, file.size(), False)
            if records
        ),
        (0, None),
    )


def _iter_record_batches(
    file: pa.NativeFile, start: int, end: int, in_quotes: bool
) -> Iterator[list[tuple[int, bytes]]]:
    """Yield the block's non-empty records as ``(offset, bytes)`` pairs, one list per chunk read.

    A record belongs to the block containing the line break before it. The first block also
    includes the record at the start of the file.
    """
    position = start or _bom_length(file)
    read_size = _FIRST_READ_BYTES
    record_start = None if start else position
    buffer = bytearray()
    while position <= file.size() and (
        position < end if record_start is None else record_start <= end
    ):
        chunk = file.read_at(read_size, position) if position < file.size() else b"\n"
        data = np.frombuffer(chunk, np.uint8)
        quote_idx = np.flatnonzero(data == _QUOTE)
        newline_idx = np.flatnonzero(data == _LINE_FEED)
        records, consumed = [], 0
        for line_end in newline_idx[
            np.searchsorted(quote_idx, newline_idx) % 2 == in_quotes
        ].tolist():
            record = (bytes(buffer) + chunk[consumed:line_end]).removesuffix(b"\r")
            if record and record_start is not None and record_start <= end:
                records.append((record_start, record))
            buffer.clear()
            record_start = position + line_end + 1
            consumed = line_end + 1
        yield records
        if record_start is not None:
            buffer += chunk[consumed:]
        in_quotes ^= len(quote_idx) % 2 == 1
        position = position + len(chunk)
        read_size = min(8 * read_size, _READ_BYTES)


def _bom_length(file: pa.NativeFile) -> int:
    return (
        len(BOM_UTF8)
        if file.size() and file.read_at(len(BOM_UTF8), 0) == BOM_UTF8
        else 0
    )
