"""Extract cell text from the first sheet of each ``.xlsx`` file during workbook ingestion.

Spark has no built-in XLSX reader. Files are not splittable, but the format limits a sheet to about
a million rows, which bounds the work per task.
"""

import hashlib
import io
import posixpath
import re
import sys
import zlib
from collections.abc import Iterable, Iterator, Sequence
from lzma import LZMAError
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark import cloudpickle

from waitscope.sources.file_access import open_file

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Exceptions raised by corrupt archives, missing parts and malformed XML.
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    LookupError,
    ValueError,
    ElementTree.ParseError,
)

# XLSX escapes for characters that XML can't represent, such as _x000D_ for a carriage return.
_ESCAPE_PATTERN = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")

_BATCH_ROWS = 10_000


def decode_batches(
    files: Iterable[pa.RecordBatch], headers: Sequence[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Decode batches of ``path`` and optional ``content`` into file metadata and data records."""
    buffer, buffered_rows = [], 0
    for batch in files:
        for index, path in enumerate(batch["path"].to_pylist()):
            if "content" in batch.schema.names:
                content = batch["content"][index].as_py()
            else:
                with open_file(path) as file:
                    content = file.read()
            for records in _decode_workbook(path, content, headers, schema):
                buffer.append(records)
                if (buffered_rows := buffered_rows + len(records)) >= _BATCH_ROWS:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _decode_workbook(
    path: str, content: bytes, required_headers: Sequence[str], schema: pa.Schema
) -> list[pa.RecordBatch]:
    """Return a file metadata record, then one record per row if all required headers are present.

    Corruption anywhere invalidates all rows, so they are buffered in Arrow until the sheet ends.
    """
    metadata = {"path": path, "sha256": hashlib.sha256(content).hexdigest()}
    header, columns, row_count, rows, batches = [], None, 0, [], []
    try:
        for row_number, cells in _iter_first_sheet_rows(content):
            if row_number == 1:
                header = sorted(cells.items())
                first_column_by_header = {
                    text: column for column, text in reversed(header)
                }
                columns = [
                    first_column_by_header.get(name) for name in required_headers
                ]
                continue
            row_count += 1
            if (
                columns
                and all(columns)
                and any(values := [cells.get(col) for col in columns])
            ):
                rows.append((path, row_number, *values))
            if len(rows) == _BATCH_ROWS:
                batches.append(_to_record_batch(rows, required_headers, schema))
                rows = []
        batches.append(_to_record_batch(rows, required_headers, schema))
        metadata |= {"headers": [text for _, text in header], "row_count": row_count}
    except _CORRUPT_FILE_ERRORS as error:
        metadata["damage"], batches = f"{type(error).__name__}: {error}", []
    return [pa.RecordBatch.from_pylist([metadata], schema), *batches]


def _to_record_batch(
    rows: list[tuple], headers: Sequence[str], schema: pa.Schema
) -> pa.RecordBatch:
    columns = dict(zip(("path", "sheet_row", *map(str.lower, headers)), zip(*rows)))
    arrays = [
        columns.get(field.name, pa.nulls(len(rows), field.type)) for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each non-empty row's number and its non-empty cells, keyed by column number."""
    with ZipFile(io.BytesIO(content)) as archive:
        workbook = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, workbook)
        first_sheet = ElementTree.fromstring(archive.read(workbook)).findall(
            "{*}sheets/{*}sheet"
        )[0]
        rel_id = {_strip_namespace(name): value for name, value in first_sheet.items()}[
            "id"
        ]
        shared_strings = []
        if "sharedStrings" in parts:
            shared_strings = [
                _extract_text(item)
                for item in _iter_elements(archive, parts["sharedStrings"], "si")
            ]

        row_number = 0
        for row in _iter_elements(archive, parts[rel_id], "row"):
            row_number = int(row.get("r", row_number + 1))
            cells, column = {}, 0
            for cell in row:
                column = _parse_column_number(cell.get("r", "")) or column + 1
                if text := _get_cell_text(cell, shared_strings):
                    cells[column] = text
            if cells:
                yield row_number, cells


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Map a part's relationship IDs and types to their target paths in the archive."""
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        key: posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        for rel in rels
        for key in (rel.attrib["Id"], posixpath.basename(rel.attrib["Type"]))
    }


def _iter_elements(
    archive: ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream a part's XML elements with the given tag, clearing each after use to free memory."""
    suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _get_cell_text(
    cell: ElementTree.Element, shared_strings: Sequence[str]
) -> str | None:
    for child in cell:
        if child.tag.endswith("}is"):
            return _extract_text(child)
        if child.tag.endswith("}v") and child.text:
            return (
                shared_strings[int(child.text)] if cell.get("t") == "s" else child.text
            )
    return None


def _extract_text(item: ElementTree.Element) -> str:
    """Return an item's plain text or concatenated rich text runs, excluding phonetic hints."""
    fragments = (
        node.text or ""
        for child in item
        if _strip_namespace(child.tag) != "rPh"
        for node in child.iter()
        if _strip_namespace(node.tag) == "t"
    )
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), "".join(fragments))


def _parse_column_number(cell_ref: str) -> int:
    """Return a cell reference's 1-based column number (28 for ``AB7``), or 0 if it is empty."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]
