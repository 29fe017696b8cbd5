"""Naive reference readers for the sample uploads, independent of the library's readers."""

import csv
import html
import io
import re
from zipfile import BadZipFile, ZipFile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import RAW
from waitscope.schema import RELEASE_HEADERS
from waitscope.statements import expand

Sheet = dict[int, dict[str, str]]


def uploads(data_dir: str, table: str) -> dict[int, bytes | str]:
    """Return the content of each uploaded file, keyed by file ID."""
    files = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(files[0].to_pylist(), files["content"].to_pylist()))


def parse_csv_rows(text: str) -> list[tuple]:
    """Parse CSV text and return the nine release columns of each well-formed record."""
    records = filter(
        None, csv.reader(io.StringIO(text.lstrip("\N{BYTE ORDER MARK}"), newline=""))
    )
    header = next(records, [])
    if not set(RELEASE_HEADERS) <= set(header):
        return []
    column_indices = [header.index(name) for name in RELEASE_HEADERS]
    return [
        tuple(r[i] or None for i in column_indices)
        for r in records
        if len(r) == len(header)
    ]


def sheets_by_workbook(data_dir: str) -> dict[int, Sheet | None]:
    """Return each workbook's non-empty cells by row number and column letter, or None if unreadable."""
    contents = uploads(data_dir, "release_workbooks")
    return {
        workbook_id: _read_first_sheet(content)
        for workbook_id, content in contents.items()
    }


def sheet_rows(sheet: Sheet | None) -> dict[int, dict] | None:
    """Return a sheet's raw rows by row number, or None if any of the nine headers is missing."""
    column_letters = {
        name: letter for letter, name in reversed((sheet or {}).get(1, {}).items())
    }
    if not set(RELEASE_HEADERS) <= set(column_letters):
        return None
    rows = {
        row_number: {
            name.lower(): cells.get(column_letters[name]) for name in RELEASE_HEADERS
        }
        for row_number, cells in sheet.items()
    }
    return {
        row_number: row
        for row_number, row in rows.items()
        if row_number > 1 and any(row.values())
    }


def run_sql_on_rows(sql: str, rows) -> list[tuple]:
    """Run a SQL statement on the given raw rows in DuckDB and return the result."""
    with duckdb.connect() as conn:
        conn.register("wait_release", pa.Table.from_pylist(list(rows), RAW))
        return conn.sql(expand(sql)).fetchall()


def expected_load_report(data_dir: str) -> list[tuple]:
    """Return each workbook's ID, status, and raw, subtotal, invalid and loaded row counts."""
    report = []
    for workbook_id, sheet in sheets_by_workbook(data_dir).items():
        rows = sheet_rows(sheet)
        if rows is None:
            status = "unreadable" if sheet is None else "bad_header"
            report.append((workbook_id, status, None, None, None, 0))
            continue
        ((n_raw, n_subtotal, n_invalid, n_valid),) = run_sql_on_rows(
            "FROM $stage_counts", rows.values()
        )
        status, n_loaded = ("invalid_rows", 0) if n_invalid else ("loaded", n_valid)
        report.append((workbook_id, status, n_raw, n_subtotal, n_invalid, n_loaded))
    return report


def _read_first_sheet(content: bytes) -> Sheet | None:
    try:
        with ZipFile(io.BytesIO(content)) as archive:
            parts = {name: archive.read(name).decode() for name in archive.namelist()}
    except BadZipFile:
        return None

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", xml))

    rel_id = re.search('<sheet [^>]*r:id="(.*?)"', parts["xl/workbook.xml"])[1]
    target = re.search(
        f'Id="{rel_id}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "(?s)<si>.*?</si>", parts.get("xl/sharedStrings.xml", "")
    )
    sheet = {}
    for column_letter, row_number, attrs, xml in re.findall(
        r'(?s)<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{target}"]
    ):
        if text := extract_text(
            shared_strings[int(extract_text(xml))] if 't="s"' in attrs else xml
        ):
            sheet.setdefault(int(row_number), {})[column_letter] = text
    return sheet
