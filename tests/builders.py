"""Builders for small test inputs. All names and figures are synthetic."""

import io
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from waitscope import clean
from waitscope.schema import RAW_COLUMNS, RAW_SCHEMA, RELEASE_HEADERS, REVISION_SCHEMA

RAW = to_arrow_schema(RAW_SCHEMA)
REVISIONS = to_arrow_schema(REVISION_SCHEMA)
CASES = pa.schema(
    {
        **dict.fromkeys(("case_id", "patient_id", "prior_case_id"), pa.int64()),
        **dict.fromkeys((*RAW_COLUMNS[2:5], "urgency"), pa.string()),
        "age_years": pa.int32(),
        **dict.fromkeys(("listed_on", "closed_on"), pa.date32()),
        "outcome": pa.string(),
    }
)
FEED_START = datetime(2025, 4, 1, tzinfo=UTC)


def row(
    year="2023/24",
    quarter="Q1",
    authority="North",
    hospital="General",
    procedure="Hip",
    waiting=10,
    completed=10,
    p50=50,
    p90=100,
) -> dict:
    """Build a raw release row. An integer year is converted to its label, e.g. ``2023/24``."""
    if isinstance(year, int):
        year = f"{year}/{(year + 1) % 100:02d}"
    values = (
        year,
        quarter,
        authority,
        hospital,
        procedure,
        waiting,
        completed,
        p50,
        p90,
    )
    return {
        name: None if value is None else str(value)
        for name, value in zip(RAW_COLUMNS, values)
    }


def make_revision(
    number: int, hour: float, change="upsert", delay_hours=0.0, **overrides
) -> dict:
    """Build a revision record issued ``hour`` hours after ``FEED_START``."""
    issued_at = FEED_START + timedelta(hours=hour)
    received_at = issued_at + timedelta(hours=delay_hours)
    metadata = {
        "revision_id": number,
        "issued_at": issued_at,
        "received_at": received_at,
    }
    return {**metadata, "change_type": change, **row(**overrides)}


def frame(
    spark: SparkSession, rows: Iterable[dict], schema: pa.Schema = RAW
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))


def fact(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return clean(frame(spark, rows))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples, or as scalars for a single column."""
    rows = df.select(*columns).collect()
    return [tuple(record) if len(columns) > 1 else record[0] for record in rows]


def build_sheet_xml(rows: Sequence[Sequence[str | None]]) -> str:
    """Build worksheet row XML with inline strings, omitting cells that are None."""

    def build_cell(address: str, text: str) -> str:
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'

    return "".join(
        f'<row r="{row_num}">'
        + "".join(
            build_cell(f"{chr(65 + i)}{row_num}", t)
            for i, t in enumerate(texts)
            if t is not None
        )
        + "</row>"
        for row_num, texts in enumerate(rows, 1)
    )


def build_workbook(
    rows: Iterable[dict], headers: Sequence[str] = RELEASE_HEADERS
) -> bytes:
    """Build a workbook whose first tab contains the raw rows under the given headers."""
    cells = [[raw.get(header.lower(), "note") for header in headers] for raw in rows]
    return build_workbook_from_xml(build_sheet_xml([headers, *cells]))


def build_workbook_from_xml(first_tab_xml: str, shared_strings: str = "") -> bytes:
    """Build a workbook with its first tab in ``sheet2.xml`` and a draft tab in ``sheet1.xml``."""
    base_uri = "http://schemas.openxmlformats.org"
    main_xmlns = f'xmlns="{base_uri}/spreadsheetml/2006/main"'
    rels_ns = f"{base_uri}/officeDocument/2006/relationships"

    def build_relationships(*targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="r{i}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        package_ns = f"{base_uri}/package/2006/relationships"
        return (
            f'<Relationships xmlns="{package_ns}">{"".join(elements)}</Relationships>'
        )

    def build_worksheet(rows_xml: str) -> str:
        return f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"

    sheets_xml = '<sheets><sheet name="Waits" r:id="r1"/><sheet name="Draft" r:id="r0"/></sheets>'
    draft_xml = build_sheet_xml([RELEASE_HEADERS, list(row(hospital="Draft").values())])
    parts = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}">{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "strings.xml"),
        ),
        "xl/strings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
        "xl/worksheets/sheet1.xml": build_worksheet(draft_xml),
        "xl/worksheets/sheet2.xml": build_worksheet(first_tab_xml),
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
