"""Reading workbooks. The damaged files are made up for the tests."""

import pytest

from tests.builders import (
    row,
    build_sheet_xml,
    values,
    build_workbook,
    build_workbook_from_xml,
)
from tests.compare import assert_same_rows
from tests.plain_readers import expected_load_report, sheets_by_workbook
from waitscope.schema import HOSPITAL, RAW_COLUMNS, RELEASE_HEADERS
from waitscope.sources import queries
from waitscope.sources.workbooks import (
    Workbooks,
    decode_workbooks,
    read_workbooks,
    list_workbook_files,
)

HEADER = build_sheet_xml([RELEASE_HEADERS])
FILES = {
    "good (1)": build_workbook([row(), row(hospital="All Facilities")]),
    "header_only": build_workbook([]),
    "invalid": build_workbook([row(), row(quarter="Q5")]),
    "drifted": build_workbook([row()], ("NOTE", *reversed(RELEASE_HEADERS), "NOTE")),
    "renamed": build_workbook(
        [row()], [name.replace("HOSPITAL", "SITE") for name in RELEASE_HEADERS]
    ),
    "cut_off": build_workbook([row()])[:400],
    "broken_sheet": build_workbook_from_xml(
        build_sheet_xml([RELEASE_HEADERS, ["2023/24"]]) + "<row"
    ),
    "text": b"Upload failed",
    "empty": b"",
    "_underscore": build_workbook([row(hospital="Under")]),
}


@pytest.fixture
def folder(tmp_path) -> str:
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    (upload_dir / "notes.txt").write_text("not a workbook")
    for name, content in FILES.items():
        (upload_dir / f"{name}.xlsx").write_bytes(content)
    return str(upload_dir)


def index_by_file_name(report_df) -> dict[str, tuple]:
    return {
        record[0].rpartition("/")[2][:-5]: record[1:] for record in report_df.collect()
    }


def test_preserves_text_and_position_for_all_cell_types(spark, tmp_path):
    shared_strings_xml = (
        "<si><t>2023/24</t></si><si><t/></si>"
        '<si><r><t xml:space="preserve"> Hôtel </t></r><r><rPr><b/></rPr><t>&amp; Dieu</t></r>'
        "<rPh><t>hint</t></rPh></si>"
    )
    rows_xml = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c>'
        '<c r="D2" t="s"><v>2</v></c><c r="F2"/><c r="H2"><v>17.899999999999999</v></c></row>'
        '<row r="3"/><row r="4"><c r="AB4"><v>1</v></c></row>'
        '<row><c r="D5" t="inlineStr"><is><t>a_x000D_\nb</t></is></c><c><v>7</v></c></row>'
    )
    (tmp_path / "book.XLSX").write_bytes(
        build_workbook_from_xml(HEADER + rows_xml, shared_strings_xml)
    )
    result_df = read_workbooks(
        spark, str(tmp_path / "book.XLSX"), str(tmp_path / "reports")
    )
    assert values(result_df, "sheet_row", *RAW_COLUMNS) == [
        (
            2,
            "2023/24",
            None,
            None,
            " Hôtel & Dieu",
            None,
            None,
            None,
            "17.899999999999999",
            None,
        ),
        (5, None, None, None, "a\r\nb", "7", None, None, None, None),
    ]


def test_duplicate_header_uses_leftmost_column(spark, tmp_path):
    cells = [[*RELEASE_HEADERS, "HOSPITAL_NAME"], [*row().values(), "Other"]]
    (tmp_path / "book.xlsx").write_bytes(
        build_workbook_from_xml(build_sheet_xml(cells))
    )
    result_df = read_workbooks(spark, str(tmp_path), str(tmp_path / "reports"))
    assert values(result_df, HOSPITAL) == ["General"]


def test_skips_and_reports_malformed_workbooks(spark, folder, tmp_path):
    result_df = read_workbooks(spark, folder, str(tmp_path / "reports"))
    expected = [row(), row(hospital="All Facilities"), row(), row(quarter="Q5"), row()]
    expected.append(row(hospital="Under"))
    assert_same_rows(
        values(result_df, *RAW_COLUMNS), [tuple(record.values()) for record in expected]
    )

    skipped = index_by_file_name(
        spark.read.parquet(str(tmp_path / "reports/skipped_workbooks"))
    )
    assert skipped.pop("renamed") == ("bad_header", "missing HOSPITAL_NAME")
    assert {name: status for name, (status, _) in skipped.items()} == dict.fromkeys(
        ("cut_off", "broken_sheet", "text", "empty"), "unreadable"
    )


def test_reports_schema_check_and_load_status_for_every_workbook(spark, folder):
    workbooks = Workbooks(decode_workbooks(list_workbook_files(spark, folder)))
    checks = index_by_file_name(workbooks.schema_check())
    log = index_by_file_name(workbooks.load_log())
    assert set(checks) == set(log) == set(FILES)
    assert checks["good (1)"] == (True, 9, 2, "", "", False, True)
    assert checks["drifted"] == (True, 11, 1, "", "NOTE,NOTE", True, False)
    assert checks["renamed"] == (True, 9, 1, "HOSPITAL_NAME", "SITE_NAME", False, False)
    assert checks["text"] == (False, None, None, None, None, None, False)
    assert log["good (1)"] == ("loaded", 2, 1, 0, 1)
    assert log["header_only"] == ("loaded", 0, 0, 0, 0)
    assert log["invalid"] == ("invalid_rows", 2, 0, 1, 0)
    assert log["renamed"] == ("bad_header", None, None, None, 0)
    assert log["cut_off"] == ("unreadable", None, None, None, 0)


def test_schema_check_matches_reference_reader(spark, sample_tables):
    expected = []
    for workbook_id, sheet in sheets_by_workbook(sample_tables).items():
        if sheet is None:
            expected.append((workbook_id, False, None, None, None, None, None, False))
            continue
        headers = list(sheet.get(1, {}).values())
        known_headers = [
            name for name in dict.fromkeys(headers) if name in RELEASE_HEADERS
        ]
        expected.append(
            (
                *(workbook_id, True, len(headers), len(set(sheet) - {1})),
                ",".join(name for name in RELEASE_HEADERS if name not in headers),
                ",".join(name for name in headers if name not in RELEASE_HEADERS),
                known_headers != sorted(known_headers, key=RELEASE_HEADERS.index),
                headers == list(RELEASE_HEADERS),
            )
        )
    assert_same_rows(
        queries.workbook_schema_check(spark, sample_tables).collect(), expected
    )


def test_load_log_matches_reference_reader(spark, sample_tables):
    actual = queries.workbook_load_log(spark, sample_tables).collect()
    assert_same_rows(actual, expected_load_report(sample_tables))
