"""Tests for CSV ingestion, exports, manifests and output folders. Malformed input is synthetic."""

import csv
import hashlib
import io
import os
import random

import pytest

from tests.builders import fact, row, values
from tests.compare import assert_same_rows
from tests.plain_readers import parse_csv_rows
from waitscope.errors import UnsafeFolderError
from waitscope.schema import FACT_COLUMNS, HOSPITAL, RAW_COLUMNS, RELEASE_HEADERS
from waitscope.sources.interchange import read_export, write_export
from waitscope.sources.manifest import folder_manifest
from waitscope.sources.release_csv import BLOCK_BYTES, read_release_csvs

HEADER = ",".join(RELEASE_HEADERS)
PLAIN = "2023/24,Q1,North,General,Hip,10,10,50,100"
VALID_CSV_ROW = {
    "quoting": "\r\n".join(
        [
            f'\N{BYTE ORDER MARK}"{HEADER.replace(",", chr(34) + "," + chr(34))}"',
            *(
                f'2023/24,Q1,"a,""{n}""","x\n\ny\r\n,z","back\\", 7 ,"",,"\n"'
                for n in range(40)
            ),
            "",
            ",,,,,,,,",
            PLAIN,
        ]
    ),
    "malformed": f"\n\n{HEADER}\n{PLAIN},extra\n{PLAIN[:-4]}\n{PLAIN}\n{PLAIN}\n",
    "drifted (2)": f"NOTE,{','.join(reversed(RELEASE_HEADERS))}\nn,9,8,7,6,é,4,3,2,1\n",
    "renamed": f"{HEADER.lower()}\n{PLAIN}\n",
    "header_only": HEADER,
}
EDGE_CASE_LABELS = [
    'a,"b"',
    "it's",
    "back\\",
    '\\"',
    "x\ny",
    "x\r\ny",
    "x\ry",
    "ə",
    "",
    None,
    "null",
]


def read_folder(spark, tmp_path, file_contents, block_bytes):
    source_dir = tmp_path / "csv"
    source_dir.mkdir()
    for name, text in file_contents.items():
        (source_dir / f"{name}.csv").write_bytes(text.encode())
    return read_release_csvs(
        spark, str(source_dir), str(tmp_path / "reports"), block_bytes
    )


def skipped(spark, tmp_path) -> dict[str, str]:
    report_df = spark.read.parquet(str(tmp_path / "reports/skipped_csvs"))
    return {
        os.path.basename(path): reason
        for path, reason in values(report_df, "path", "reason")
    }


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 256, 1])
def test_csv_parsing_is_independent_of_block_size(spark, tmp_path, block_bytes):
    raw_df = read_folder(spark, tmp_path, VALID_CSV_ROW, block_bytes)
    expected = [
        record for text in VALID_CSV_ROW.values() for record in parse_csv_rows(text)
    ]
    assert len(expected) == 45
    assert_same_rows(values(raw_df, *RAW_COLUMNS), expected)

    malformed_df = spark.read.parquet(str(tmp_path / "reports/malformed_records"))
    assert sorted(values(malformed_df, "record")) == [PLAIN[:-4], f"{PLAIN},extra"]
    assert skipped(spark, tmp_path) == {"renamed.csv": f"missing {HEADER}"}


def test_random_fields_round_trip_across_block_boundaries(spark, tmp_path):
    rng, buffer = random.Random(0), io.StringIO()
    records = [
        ["".join(rng.choices('",\r\né', k=rng.randint(1, 4))) for _ in RAW_COLUMNS]
        for _ in range(300)
    ]
    csv.writer(buffer).writerows([RELEASE_HEADERS, *records])
    raw_df = read_folder(spark, tmp_path, {"random": buffer.getvalue()}, 7)
    assert_same_rows(values(raw_df, *RAW_COLUMNS), records)


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 50])
def test_reads_hidden_files_and_reports_skipped_files(spark, tmp_path, block_bytes):
    file_contents = {
        "unclosed": f'{HEADER}\n2023/24,"Q1\n{PLAIN}',
        "strays": "\n".join([HEADER, '5" nail', *[PLAIN] * 50, '6" nail']),
        "blank": "\n\r\n\n",
        "empty": "",
        "_underscore": f"{HEADER}\n{PLAIN}",
        ".dot": f"{HEADER}\n{PLAIN}",
    }
    paths = values(read_folder(spark, tmp_path, file_contents, block_bytes), "path")
    assert sorted(map(os.path.basename, paths)) == [".dot.csv", "_underscore.csv"]
    assert skipped(spark, tmp_path) == {
        **dict.fromkeys(["unclosed.csv", "strays.csv"], "broken quoting"),
        **dict.fromkeys(["blank.csv", "empty.csv"], "no records"),
    }


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 10_000])
def test_large_multiline_record_parses_as_one_row(spark, tmp_path, block_bytes):
    multiline_name = "\n".join([PLAIN] * 30_000)
    text = "\n".join([HEADER, PLAIN.replace("General", f'"{multiline_name}"'), PLAIN])
    raw_df = read_folder(spark, tmp_path, {"long": text}, block_bytes)
    assert sorted(values(raw_df, HOSPITAL)) == [multiline_name, "General"]


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    export_dir = tmp_path / "not/yet/there"
    rows = [
        row(hospital=label, waiting="<5", completed=0, p90=None)
        for label in EDGE_CASE_LABELS
    ]
    cleaned_df = fact(spark, rows * 2)
    write_export(fact(spark, [row(year=2010)]), str(export_dir))
    write_export(cleaned_df, str(export_dir))
    assert_same_rows(
        read_export(spark, str(export_dir)).collect(), cleaned_df.collect()
    )

    labels = []
    for part_file in export_dir.glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as file:
            reader = csv.DictReader(file, strict=True)
            assert tuple(reader.fieldnames) == FACT_COLUMNS
            labels += [record[HOSPITAL] for record in reader]
    assert sorted(labels) == sorted(label or "" for label in EDGE_CASE_LABELS * 2)


def test_export_can_be_read_with_inferred_schema(spark, tmp_path):
    cleaned_df = fact(spark, [row(), row(waiting="<5")])
    write_export(cleaned_df, str(tmp_path))
    assert_same_rows(
        read_export(spark, str(tmp_path), schema=None).collect(), cleaned_df.collect()
    )


def test_export_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("keep me")
    with pytest.raises(UnsafeFolderError):
        write_export(fact(spark, [row()]), str(tmp_path))
    assert (tmp_path / "part-0.csv").read_text() == "keep me"


def test_manifest_links_duplicates_to_earliest_file(spark, tmp_path):
    for name, content, mtime in (
        ("a.csv", b"x", 200),
        ("b.csv", b"x", 100),
        ("c.xlsx", b"x", 50),
    ):
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (mtime, mtime))
    manifest_df = folder_manifest(spark, str(tmp_path)).orderBy("file_name")
    assert values(manifest_df, "copy_of") == [f"file:{tmp_path}/b.csv", None, None]
    assert set(values(manifest_df, "size_bytes", "sha256")) == {
        (1, hashlib.sha256(b"x").hexdigest())
    }


def test_manifest_includes_empty_files_and_special_filenames(spark, tmp_path):
    sizes = {"empty.xlsx": 0, "_x.xlsx": 1, ".y 100%.csv": 2}
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(b"x" * size)
    assert (
        dict(values(folder_manifest(spark, str(tmp_path)), "file_name", "size_bytes"))
        == sizes
    )
