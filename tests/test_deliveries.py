"""Tests for ingesting release file deliveries via the CLI. All file corruption is synthetic."""

import io
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import row, values, build_workbook
from waitscope import Settings
from waitscope.cli import main
from waitscope.errors import BadFilesError
from waitscope.plans.delivery import deliver_release, delivery_log
from waitscope.plans.warehouse import Warehouse
from waitscope.schema import HOSPITAL, RELEASE_HEADERS

FIRST_RELEASE = [
    row(hospital="A", p50=None),
    row(hospital="B", p50=None),
    row(hospital="C"),
]
RENAMED_HEADERS = [name.replace("WAITING", "QUEUED") for name in RELEASE_HEADERS]


def build_csv(rows: list[dict], headers=RELEASE_HEADERS) -> bytes:
    records = [
        [raw_row.get(header.lower()) or "" for header in headers] for raw_row in rows
    ]
    return "\n".join(map(",".join, [headers, *records])).encode()


def build_parquet(rows: list[dict], headers=RELEASE_HEADERS) -> bytes:
    buffer = io.BytesIO()
    schema = pa.schema({name.lower(): pa.string() for name in headers})
    pq.write_table(pa.Table.from_pylist(rows, schema), buffer)
    return buffer.getvalue()


def write_delivery_folder(parent: Path, files: dict[str, bytes]) -> str:
    folder = parent / f"delivery {len(list(parent.iterdir()))}"
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> Warehouse:
    root = tmp_path_factory.mktemp("published")
    warehouse = Warehouse(str(root / "warehouse"))
    deliver_release(
        spark,
        write_delivery_folder(root, {"first.csv": build_csv(FIRST_RELEASE)}),
        warehouse,
    )
    return warehouse


BAD_DELIVERIES = {
    "renamed column in CSV": {"a.csv": build_csv(FIRST_RELEASE, RENAMED_HEADERS)},
    "renamed column in a workbook": {
        "a.xlsx": build_workbook(FIRST_RELEASE, RENAMED_HEADERS)
    },
    "cut off workbook": {"a.xlsx": build_workbook(FIRST_RELEASE)[:400]},
    "an empty workbook among good ones": {
        "a.xlsx": build_workbook(FIRST_RELEASE),
        "b.xlsx": b"",
    },
    "broken quoting among good CSV": {
        "a.csv": build_csv(FIRST_RELEASE),
        "b.csv": build_csv(FIRST_RELEASE) + b'"',
    },
    "one Parquet file without a column": {
        "a.parquet": build_parquet(FIRST_RELEASE),
        "b.parquet": build_parquet(FIRST_RELEASE, RENAMED_HEADERS),
    },
    "no release file": {"notes.txt": b"to follow"},
}


@pytest.mark.parametrize("fault", BAD_DELIVERIES)
def test_invalid_delivery_fails_without_modifying_published_data(
    spark, published, tmp_path, capsys, fault
):
    def get_mtimes() -> dict[Path, int]:
        return {
            path: path.stat().st_mtime_ns
            for path in Path(published.root).glob("loads/**/*")
        }

    mtimes_before = get_mtimes()
    files = BAD_DELIVERIES[fault]
    assert (
        main(
            [
                "refresh",
                write_delivery_folder(tmp_path, files),
                "--warehouse",
                published.root,
            ]
        )
        == 1
    )
    assert "file_checks" in capsys.readouterr().err
    assert get_mtimes() == mtimes_before and published.open(spark).count() == len(
        FIRST_RELEASE
    )

    latest_run = delivery_log(spark, published).orderBy("run_number").collect()[-1]
    assert latest_run[1:10] == (
        "refused",
        int(fault != "no release file"),
        3,
        2,
        *[None] * 5,
    )
    manifest_df = spark.read.parquet(
        f"{published.root}/runs/{latest_run.run_number}/manifest"
    )
    assert sorted(values(manifest_df, "file_name")) == sorted(files)


def test_each_run_is_logged_and_compared_with_last_published_run(spark, tmp_path):
    warehouse = Warehouse(str(tmp_path / "warehouse"))
    deliver_release(
        spark,
        write_delivery_folder(tmp_path, {"a.parquet": build_parquet(FIRST_RELEASE)}),
        warehouse,
    )
    mixed_format_files = {
        "a.csv": build_csv(
            [row(hospital="A", p50=None, completed=7)], RELEASE_HEADERS[::-1]
        ),
        "_b.xlsx": build_workbook([row(hospital="D", p50=None), row(quarter="Q5")]),
        "c.parquet": build_parquet([row(hospital="B")]),
    }
    with pytest.raises(
        BadFilesError, match="1 of 3 files .*_b.xlsx: invalid quarter 'Q5'"
    ):
        deliver_release(
            spark,
            write_delivery_folder(tmp_path, mixed_format_files),
            warehouse,
            Settings(strict=True),
        )
    reports = deliver_release(
        spark, write_delivery_folder(tmp_path, mixed_format_files), warehouse
    )

    assert sorted(delivery_log(spark, warehouse).collect()) == [
        (1, "published", 0, 3, 2, 2, 0, 0, 2, 1, "run-1"),
        (2, "refused", 1, 3, 2, *[None] * 5, "run-2"),
        (3, "published", 0, 3, 2, 1, 1, 1, 2, 1, "run-3"),
    ]
    assert sorted(values(spark.table("fact_surgical_waits"), HOSPITAL)) == [
        "A",
        "B",
        "D",
    ]
    assert values(reports["schema_check"].orderBy("path"), "reordered") == [
        False,
        True,
        False,
    ]
    assert values(reports["profile_drift"].filter("metric = 'row_count'"), "delta") == [
        1
    ]
    assert Path(warehouse.root, "runs/1/files/a.parquet").read_bytes() == build_parquet(
        FIRST_RELEASE
    )
