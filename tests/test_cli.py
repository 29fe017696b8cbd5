"""End-to-end tests of the quarterly workflow through the CLI."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import RAW, REVISIONS, make_revision, row, values, build_workbook
from waitscope.cli import main
from waitscope.schema import RELEASE_HEADERS


def run(*args) -> int:
    return main([str(arg) for arg in args])


@pytest.fixture
def stored(spark, tmp_path_factory):
    """Return a helper that runs a command with ``--output`` and reads one column of the result."""

    def run_and_read(column: str, *args) -> list:
        output_path = tmp_path_factory.mktemp("command") / "output"
        assert run(*args, "--output", output_path) == 0
        return values(spark.read.parquet(str(output_path)), column)

    return run_and_read


def test_publish_refresh_merge_and_query(spark, tmp_path, capsys, stored):
    (tmp_path / "q1.xlsx").write_bytes(build_workbook([row()]))
    lines = [RELEASE_HEADERS, row().values(), row(quarter="Q2", waiting=30).values()]
    (tmp_path / "q2.csv").write_text("\n".join(map(",".join, lines)))
    (tmp_path / "feed").mkdir()
    revisions = pa.Table.from_pylist(
        [make_revision(1, hour=1, waiting=20, p50=190)], REVISIONS
    )
    pq.write_table(revisions, tmp_path / "feed/0.parquet")
    (tmp_path / "settings.toml").write_text(
        "baseline_year = 2023\ndisrupted_years = [2019]\n"
    )
    common_args = (
        "--warehouse",
        tmp_path / "warehouse",
        "--settings",
        tmp_path / "settings.toml",
    )

    assert run("publish", tmp_path / "q1.xlsx", "--name", "q1", *common_args) == 0
    assert (
        run(
            "refresh",
            tmp_path / "q2.csv",
            "--format=csv",
            "--name=q2",
            "--prior=q1",
            *common_args,
        )
        == 0
    )
    assert "row_count" in capsys.readouterr().out
    assert (
        run(
            "alerts",
            "--landing",
            tmp_path / "feed",
            "--target",
            tmp_path / "watch",
            *common_args,
        )
        == 0
    )
    assert values(
        spark.read.parquet(str(tmp_path / "watch/breach_alerts")), "revision_id"
    ) == [1]
    assert run("merge", tmp_path / "feed", *common_args) == 0

    recovery_args = (
        "waiting_vs_baseline_pct",
        "sql",
        "SELECT * FROM view_covid_recovery",
        *common_args,
    )
    assert sorted(stored(*recovery_args)) == [-20, 20]
    assert stored(*recovery_args, "--year=2022") == []
    assert stored("release_name", "log", *common_args[:2]) == ["q1", "q2"]
    assert stored("total_waiting", "report", "headline_kpis", *common_args) == [50]


def test_manifest_build_reload_and_resume(tmp_path, stored):
    uploads_dir = tmp_path / "uploads"
    uploads_dir.mkdir()
    (uploads_dir / "a.xlsx").write_bytes(build_workbook([row(2023), row(2024)]))
    pq.write_table(
        pa.Table.from_pylist([row(2024, waiting=7)], RAW), tmp_path / "new.parquet"
    )
    common_args = ("--warehouse", tmp_path / "warehouse")

    assert stored("file_name", "manifest", uploads_dir) == ["a.xlsx"]
    assert run("build", uploads_dir, *common_args) == 0
    reload_args = ("reload-year", tmp_path / "new.parquet", 2024, "--format=parquet")
    assert sorted(stored("total_waiting", *reload_args, *common_args)) == [7, 10]
    assert sorted(stored("total_waiting", "resume", *common_args)) == [7, 10]


def test_existing_output_is_not_overwritten(spark, tmp_path, capsys):
    (tmp_path / "a.xlsx").write_bytes(build_workbook([row()]))
    command = ("manifest", tmp_path / "a.xlsx", "--output", tmp_path / "output")
    assert run(*command) == 0
    files = set((tmp_path / "output").iterdir())
    assert run(*command) == 1
    assert "exists already" in capsys.readouterr().err
    assert set((tmp_path / "output").iterdir()) == files


def test_stream_stops_after_processing_available_data(spark, tmp_path):
    (tmp_path / "in").mkdir()
    pq.write_table(pa.Table.from_pylist([row()], RAW), tmp_path / "in/0.parquet")
    path_args = ("--landing", tmp_path / "in", "--target", tmp_path / "out")
    assert run("stream", "clean-release", *path_args, "--partitions", 2) == 0
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.read.parquet(str(tmp_path / "out/fact")).count() == 1


def test_current_command_reads_latest_stream_results(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    for index, wait in enumerate((10, 23)):
        pq.write_table(
            pa.Table.from_pylist([row(p50=wait)], RAW), tmp_path / f"in/{index}.parquet"
        )
    job_args = ("regional-waits", "--target", tmp_path / "out")
    assert (
        run("stream", *job_args, "--landing", tmp_path / "in", "--batch-bytes=1") == 0
    )
    assert len(list((tmp_path / "out/regional_waits").glob("*/_SUCCESS"))) == 2
    assert run("current", *job_args) == 0
    assert "16.5" in capsys.readouterr().out


def test_rejected_job_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert run("resume", "--warehouse", tmp_path) == 1
    assert "no finished export" in capsys.readouterr().err


def test_queries_are_listed_and_run_by_name(spark, odd_tables, capsys):
    assert run("list") == 0
    assert "null_profile" in capsys.readouterr().out
    assert run("query", "null_profile", "--tables", odd_tables) == 0
    assert "blank_count" in capsys.readouterr().out
