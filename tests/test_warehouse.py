"""Tests for warehouse builds, refreshes, recovery and corrections."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    REVISIONS,
    fact,
    frame,
    make_revision,
    row,
    values,
    build_workbook,
)
from waitscope import Settings
from waitscope.errors import (
    IncompleteLoadError,
    InvalidRowsError,
    MissingColumnsError,
    UnsafeFolderError,
)
from waitscope.plans import build
from waitscope.plans.build import LoadCounts, build_from_workbooks, publish_release
from waitscope.plans.corrections import merge_revisions, reload_year
from waitscope.plans.refresh import archive_release, refresh_warehouse
from waitscope.plans.resume import resume_load
from waitscope.plans.warehouse import Warehouse
from waitscope.schema import HOSPITAL, PERIOD, YEAR
from waitscope.sources.fact_table import read_fact, write_fact
from waitscope.sources.interchange import read_export, write_export

RELEASE = [row(2022), row(2023), row(2023), row(2024)]


@pytest.fixture
def warehouse(tmp_path) -> Warehouse:
    return Warehouse(str(tmp_path / "warehouse"))


def stored(spark, warehouse: Warehouse, *columns: str) -> list:
    return sorted(values(read_fact(spark, warehouse.fact), *columns))


def list_partition_files(warehouse: Warehouse, year: int | str = "*") -> set[Path]:
    return set(Path(warehouse.fact).glob(f"{YEAR}={year}/*.parquet"))


def test_publish_returns_counts_quarantines_invalid_rows_and_registers_views(
    spark, warehouse
):
    raw_df = frame(spark, [*RELEASE, row(hospital="Total"), row(quarter="Q5")])
    settings = Settings(all_hospitals="Total", baseline_year=2022)
    assert publish_release(raw_df, warehouse, settings) == LoadCounts(6, 4, 4)
    assert values(spark.read.parquet(warehouse.quarantine), "reason") == ["bad_quarter"]
    assert read_export(spark, warehouse.export).count() == 4
    assert values(spark.table("view_covid_recovery"), "waiting_vs_baseline_pct") == [
        0,
        100,
        0,
    ]


def test_rejected_release_leaves_table_unchanged(spark, warehouse):
    write_fact(fact(spark, RELEASE), warehouse.fact)
    files_before = list_partition_files(warehouse)
    with pytest.raises(MissingColumnsError):
        publish_release(frame(spark, RELEASE).drop("waiting"), warehouse)
    with pytest.raises(InvalidRowsError):
        publish_release(
            frame(spark, [row(waiting=5.5)]), warehouse, Settings(strict=True)
        )
    assert list_partition_files(warehouse) == files_before


def test_load_fails_when_written_table_is_missing_rows(spark, warehouse, monkeypatch):
    def write_without_last_year(df, folder):
        return write_fact(df.filter(F.col(YEAR) != 2024), folder)

    monkeypatch.setattr(build, "write_fact", write_without_last_year)
    with pytest.raises(IncompleteLoadError):
        publish_release(frame(spark, RELEASE), warehouse)
    with pytest.raises(IncompleteLoadError):
        resume_load(spark, warehouse)
    assert not list_partition_files(warehouse)


def make_failing_writer(write):
    """Wrap a writer so that its tasks raise an injected error on rows from the last year."""
    failing_col = F.when(F.col(YEAR) == 2024, F.raise_error("disk on fire")).otherwise(
        F.col("waiting")
    )
    return lambda df, folder: write(df.withColumn("waiting", failing_col), folder)


@pytest.mark.parametrize("step", ["write_fact", "write_export"])
def test_partial_write_preserves_previous_release(spark, warehouse, monkeypatch, step):
    publish_release(frame(spark, [row(2010)]), warehouse)
    monkeypatch.setattr(build, step, make_failing_writer(getattr(build, step)))
    with pytest.raises(Exception, match="disk on fire"):
        publish_release(frame(spark, RELEASE), warehouse)
    assert stored(spark, warehouse, YEAR) == [2010]
    assert values(read_export(spark, warehouse.export), YEAR) == [2010]
    assert values(spark.table("view_covid_recovery"), YEAR) == [2010]


@pytest.mark.parametrize("step", ["write_fact", "write_export"])
def test_resume_completes_failed_initial_load(
    spark, warehouse, tmp_path, monkeypatch, step
):
    (tmp_path / "release.xlsx").write_bytes(build_workbook(RELEASE))
    monkeypatch.setattr(build, step, make_failing_writer(getattr(build, step)))
    with pytest.raises(Exception, match="disk on fire"):
        if step == "write_fact":
            build_from_workbooks(spark, str(tmp_path), warehouse)
        else:
            publish_release(frame(spark, RELEASE), warehouse)
    assert set(values(resume_load(spark, warehouse), "status")) == {"PASS"}
    assert stored(spark, warehouse, YEAR) == [2022, 2023, 2023, 2024]
    assert read_export(spark, warehouse.export).count() == 4
    assert spark.read.parquet(warehouse.published.validation).count() == 8


def test_each_workbook_is_loaded_atomically(spark, warehouse, tmp_path):
    labels = ['a,"b"\nc', " ", None]
    valid_xlsx = build_workbook(
        [row(hospital=label) for label in (*labels, "All Facilities")]
    )
    # The last file is intentionally not a valid workbook.
    files = {
        "good": valid_xlsx,
        "copy": valid_xlsx,
        "bad": build_workbook([row(), row(year="FY23")]),
        "junk": b"?",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / f"in/{name}.xlsx").write_bytes(content)
    write_fact(fact(spark, RELEASE), warehouse.fact)

    assert build_from_workbooks(spark, str(tmp_path / "in"), warehouse) == LoadCounts(
        10, 6, 6
    )
    hospital_names = values(spark.table("fact_surgical_waits"), HOSPITAL)
    assert sorted(hospital_names, key=str) == ["", "", None, None, labels[0], labels[0]]
    statuses = values(
        spark.read.parquet(warehouse.report("workbook_load_log")), "status"
    )
    assert sorted(statuses) == ["invalid_rows", "loaded", "loaded", "unreadable"]


def test_refresh_overwrites_all_partitions_and_reports_changes(
    spark, warehouse, options
):
    options({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    publish_release(archive_release(frame(spark, RELEASE), warehouse, "old"), warehouse)
    new_df = frame(spark, [row(2023, hospital="All Sites"), row(2025)])
    with pytest.raises(MissingColumnsError):
        refresh_warehouse(new_df.drop("quarter"), warehouse, "new", "old")
    assert not Path(warehouse.release("new")).exists()
    with pytest.raises(UnsafeFolderError):
        refresh_warehouse(new_df, warehouse, "old", "old")

    reports = refresh_warehouse(new_df, warehouse, "new", "old")
    assert values(spark.table("view_covid_recovery"), YEAR) == [2023, 2025]
    assert spark.read.parquet(warehouse.release("old")).count() == len(RELEASE)
    assert values(reports["category_drift"], "label", "possible_subtotal") == [
        ("All Sites", True)
    ]
    assert (
        dict(values(reports["release_metrics"], "metric", "delta"))["total_rows"] == -2
    )
    assert (
        dict(values(reports["validation"], "check_name", "status"))["row_count"]
        == "PASS"
    )
    changes = values(reports["period_changes"], PERIOD, "rows_before", "rows_after")
    assert sorted(changes) == [
        (20221, 1, 0),
        (20231, 2, 1),
        (20241, 1, 0),
        (20251, 0, 1),
    ]


@pytest.mark.parametrize(
    "loaded",
    [
        pytest.param(None, id="never started"),
        pytest.param(RELEASE[:2], id="stopped inside a year"),
        pytest.param(
            [{**record, "waiting": "99"} for record in RELEASE],
            id="older table of equal size",
        ),
    ],
)
def test_resume_rebuilds_incomplete_table(spark, warehouse, loaded):
    write_export(fact(spark, RELEASE), warehouse.export)
    if loaded:
        write_fact(fact(spark, loaded), warehouse.fact)
    report = values(
        resume_load(spark, warehouse), YEAR, "stored_rows", "total_waiting", "status"
    )
    assert sorted(report) == [
        (2022, 1, 10, "PASS"),
        (2023, 2, 20, "PASS"),
        (2024, 1, 10, "PASS"),
    ]
    assert spark.table("fact_surgical_waits").count() == len(RELEASE)


def test_resume_requires_finished_export_and_does_not_rewrite_complete_table(
    spark, warehouse
):
    write_fact(fact(spark, RELEASE), warehouse.fact)
    files_before = list_partition_files(warehouse)
    with pytest.raises(IncompleteLoadError):
        resume_load(spark, warehouse)
    write_export(fact(spark, RELEASE), warehouse.export)
    resume_load(spark, warehouse)
    assert list_partition_files(warehouse) == files_before


def test_reload_year_overwrites_or_clears_only_target_partition(spark, warehouse):
    write_fact(fact(spark, RELEASE), warehouse.fact)
    other_year_files = list_partition_files(warehouse, 2023)
    reload_year(
        frame(spark, [row(2023, waiting=1), row(2024, waiting=7)]), warehouse, 2024
    )
    assert stored(spark, warehouse, YEAR, "waiting")[1:] == [
        (2023, 10),
        (2023, 10),
        (2024, 7),
    ]
    reload_year(frame(spark, [row(2023)]), warehouse, 2024)
    assert stored(spark, warehouse, YEAR) == [2022, 2023, 2023]
    assert list_partition_files(warehouse, 2023) == other_year_files


def test_merge_applies_latest_revision_per_key_idempotently(spark, warehouse):
    write_fact(fact(spark, RELEASE), warehouse.fact)
    unchanged_files = list_partition_files(warehouse, 2022)
    revisions = [
        make_revision(9, hour=1, year=2023, waiting=1),
        make_revision(2, hour=5, year=2023, waiting=2),
        *[make_revision(3, hour=5, year=2023, waiting=3)] * 2,
        make_revision(4, hour=1, year=2024, change="delete"),
        make_revision(5, hour=1, year=2025, authority=None, waiting="<5"),
        make_revision(6, hour=9, year=2022, change="purge"),
        make_revision(7, hour=9, year=2022, quarter="Q7"),
        make_revision(8, hour=9, year=2022, hospital="All Facilities"),
    ]
    for _ in range(2):
        merged_df = merge_revisions(frame(spark, revisions, REVISIONS), warehouse)
        rows = sorted(values(merged_df, YEAR, "waiting", "revision_id"))
        assert rows == [(2022, 10, None), (2023, 3, 3), (2025, None, 5)]
    assert list_partition_files(warehouse, 2022) == unchanged_files
    rejected_df = spark.read.parquet(warehouse.report("unusable_revisions")).orderBy(
        "revision_id"
    )
    assert values(rejected_df, "reason") == [
        "bad_change_type",
        "bad_quarter",
        "subtotal",
    ]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_incremental_merges_are_order_independent_and_persist_after_rebuild(
    spark, warehouse, order
):
    publish_release(frame(spark, RELEASE), warehouse)
    batches = [
        [
            make_revision(1, hour=1, year=2023, waiting=1),
            make_revision(2, hour=1, year=2024, waiting=2),
        ],
        [
            make_revision(3, hour=2, year=2023, waiting=3),
            make_revision(4, hour=2, year=2022, change="delete"),
        ],
        [
            make_revision(5, hour=3, year=2024, change="delete"),
            make_revision(6, hour=3, year=2022, waiting=6),
        ],
    ]
    for index in order:
        merge_revisions(frame(spark, batches[index], REVISIONS), warehouse)
    expected = [(2022, 6), (2023, 3)]
    assert values(spark.table("view_covid_recovery"), YEAR, "total_waiting") == expected

    merged_files = list_partition_files(warehouse)
    resume_load(spark, warehouse)
    assert list_partition_files(warehouse) == merged_files
    write_fact(fact(spark, [row(2010)]), warehouse.fact)
    resume_load(spark, warehouse)
    assert stored(spark, warehouse, YEAR, "waiting") == expected


def test_reload_year_preserves_corrections_and_refreshes_views(spark, warehouse):
    write_fact(fact(spark, RELEASE), warehouse.fact)
    merge_revisions(
        frame(spark, [make_revision(1, hour=1, year=2024, waiting=1)], REVISIONS),
        warehouse,
    )
    reload_year(
        frame(spark, [row(2024), row(2024, hospital="New", waiting=70)]),
        warehouse,
        2024,
    )
    assert values(spark.table("view_covid_recovery"), "total_waiting") == [10, 20, 71]
