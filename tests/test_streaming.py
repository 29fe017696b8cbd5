"""Tests for the streaming jobs, which are stopped and restarted after each input batch."""

import re
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    FEED_START,
    RAW,
    REVISIONS,
    fact,
    frame,
    make_revision,
    row,
    values,
    build_workbook,
)
from waitscope import Settings
from waitscope.releases.revisions import clean_revisions
from waitscope.schema import HOSPITAL, RAW_SCHEMA, REVISION_SCHEMA, YEAR
from waitscope.sources.fact_table import read_fact
from waitscope.sources.workbooks import list_workbook_files
from waitscope.streaming import corrections, release_rows, workbook_ingest
from waitscope.streaming.batch_log import BatchLog
from waitscope.streaming.running import StreamTarget, read_landing_stream, await_queries


@pytest.fixture
def target(tmp_path) -> StreamTarget:
    return StreamTarget(str(tmp_path / "target"))


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def deliver(spark, landing, target):
    """Write each batch of rows to a landing file and run the job until it has caught up."""

    def run_batches(job, *batches: list[dict]) -> None:
        for rows in batches:
            is_revision_feed = "revision_id" in rows[0]
            arrow_schema, schema = (
                (REVISIONS, REVISION_SCHEMA) if is_revision_feed else (RAW, RAW_SCHEMA)
            )
            file_name = f"{len(list(landing.iterdir()))}.parquet"
            pq.write_table(
                pa.Table.from_pylist(rows, arrow_schema), landing / file_name
            )
            await_queries(job(read_landing_stream(spark, str(landing), schema), target))

    return run_batches


def test_stream_writes_each_row_once_and_preserves_duplicates(spark, deliver, target):
    deliver(
        release_rows.stream_clean_release,
        [row(2024), row(2024), row(quarter="Q5")],
        [row(2024), row(2009), row(hospital="All Facilities")],
    )
    assert sorted(values(read_fact(spark, target.table("fact")), YEAR)) == [
        2009,
        2024,
        2024,
        2024,
    ]
    assert values(spark.read.parquet(target.table("quarantine")), "reason") == [
        "bad_quarter"
    ]


def test_polling_job_stops_all_queries_when_one_fails(spark, landing, target):
    pq.write_table(
        pa.Table.from_pylist([row(quarter="Q5")], RAW), landing / "0.parquet"
    )
    stream_df = read_landing_stream(spark, str(landing), RAW_SCHEMA)
    polling_target = StreamTarget(target.root, interval="1 second")
    with pytest.raises(StreamingQueryException, match="invalid quarter"):
        await_queries(
            release_rows.stream_clean_release(
                stream_df, polling_target, Settings(strict=True)
            )
        )
    assert not spark.streams.active


def test_regional_wait_aggregates_persist_across_restarts(spark, deliver, target):
    def read_summary() -> list:
        waits_df = release_rows.current_regional_waits(spark, target)
        return values(waits_df, "total_completed", "weighted_avg_p50")

    deliver(
        release_rows.stream_regional_waits, [row(authority=None, p50=10), row(p50=None)]
    )
    assert read_summary() == [(10, 10.0)]
    deliver(release_rows.stream_regional_waits, [row(authority=None, p50=10.1)])
    assert read_summary() == [(20, 10.1)]


def test_late_upsert_does_not_restore_deleted_key(spark, deliver, target):
    job = corrections.stream_latest_revisions
    unrelated = make_revision(9, hour=0, hospital=None)
    deliver(
        job,
        [make_revision(2, hour=5, change="delete"), unrelated],
        [make_revision(1, hour=5), unrelated],
    )
    assert values(corrections.current_figures(spark, target), "revision_id") == [9]
    deliver(job, [make_revision(0, hour=6)])
    assert sorted(
        values(corrections.current_figures(spark, target), "revision_id")
    ) == [0, 9]


def test_replay_completes_failed_batch_without_rewriting_earlier_files(spark, target):
    first_batch, second_batch = (
        clean_revisions(
            frame(
                spark,
                [make_revision(revision_id, hour=1, hospital=revision_id)],
                REVISIONS,
            )
        )
        for revision_id in (1, 2)
    )
    corrections.upsert_revisions(first_batch, 0, target)
    table_path = Path(target.table("latest_revisions"))
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in table_path.rglob("*.parquet")
    }
    # Inject a failure so that the first attempt aborts mid-write.
    with pytest.raises(Exception, match="disk on fire"):
        failing_batch = second_batch.withColumn(
            "waiting", F.raise_error("disk on fire").cast("long")
        )
        corrections.upsert_revisions(failing_batch, 1, target)
    assert values(corrections.current_figures(spark, target), "revision_id") == [1]
    for _ in range(2):
        corrections.upsert_revisions(second_batch, 1, target)
    assert sorted(
        values(corrections.current_figures(spark, target), "revision_id")
    ) == [1, 2]
    assert mtimes_before == {path: path.stat().st_mtime_ns for path in mtimes_before}


def test_batch_log_reads_from_compacted_runs(spark, tmp_path):
    log = BatchLog(str(tmp_path), lambda df: df, fan_in=2)
    for batch_id in range(7):
        log.add(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert sorted(values(log.read(spark), "id")) == list(range(7))
    run_names = {Path(file).parent.name for file in log.read(spark).inputFiles()}
    assert run_names == {"0-3", "4-5", "6-6"}
    assert sorted(values(log.runs(spark, last=2), "id")) == [0, 1, 2]


def test_activity_counts_deduplicated_messages_by_utc_day(
    spark, deliver, target, options
):
    options({"spark.sql.session.timeZone": "Pacific/Auckland"})
    late_revision = make_revision(
        1, hour=23.9, delay_hours=24.1, year=2024, authority=" North"
    )
    deliver(
        corrections.stream_revision_activity,
        [late_revision, make_revision(2, hour=900, change="delete")],
        [
            late_revision,
            make_revision(3, hour=0, delay_hours=24, change=None, year=None),
        ],
    )
    daily_activity = (
        corrections.current_activity(spark, target).orderBy("window_start").toArrow()
    )
    assert [tuple(day.values()) for day in daily_activity.to_pylist()] == [
        (FEED_START, "North", 2, 0, 1, 0),
        (FEED_START + timedelta(days=37), "North", 1, 1, 0, 1),
    ]


def test_alerts_once_per_new_breach(spark, deliver, target):
    release = [
        row(p50=182, p90=None),
        row(hospital="Slow"),
        row(hospital="Slow", p50=200),
    ]
    published = corrections.store_waits_within_target(
        fact(spark, release), target.table("waits")
    )
    breach = make_revision(1, hour=1, p50=182.1, p90=400)
    deliver(
        partial(corrections.stream_breach_alerts, published=published),
        [
            breach,
            breach,
            make_revision(2, hour=2, p50=182),
            make_revision(3, 1, hospital="New", p50=300),
        ],
        [breach, make_revision(4, hour=1, hospital="Slow", p50=300)],
        [make_revision(5, hour=1, hospital="Slow", p90=365)],
    )
    alerts_df = spark.read.parquet(target.table("breach_alerts"))
    actual = values(alerts_df, "revision_id", "p50_breach", "p90_breach")
    assert sorted(actual) == [(1, True, False), (5, False, True)]


def test_published_waits_join_pushes_down_partition_and_bucket_filters(
    spark, target, options, capsys
):
    options({"spark.sql.maxMetadataStringLength": "1000"})
    release_df = fact(spark, [row(2022), row(2023)])
    published = corrections.store_waits_within_target(release_df, target.table("waits"))
    batch_df = clean_revisions(frame(spark, [make_revision(1, hour=1)], REVISIONS))
    corrections.join_published_waits(batch_df, published).explain()
    (scan,) = re.findall("FileScan.*", capsys.readouterr().out)
    assert (
        re.search(r"PartitionFilters: \[[^]]*= 20231", scan)
        and "EqualTo(bucket," in scan
    )


def test_deduplicates_workbooks_across_batches_and_replays(spark, landing, target):
    workbook_a = build_workbook([row(hospital="A")] * 2)
    workbook_b = build_workbook([row(hospital="B")])
    # The last file is intentionally not a valid workbook.
    for batch_id, contents in enumerate(
        [[workbook_a, workbook_a], [workbook_a, workbook_b, b"?"]]
    ):
        (landing / str(batch_id)).mkdir()
        for index, content in enumerate(contents):
            (landing / f"{batch_id}/upload ({index}).xlsx").write_bytes(content)
        await_queries(
            workbook_ingest.stream_workbook_ingest(spark, str(landing), target)
        )
    workbook_ingest.ingest_workbooks(
        list_workbook_files(spark, str(landing / "1")), 1, target
    )

    assert sorted(values(read_fact(spark, target.table("fact")), HOSPITAL)) == [
        "A",
        "A",
        "B",
    ]
    statuses = sorted(values(spark.read.parquet(target.table("ledger")), "status"))
    assert statuses == ["loaded", "loaded", "repeated", "repeated", "unreadable"]


def test_empty_and_underscore_prefixed_workbooks_are_recorded_once(
    spark, landing, target
):
    (landing / "_x.xlsx").write_bytes(build_workbook([row()]))
    (landing / "empty.xlsx").write_bytes(b"")
    for _ in range(2):
        await_queries(
            workbook_ingest.stream_workbook_ingest(spark, str(landing), target)
        )
    ledger = values(spark.read.parquet(target.table("ledger")), "path", "status")
    actual = sorted((Path(path).name, status) for path, status in ledger)
    assert actual == [("_x.xlsx", "loaded"), ("empty.xlsx", "unreadable")]
    assert read_fact(spark, target.table("fact")).count() == 1
