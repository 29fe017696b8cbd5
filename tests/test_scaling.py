"""Test that task memory, shuffle volume and output files stay small as releases grow."""

import gzip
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
from tests.workload import (
    LARGE_RELEASE_ROWS,
    write_large_releases,
    low_parallelism_session,
    run_with_low_parallelism,
    measure_shuffle_tasks,
    max_shuffle_rows,
    track_max_open_files,
    max_stage_tasks,
)
from waitscope.analyses.dashboard import hospital_scorecard
from waitscope.analyses.queries import queue_flow, wait_spikes
from waitscope.operators.shuffles import run_with_scaled_shuffle_partitions
from waitscope.plans import build
from waitscope.plans.build import publish_release
from waitscope.plans.corrections import reload_year
from waitscope.plans.warehouse import Warehouse
from waitscope.quality.validation import validate_fact
from waitscope.releases.queries import release_changes, restatement_by_period
from waitscope.releases.revisions import (
    apply_revisions,
    latest_revisions,
    clean_revisions,
)
from waitscope.schema import FACT_COLUMNS, HOSPITAL, RAW_SCHEMA, YEAR
from waitscope.sources.fact_table import read_fact, write_fact
from waitscope.sources.interchange import read_export
from waitscope.sources.splits import create_small_split_session
from waitscope.sources.tables import read_current_fact, current_release
from waitscope.streaming.corrections import (
    store_waits_within_target,
    join_published_waits,
)
from waitscope.streaming.release_rows import stream_clean_release
from waitscope.streaming.running import StreamTarget, read_landing_stream, await_queries
from waitscope.streaming.workbook_ingest import stream_workbook_ingest


def test_load_writes_export_as_compressed_csv(spark, tmp_path):
    warehouse = Warehouse(str(tmp_path))
    publish_release(frame(spark, [row(hospital="Hôtel")] * 500).coalesce(1), warehouse)
    (file,) = Path(warehouse.export).glob("part-*")
    text = gzip.decompress(file.read_bytes()).decode()
    assert text.startswith(",".join(FACT_COLUMNS) + "\n2023/24,Q1,North,Hôtel,Hip,")
    assert file.stat().st_size * 5 < len(text)
    assert values(read_export(spark, warehouse.export), HOSPITAL) == ["Hôtel"] * 500


def test_stored_outlier_view_shuffles_table_once(
    spark, tmp_path, options, many_partitions
):
    publish_release(frame(spark, [row()]), Warehouse(str(tmp_path), "shared_shuffle"))
    options({"spark.sql.adaptive.enabled": "false"})
    for columns in ("*", "sum(total_waiting)", "max(z_score_p50)"):
        plan = spark.sql(
            f"EXPLAIN SELECT {columns} FROM shared_shuffle.view_hospital_outliers"
        )
        assert plan.first()[0].count("FileScan") == 1


def test_small_split_session_inherits_config_and_smaller_split_size(spark, options):
    options(
        {"spark.sql.files.maxPartitionBytes": "2m", "spark.sql.shuffle.partitions": "3"}
    )
    session = create_small_split_session(spark)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == str(2 << 20)
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"


def test_publish_release_writes_fact_without_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_write(df, folder):
        df.explain()
        return write_fact(df, folder)

    monkeypatch.setattr(build, "write_fact", explain_and_write)
    counts = publish_release(
        frame(spark, [row(2022), row(2023)]), Warehouse(str(tmp_path))
    )
    plan = capsys.readouterr().out
    assert (
        counts.loaded_rows == 2 and "Physical Plan" in plan and "Exchange" not in plan
    )


@pytest.fixture(scope="module")
def bulky(tmp_path_factory) -> str:
    return write_large_releases(tmp_path_factory.mktemp("bulky"))


def test_restatement_by_period_reads_small_splits(spark, bulky):
    (period,), num_tasks = run_with_low_parallelism(
        spark, lambda session: restatement_by_period(session, bulky)
    )
    assert period.revised_keys == period.net_waiting_change == LARGE_RELEASE_ROWS
    assert num_tasks >= 6


def test_small_split_read_leaves_session_unchanged(spark, bulky):
    original_conf = spark.conf.getAll
    release_df = current_release(spark, bulky)
    assert release_df.sparkSession is spark and release_df.count() == LARGE_RELEASE_ROWS
    assert spark.conf.getAll == original_conf
    assert spark.sql("SHOW VIEWS IN global_temp LIKE 'waitscope*'").isEmpty()
    release_df.createOrReplaceTempView("bulky_release")
    assert spark.table("bulky_release").count() == LARGE_RELEASE_ROWS


def test_validation_shuffles_one_row_per_series_and_year(spark):
    rows = [
        row(quarter=f"Q{q}", hospital=n)
        for n in range(50)
        for q in (1, 2, 2, 3, 4, 4, 4)
    ]
    checks = validate_fact(
        fact(spark, rows).repartition(2, F.length(HOSPITAL)).cache(), len(rows)
    )
    assert dict(values(checks, "check_name", "observed"))["duplicate_keys"] == 100
    assert max_shuffle_rows(checks) == 50
    spark.catalog.clearCache()


def test_validation_distinguishes_nonstandard_quarter_labels(spark):
    labels = ["Q1", "Q2", "Q2", "Q5", "Q6", "Q6", "", None, None]
    fact_df = fact(spark, [row(hospital=label) for label in labels])
    checks = validate_fact(
        fact_df.withColumns({"quarter": F.col(HOSPITAL), HOSPITAL: F.lit("A")}), 9
    )
    observed = dict(values(checks, "check_name", "observed"))
    assert (observed["row_count"], observed["duplicate_keys"]) == (9, 3)


def test_release_changes_reads_small_splits(spark, bulky):
    changes, num_tasks = run_with_low_parallelism(
        spark, lambda session: release_changes(session, bulky)
    )
    assert [(r.change, r.new_waiting) for r in changes] == [
        ("revised", 11)
    ] * LARGE_RELEASE_ROWS
    assert num_tasks >= 6


def test_release_changes_scales_shuffle_partitions_to_input(spark, bulky):
    changes, task_counts = measure_shuffle_tasks(
        spark, lambda session: release_changes(session, bulky)
    )
    actual = [(r.change, r.prior_waiting, r.new_waiting) for r in changes]
    assert actual == [("revised", 10, 11)] * LARGE_RELEASE_ROWS
    assert task_counts == [6]


def test_restatement_by_period_scales_shuffle_partitions_to_input(spark, bulky):
    (period,), task_counts = measure_shuffle_tasks(
        spark, lambda session: restatement_by_period(session, bulky)
    )
    assert period.revised_keys == period.net_waiting_change == LARGE_RELEASE_ROWS
    assert task_counts[0] == 6


@pytest.mark.parametrize("initial", [None, "2"])
def test_scaling_shuffle_partitions_leaves_session_unchanged(spark, initial):
    def count_by_key(session):
        if initial:
            session.conf.set(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", initial
            )
            session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
            session.conf.set(
                "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"
            )
            session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
        original_conf = session.conf.getAll
        input_df = session.range(200, numPartitions=4)
        result = run_with_scaled_shuffle_partitions(
            input_df.groupBy(F.expr("id % 100 AS key")).count(), input_df
        )
        assert result.sparkSession is session and session.conf.getAll == original_conf
        return result

    rows, task_counts = measure_shuffle_tasks(spark, count_by_key)
    assert sorted(rows) == [(key, 2) for key in range(100)]
    assert task_counts == [4]


def test_shuffle_with_enough_partitions_stays_lazy(spark):
    input_df = spark.range(
        200, numPartitions=int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    result = input_df.distinct()
    assert run_with_scaled_shuffle_partitions(result, input_df) is result


def test_merge_shuffles_only_candidate_rows(spark, many_partitions):
    fact_df = fact(spark, [row(hospital=name) for name in (*range(500), 7, 8, None)])
    feed = [
        make_revision(1, 1, hospital=7, waiting=1),
        make_revision(2, 1, "delete", hospital=None),
    ]
    latest_df = latest_revisions(clean_revisions(frame(spark, feed, REVISIONS)))
    merged_df = apply_revisions(fact_df, latest_df)
    expected = [(str(n), 1 if n == 7 else 10) for n in (*range(500), 8)]
    assert sorted(values(merged_df, HOSPITAL, "waiting")) == sorted(expected)
    assert max_shuffle_rows(merged_df) < 10


def test_merge_keeps_unrevised_key_on_hash_collision(spark):
    fact_df = fact(
        spark, [row(authority=None, hospital="A"), row(authority="A", hospital=None)]
    )
    feed = frame(
        spark, [make_revision(1, 1, "delete", authority="A", hospital=None)], REVISIONS
    )
    merged_df = apply_revisions(fact_df, latest_revisions(clean_revisions(feed)))
    assert values(merged_df, HOSPITAL) == ["A"]


def test_alerts_shuffle_only_published_waits_matching_batch(
    spark, tmp_path, many_partitions
):
    fact_df = fact(spark, [row(hospital=n) for n in range(5000)])
    published = store_waits_within_target(fact_df, str(tmp_path / "published"))
    feed = frame(
        spark, [make_revision(n, 1, hospital=n) for n in range(200)], REVISIONS
    )
    joined_df = join_published_waits(clean_revisions(feed), published)
    assert sorted(values(joined_df, "revision_id", "published_p50")) == [
        (n, 50) for n in range(200)
    ]
    assert max_shuffle_rows(joined_df) < 210


@pytest.mark.parametrize("years", [range(2009, 2025), range(1960, 2025)])
def test_write_fact_writes_year_partitions_concurrently(
    spark, tmp_path, monkeypatch, years
):
    open_files = track_max_open_files(spark, monkeypatch)
    fact_df = fact(spark, map(row, [*years, *years])).coalesce(1)
    stored_df = write_fact(fact_df, str(tmp_path / "fact"))
    assert sorted(values(stored_df, YEAR)) == sorted([*years, *years])
    assert open_files["fact"] > 16
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_reload_year_does_not_sort_rows(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(str(tmp_path))
    write_fact(fact(spark, [row(2023), row(2024)]), warehouse.fact)
    open_files = track_max_open_files(spark, monkeypatch)
    stored_df = reload_year(frame(spark, [row(2024, waiting=7)] * 2), warehouse, 2024)
    assert sorted(values(stored_df, YEAR, "waiting")) == [
        (2023, 10),
        (2024, 7),
        (2024, 7),
    ]
    assert open_files["fact"] > 16


def test_stored_fact_validation_reads_small_splits(spark, bulky, tmp_path, options):
    options({"spark.sql.parquet.compression.codec": "none"})
    write_fact(read_current_fact(spark, bulky), folder := str(tmp_path / "fact"))
    checks, num_tasks = run_with_low_parallelism(
        spark, lambda session: validate_fact(read_fact(session, folder), 0)
    )
    assert {check.check_name: check.observed for check in checks}[
        "row_count"
    ] == LARGE_RELEASE_ROWS
    assert num_tasks >= 3


def test_queue_flow_reads_small_splits(spark, bulky):
    queues, num_tasks = run_with_low_parallelism(
        spark, lambda session: queue_flow(session, bulky)
    )
    assert [queue.waiting for queue in queues] == [11] * LARGE_RELEASE_ROWS
    assert num_tasks >= 3


def test_queue_flow_scales_shuffle_partitions_to_input(spark, bulky):
    queues, task_counts = measure_shuffle_tasks(
        spark, lambda session: queue_flow(session, bulky)
    )
    assert [(queue.waiting, queue.net_additions) for queue in queues] == [
        (11, None)
    ] * LARGE_RELEASE_ROWS
    assert task_counts == [3, 3]


def test_wait_spikes_scales_shuffle_partitions_to_input(spark, bulky):
    assert measure_shuffle_tasks(
        spark, lambda session: wait_spikes(session, bulky)
    ) == ([], [3, 3])


def test_scorecard_preaggregates_rows_with_null_wait(spark, tmp_path):
    null_wait_rows = [
        row(quarter="Q4", procedure=n, p50=None) for n in ("Hip", *range(199))
    ]
    fact_df = fact(spark, [row(quarter="Q4", p50=200), *null_wait_rows]).coalesce(1)
    scorecard = hospital_scorecard(write_fact(fact_df, str(tmp_path / "fact")))
    metric_columns = (
        "total_completed",
        "year_end_waiting",
        "weighted_avg_p50",
        "breach_count",
    )
    assert values(scorecard, *metric_columns) == [(2010, 2010, 200, 1)]
    assert max_shuffle_rows(scorecard) == 2


def test_large_micro_batch_is_cleaned_in_small_splits(spark, bulky, tmp_path):
    target = StreamTarget(str(tmp_path))
    queries = stream_clean_release(
        read_landing_stream(low_parallelism_session(spark), bulky, RAW_SCHEMA), target
    )
    await_queries(queries)
    assert read_fact(spark, target.table("fact")).count() == 2 * LARGE_RELEASE_ROWS
    assert max_stage_tasks(spark, queries[0].runId) >= 5


def test_small_workbooks_are_packed_into_fewer_tasks(spark, tmp_path):
    num_files = 40 + 4 * spark.sparkContext.defaultParallelism
    (landing := tmp_path / "landing").mkdir()
    for n in range(num_files):
        (landing / f"{n}.xlsx").write_bytes(build_workbook([row(hospital=n)]))
    target = StreamTarget(str(tmp_path / "target"))
    await_queries(queries := stream_workbook_ingest(spark, str(landing), target))
    assert read_fact(spark, target.table("fact")).count() == num_files
    assert max_stage_tasks(spark, queries[0].runId) < num_files / 2
