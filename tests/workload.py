"""Test helpers for measuring Spark task parallelism and shuffle size."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.builders import RAW, row
from waitscope.session import using_options

LARGE_RELEASE_ROWS = 2000


def write_large_releases(folder: Path) -> str:
    """Write two 20 MB releases, padded with synthetic names, that differ in every waiting count."""
    for name, waiting in (("prior_release", 10), ("wait_release", 11)):
        rows = [
            row(hospital=f"{n:x<10000}", waiting=waiting)
            for n in range(LARGE_RELEASE_ROWS)
        ]
        table = pa.Table.from_pylist(rows, RAW)
        pq.write_table(
            table, folder / f"{name}.parquet", row_group_size=100, compression="none"
        )
    return str(folder)


def low_parallelism_session(spark: SparkSession) -> SparkSession:
    """Create a session that runs one task per stage unless the input size requires more."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


def max_stage_tasks(spark: SparkSession, group_id: str) -> int:
    """Return the maximum task count of any stage in a job group."""
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


@contextmanager
def job_group(spark: SparkSession) -> Iterator[str]:
    """Assign jobs started in the block to a new job group and yield its ID."""
    group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield group_id
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def run_with_low_parallelism(
    spark: SparkSession, query: Callable[[SparkSession], DataFrame]
) -> tuple[list, int]:
    """Run a query in a ``low_parallelism_session``; return its rows and max tasks per stage."""
    with job_group(spark) as group_id:
        return query(low_parallelism_session(spark)).collect(), max_stage_tasks(
            spark, group_id
        )


def measure_shuffle_tasks(
    spark: SparkSession, query: Callable[[SparkSession], DataFrame]
) -> tuple[list, list[int]]:
    """Return a query's rows and the task count of each shuffle-read stage, in order.

    The query runs in a ``low_parallelism_session``.
    """
    session = low_parallelism_session(spark)
    tracker = spark.sparkContext.statusTracker()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with job_group(spark) as group_id:
        rows = query(session).collect()
    jobs = map(tracker.getJobInfo, sorted(tracker.getJobIdsForGroup(group_id)))
    read_stage_ids = (max(job.stageIds) for job in jobs if len(job.stageIds) > 1)
    return rows, [
        tracker.getStageInfo(stage_id).numTasks for stage_id in read_stage_ids
    ]


def max_shuffle_rows(df: DataFrame) -> int:
    """Run a query with adaptive execution off and return the row count of its largest shuffle."""

    def max_records_written(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        child_counts = (
            max_records_written(node.children().apply(n))
            for n in range(node.children().size())
        )
        return max([metric.get().value() if metric.isDefined() else 0, *child_counts])

    with using_options(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        result_df = df.select("*")
        result_df.collect()
    return max_records_written(result_df._jdf.queryExecution().executedPlan())


def track_max_open_files(spark: SparkSession, monkeypatch) -> dict[str, int]:
    """Record the per-task concurrent writer limit of each later Parquet write, by folder name.

    A limit of 0 forces a sort before writing.
    """
    writer_limits = {}
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        writer_limits[Path(path).name] = int(
            spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return writer_limits
