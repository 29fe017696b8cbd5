"""Streaming ingestion of workbooks from a landing folder, deduplicated by content hash."""

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waitscope.folders import qualify_path, make_folder, store
from waitscope.operators.checkpoints import checkpoint, checkpoint_with_metrics
from waitscope.settings import DEFAULTS, Settings
from waitscope.sources.fact_table import write_fact
from waitscope.sources.file_access import list_files
from waitscope.sources.splits import read_with_small_splits
from waitscope.sources.workbooks import Workbooks, decode_workbooks
from waitscope.streaming.batch_log import BatchLog
from waitscope.streaming.running import StreamTarget

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# Uploads can preserve an old modification time, so never skip a file based on its age.
_MAX_FILE_AGE = "36500d"


def stream_workbook_ingest(
    spark: SparkSession,
    landing: str,
    target: StreamTarget,
    settings: Settings = DEFAULTS,
    **options,
) -> list[StreamingQuery]:
    """Append new workbooks under ``landing`` to ``fact`` and their load statuses to ``ledger``.

    A file with the same content as an earlier one is recorded as ``repeated``. ``options`` are
    passed to Spark's file source; ``maxBytesPerTrigger`` spreads a backlog across micro-batches.

    The file source ignores empty files and names that start with ``_`` or ``.``. The job lists
    those files at startup and after each batch, and unions their paths into the input stream.
    """
    ignored_table_path = target.table("overlooked")
    _record_ignored_workbooks(spark, landing, ignored_table_path)

    def read_landing_stream(session: SparkSession) -> DataFrame:
        return (
            session.readStream.format("binaryFile")
            .schema(_FILE_SCHEMA)
            .options(
                pathGlobFilter="*.[xX][lL][sS][xX]", recursiveFileLookup=True, **options
            )
            .load(landing, maxFileAge=_MAX_FILE_AGE)
        )

    landing_df = read_with_small_splits(spark, read_landing_stream)
    ignored_df = spark.readStream.load(
        ignored_table_path, "parquet", "path string", maxFileAge=_MAX_FILE_AGE
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_workbooks(batch_df, batch_id, target, settings)
        _record_ignored_workbooks(spark, landing, ignored_table_path)

    return [
        target.for_each_batch(
            "fact", landing_df.select("path").union(ignored_df), process_batch
        )
    ]


def ingest_workbooks(
    paths_df: DataFrame,
    batch_id: int,
    target: StreamTarget,
    settings: Settings = DEFAULTS,
) -> None:
    """Ingest one micro-batch of workbook paths, reading each file once.

    Each batch overwrites only its own partitions, so replays are idempotent. Hashes of earlier
    files are stored sorted by prefix, so deduplication reads only the ranges that could match.
    """
    bucket = F.conv(F.substring("sha256", 1, 3), 16, 10).cast("int")
    records_df, metrics = checkpoint_with_metrics(
        decode_workbooks(paths_df), buckets=F.collect_set(bucket)
    )
    workbooks = Workbooks(records_df)
    batch_files_df = workbooks.files.select("path", "sha256")

    hash_log = BatchLog(target.table("hashes"), lambda df: df.orderBy("bucket"))
    new_files_df = batch_files_df.groupBy("sha256").agg(F.min("path").alias("path"))
    if (
        seen_hashes_df := hash_log.runs(paths_df.sparkSession, last=batch_id - 1)
    ) is not None:
        new_files_df = new_files_df.join(
            seen_hashes_df.filter(F.col("bucket").isin(metrics["buckets"])),
            "sha256",
            "anti",
        )
    new_files_df = checkpoint(new_files_df)

    load_log_df = new_files_df.join(workbooks.load_log(settings), "path")
    ledger_df = store(
        batch_files_df.join(load_log_df, ["path", "sha256"], "left").fillna(
            {"status": "repeated", "loaded_rows": 0}
        ),
        f"{target.table('ledger')}/batch={batch_id}",
    )
    fact_df = workbooks.accepted_fact(ledger_df, settings)
    write_fact(fact_df, f"{target.table('fact')}/batch={batch_id}")
    hash_log.add(new_files_df.select("sha256", bucket.alias("bucket")), batch_id)


def _record_ignored_workbooks(
    spark: SparkSession, landing: str, table_path: str
) -> None:
    """Append workbook paths that Spark's file source ignores, skipping any already in the table."""
    make_folder(spark, table_path)
    relative_path = pc.utf8_slice_codeunits(
        pc.field("path"), len(qualify_path(spark, landing))
    )
    is_ignored = pc.match_substring_regex(relative_path, "/[_.]") | (
        pc.field("size_bytes") == 0
    )
    ignored_paths = (
        list_files(spark, landing, ".xlsx", recursive=True)
        .filter(is_ignored)
        .select(["path"])
    )
    if len(ignored_paths):
        recorded_paths_df = spark.read.load(table_path, "parquet", "path string")
        new_paths_df = spark.createDataFrame(ignored_paths).subtract(recorded_paths_df)
        if not new_paths_df.isEmpty():
            new_paths_df.write.mode("append").parquet(table_path)
