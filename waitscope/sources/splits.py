"""Read highly compressed tables in input splits small enough to fit in task memory.

A release compresses to about 200,000 rows per megabyte, so Spark's default 128 MB split would give
one task 25 million rows to sort or aggregate. Split size is configured on the session that opens
the files, so they are read in a separate session to leave the caller's configuration unchanged.
"""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waitscope.folders import is_within_size

SPLIT_BYTES = 8 << 20

# Per-file overhead in a split. At Spark's default of 4 MB, two tiny files would fill a split.
_OPEN_COST_BYTES = 64 << 10


def read_parquet_in_splits(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table of raw or fact rows in splits of ``SPLIT_BYTES`` or one row group."""

    def read(session: SparkSession) -> DataFrame:
        return session.read.load(path, "parquet", schema)

    return (
        read(spark)
        if is_within_size(spark, path, SPLIT_BYTES)
        else read_with_small_splits(spark, read)
    )


def read_with_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Run ``read_fn`` in a small-split session and bind its table or stream to ``spark``."""
    view_name = f"waitscope_{uuid.uuid4().hex}"
    read_fn(create_small_split_session(spark)).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def create_small_split_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration, but with splits capped at ``SPLIT_BYTES``."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    num_cores = spark.sparkContext.defaultParallelism
    limits = {
        "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
        # Avoid launching one listing task per file in a micro-batch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
    }
    for key, limit in limits.items():
        session.conf.set(key, min(limit, _parse_size(spark.conf.get(key))))
    return session


def _parse_size(value: str) -> int:
    """Parse a config value such as ``16m`` or ``4096b`` into an integer."""
    digits, unit = re.match(r"\s*(\d+)([kmgtp]?)", value.lower()).groups()
    return int(digits) * 1024 ** ("", *"kmgtp").index(unit)
