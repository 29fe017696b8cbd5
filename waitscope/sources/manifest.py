"""Build a manifest of source files with modification time, size, SHA-256 and duplicate markers."""

import hashlib
import shutil
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitscope.folders import qualify_path
from waitscope.operators.checkpoints import checkpoint
from waitscope.operators.joins import with_group_aggregates
from waitscope.sources.file_access import (
    create_file,
    distribute_files,
    list_files,
    open_file,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FINGERPRINT_COLUMNS = (
    "file_kind",
    "file_id",
    "file_name",
    "modified_at",
    "size_bytes",
    "sha256",
)


def source_manifest(files: DataFrame) -> DataFrame:
    """Build a manifest from rows of ``file_kind, file_id, file_name, modified_at, content``.

    For duplicates, ``copy_of`` is the ID of the earliest file with the same kind and content.
    Contents are read and hashed once, and never shuffled.
    """
    content = F.col("content").cast("binary")
    size_and_hash = {
        "size_bytes": F.length(content).cast("long"),
        "sha256": F.sha2(content, 256),
    }
    return _mark_duplicate_files(files.withColumns(size_and_hash))


def folder_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest of all files in a folder, regardless of name or size, using paths as IDs."""

    @F.arrow_udf("string")
    def hash_files(paths: pa.Array) -> pa.Array:
        return pa.array(map(_compute_sha256, paths.to_pylist()), pa.string())

    metadata_columns = {
        "file_kind": F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1)),
        "file_id": F.col("path"),
        "file_name": F.substring_index("path", "/", -1),
        "sha256": hash_files("path"),
    }
    return _mark_duplicate_files(
        distribute_files(spark, list_files(spark, folder)).withColumns(metadata_columns)
    )


def archive_files(spark: SparkSession, source_dir: str, archive_dir: str) -> None:
    """Copy the source files to the archive folder. Task retries are idempotent."""
    archive_dir = qualify_path(spark, archive_dir)

    @F.arrow_udf("string")
    def copy_files(paths: pa.Array) -> pa.Array:
        return pa.array(
            [_copy_file(path, archive_dir) for path in paths.to_pylist()], pa.string()
        )

    copied_df = distribute_files(spark, list_files(spark, source_dir)).select(
        copy_files("path")
    )
    copied_df.write.format("noop").mode("append").save()


def _mark_duplicate_files(files: DataFrame) -> DataFrame:
    fingerprints = checkpoint(files.select(*_FINGERPRINT_COLUMNS))
    earliest_file_id = F.min(F.struct("modified_at", "file_id"))["file_id"].alias(
        "original"
    )
    return with_group_aggregates(
        fingerprints, ("file_kind", "sha256"), earliest_file_id
    ).select(*_FINGERPRINT_COLUMNS, F.nullif("original", "file_id").alias("copy_of"))


def _compute_sha256(path: str) -> str:
    with open_file(path) as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def _copy_file(path: str, target_dir: str) -> str:
    target_path = f"{target_dir}/{path.rpartition('/')[2]}"
    with open_file(path) as source_file, create_file(target_path) as target_file:
        shutil.copyfileobj(source_file, target_file, 1 << 22)
    return target_path
