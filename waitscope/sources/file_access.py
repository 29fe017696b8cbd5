"""List release files and open them on executors.

Spark's built-in file sources silently skip empty files and names that start with ``_`` or ``.``.
Senders choose the names of their uploads, so this module builds a DataFrame of paths from a plain
listing and has tasks stream the files directly. Whole files are never loaded into rows or shuffled.
Any file system Arrow supports will work: a shared disk, HDFS, S3, Google Cloud Storage or Azure.
"""

import sys
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from waitscope.errors import MissingFilesError
from waitscope.folders import qualify_path

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTES_PER_TASK = 64 << 20
_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def list_files(
    spark: SparkSession, source: str, extension: str = "", recursive: bool = False
) -> pa.Table:
    """List ``path``, ``size_bytes`` and ``modified_at`` for a file or all files in a directory."""
    source = qualify_path(spark, source)
    filesystem, fs_path = resolve_filesystem(source)
    file_infos = [filesystem.get_file_info(fs_path)]
    if file_infos[0].type == fs.FileType.NotFound:
        raise MissingFilesError(f"there is no file or folder {source}")
    if not file_infos[0].is_file:
        file_infos = filesystem.get_file_info(
            fs.FileSelector(fs_path, recursive=recursive)
        )
    files = [
        file
        for file in file_infos
        if file.is_file and file.path.lower().endswith(extension)
    ]
    paths = [source + file.path.removeprefix(fs_path) for file in files]
    columns = [paths, [file.size for file in files], [file.mtime for file in files]]
    return pa.table(columns, schema=_LISTING_SCHEMA)


def estimate_task_count(spark: SparkSession, files: pa.Table) -> int:
    """Estimate the task count from total file size, with the default parallelism as a minimum."""
    total_bytes = sum(files["size_bytes"].to_pylist())
    return max(spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK)


def distribute_files(spark: SparkSession, files: pa.Table) -> DataFrame:
    """Partition a file listing round-robin, largest file first, to balance load across tasks."""
    ranks = pa.array(range(len(files)), pa.int32())
    ranked = files.sort_by([("size_bytes", "descending")]).append_column("turn", ranks)
    num_partitions = max(1, min(estimate_task_count(spark, files), len(files)))
    return (
        spark.createDataFrame(ranked)
        .repartitionById(num_partitions, "turn")
        .drop("turn")
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file as a seekable input stream."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def create_file(path: str) -> pa.NativeFile:
    """Open a file for writing, creating parent directories as needed."""
    filesystem, fs_path = resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop-style path to an Arrow file system and a path within it."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))
