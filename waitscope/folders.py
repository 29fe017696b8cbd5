"""Utilities for output folders on any file system that Spark supports."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from waitscope.errors import UnsafeFolderError
from waitscope.session import using_options

# A task with more partition values than this falls back to sorting its remaining rows.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "48"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a Spark job has committed its output to the folder."""
    return exists(spark, f"{folder}/_SUCCESS")


def is_within_size(spark: SparkSession, path: str, max_bytes: int) -> bool:
    """Return whether the size is at most ``max_bytes``; false for a glob or a changing folder."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    try:
        return file_system.getContentSummary(hadoop_path).getLength() <= max_bytes
    except Py4JJavaError:
        return False


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves identically on every executor."""
    return resolve_hadoop_path(spark, path)[1].toString()


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return [entry.getPath().getName() for entry in entries]


def list_entry_numbers(spark: SparkSession, folder: str) -> list[int]:
    """Return a folder's numeric entry names as integers, in ascending order."""
    return sorted(
        int(name) for name in list_entry_names(spark, folder) if name.isdecimal()
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist. Readers never see a partial write."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def require_unused_path(spark: SparkSession, folder: str) -> None:
    """Raise if the path already exists, even if waitscope created it."""
    if exists(spark, folder):
        raise UnsafeFolderError(f"{folder} exists already; name a new folder")


def claim_output_folder(spark: SparkSession, folder: str) -> None:
    """Mark a folder as waitscope output, raising unless it is new, empty or already marked.

    This prevents a mistyped target from overwriting unrelated files. The marker is an empty file
    next to the folder rather than inside it, so it survives a partially failed write.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    _, marker_path = resolve_hadoop_path(
        spark, f"{hadoop_path.getParent()}/.{hadoop_path.getName()}.waitscope"
    )
    if file_system.exists(marker_path):
        return
    if (
        file_system.exists(hadoop_path)
        and file_system.listFiles(hadoop_path, True).hasNext()
    ):
        raise UnsafeFolderError(f"{folder} holds files that waitscope did not write")
    file_system.createNewFile(marker_path)


def overwrite_writer(
    rows: DataFrame, folder: str, partitions: str = "static"
) -> DataFrameWriter:
    """Claim the folder and return a writer that overwrites previous waitscope output in it.

    By default all output is replaced; with ``partitions="dynamic"``, only the partitions written.
    """
    claim_output_folder(rows.sparkSession, folder)
    return rows.write.mode("overwrite").option("partitionOverwriteMode", partitions)


def write_partitioned(
    spark: SparkSession, writer: DataFrameWriter, partition_col: str, folder: str
) -> None:
    """Write Parquet partitioned by a low-cardinality column.

    Each task keeps one file open per partition value to avoid buffering and sorting its rows.
    """
    with using_options(spark, _CONCURRENT_WRITER_CONF):
        writer.partitionBy(partition_col).parquet(folder)


def store(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the folder with the rows as Parquet, and read them back."""
    overwrite_writer(rows, folder).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_new_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Write the rows as Parquet to a folder that must not exist yet, and read them back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop file system and qualified path via the JVM; PySpark has no API for this."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)
