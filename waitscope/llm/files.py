"""Manifest-based output folders for file formats that Spark has no writer for.

Tasks stream files directly to the folder, using names unique to each task attempt, and return one
metadata row per file. Spark commits those rows as the folder's manifest. A lost executor can leave
orphaned files, but the manifest never lists them, and a folder without a manifest is incomplete.
The folder may be on any file system that both Spark and Arrow can access.
"""

import uuid

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from waitscope.sources.file_access import create_file


def open_new_file(folder: str, extension: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file and return its name and output stream. Must run in a task."""
    name = f"part-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}{extension}"
    return name, create_file(f"{folder}/{name}")


def write_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Run the write tasks and return the committed manifest. Fails if one already exists."""
    files.write.parquet(f"{folder}/manifest")
    return read_manifest(files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed folder's manifest, which has one row per file."""
    return spark.read.parquet(f"{folder}/manifest")


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a file listing, whose small rows Spark would otherwise pack into one task."""
    return files.repartition(
        int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
