"""File and row validation queries, run with default settings on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitscope.folders import store
from waitscope.operators.checkpoints import checkpoint, new_work_folder
from waitscope.sources import manifest
from waitscope.sources.quarantine import quarantine_invalid_rows
from waitscope.sources.tables import read_current_fact, current_release, read_table
from waitscope.sources.workbooks import Workbooks, decode_workbooks


def clean_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current release as typed and flagged fact rows, excluding subtotals."""
    return read_current_fact(spark, data_dir)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that fail type conversion and return them with rejection reasons."""
    raw = current_release(spark, data_dir)
    return quarantine_invalid_rows(raw, new_work_folder(spark, "quarantine"))


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest of each upload's modification time, size and SHA-256, marking duplicates."""

    def read_uploads(table: str, file_kind: str, id_column: str) -> DataFrame:
        return read_table(spark, data_dir, table).select(
            F.lit(file_kind).alias("file_kind"),
            F.col(id_column).alias("file_id"),
            "file_name",
            "modified_at",
            F.col("content").cast("binary"),
        )

    workbooks = read_uploads("release_workbooks", "xlsx", "workbook_id")
    files = workbooks.union(read_uploads("release_csvs", "csv", "csv_id"))
    return store(manifest.source_manifest(files), new_work_folder(spark, "manifest"))


def workbook_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing, added and reordered columns of each uploaded workbook."""
    return _replace_path_with_workbook_id(
        Workbooks(_decode_uploads(spark, data_dir)).schema_check()
    )


def workbook_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status and row counts of each uploaded workbook."""
    return _replace_path_with_workbook_id(
        Workbooks(checkpoint(_decode_uploads(spark, data_dir))).load_log()
    )


def _decode_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode workbooks stored in a table, using ``workbook_id`` in place of a file path.

    Decoding a file costs far more than shuffling it, so files are rebalanced across cores first.
    """
    uploads = read_table(spark, data_dir, "release_workbooks")
    files = uploads.withColumn("path", F.col("workbook_id").cast("string"))
    return decode_workbooks(files.hint("rebalance", "path"))


def _replace_path_with_workbook_id(report: DataFrame) -> DataFrame:
    return report.withColumn("path", F.col("path").cast("long")).withColumnRenamed(
        "path", "workbook_id"
    )
