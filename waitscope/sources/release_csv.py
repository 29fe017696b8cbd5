"""Read raw CSV releases, handling schema drift and malformed records.

Spark's CSV reader applies one header to all files, can't distinguish missing fields from empty
ones, and reads each multiline file in a single task. Instead, this module splits files into blocks,
finds record boundaries per block (``csv_blocks``), and parses each record using its file's header.
Only one row per block is shuffled, and the same code path handles files and records of any size.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waitscope.folders import store
from waitscope.operators.checkpoints import checkpoint, checkpoint_as_parquet
from waitscope.schema import RAW_COLUMNS, RELEASE_HEADERS
from waitscope.sources.csv_blocks import count_quotes, read_headers, read_records
from waitscope.sources.file_access import list_files, estimate_task_count
from waitscope.sources.headers import with_file_status

BLOCK_BYTES = 64 << 20

# RFC 4180: a comma is a field delimiter unless it is inside quotes.
_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'

_BLOCK_SCHEMA = "path string, start long, end long, quotes long, sound array<boolean>"
_RECORD_SCHEMA = (
    "path string, layout struct<width: int, places: array<int>>, record binary"
)


@dataclass(frozen=True)
class ReleaseCsvs:
    """Parsed CSV data: ``files`` has one metadata row per file and ``records`` has their rows."""

    files: DataFrame
    records: DataFrame

    def rows(self) -> DataFrame:
        """Return well-formed raw rows with their source ``path``. Empty fields are null."""
        return self.records.filter("misfit IS NULL").select("path", *RAW_COLUMNS)

    def malformed(self) -> DataFrame:
        """Return records whose field count doesn't match their file's header."""
        return self.records.filter("misfit IS NOT NULL").selectExpr(
            "path", "misfit AS record"
        )

    def skipped(self) -> DataFrame:
        """Return skipped files with their ``status`` and ``reason``."""
        return self.files.filter("status IS NOT NULL").select(
            "path", "status", "reason"
        )


def read_release_csvs(
    spark: SparkSession, folder: str, reports_dir: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read a folder's UTF-8 CSV files as raw rows with a source ``path``. Empty fields are null.

    Files that are empty, have invalid quoting or are missing a column are listed in
    ``<reports_dir>/skipped_csvs``. Records with the wrong number of fields are quarantined in
    ``<reports_dir>/malformed_records``.
    """
    parsed = parse_csvs(spark, list_files(spark, folder, ".csv"), block_bytes)
    store(parsed.skipped(), f"{reports_dir}/skipped_csvs")
    store(parsed.malformed(), f"{reports_dir}/malformed_records")
    return parsed.rows()


def parse_csvs(
    spark: SparkSession, listing: pa.Table, block_bytes: int = BLOCK_BYTES
) -> ReleaseCsvs:
    """Parse the listed files. ``block_bytes`` controls task size and doesn't affect the result."""
    num_tasks = estimate_task_count(spark, listing)
    blocks = _validate_block_quoting(
        spark.createDataFrame(listing), block_bytes, num_tasks
    )
    files = _read_file_metadata(blocks, num_tasks)

    indices = [
        (F.array_position("headers", name) - 1).cast("int") for name in RELEASE_HEADERS
    ]
    layout = F.struct(
        F.size("headers").alias("width"), F.array(*indices).alias("places")
    )
    column_exprs = [
        f"nullif(get(fields, layout.places[{i}]), '') {name}"
        for i, name in enumerate(RAW_COLUMNS)
    ]
    records = (
        blocks.join(
            files.filter("status IS NULL").select("path", layout.alias("layout")),
            "path",
        )
        .repartition(num_tasks)
        .mapInArrow(read_records, _RECORD_SCHEMA)
        .withColumn("record", F.make_valid_utf8(F.col("record").cast("string")))
        .withColumn("fields", _fields(F.col("record")))
        .selectExpr(
            "path",
            "if(size(fields) = layout.width, NULL, record) AS misfit",
            *column_exprs,
        )
    )
    return ReleaseCsvs(files, checkpoint_as_parquet(records))


def _validate_block_quoting(
    files: DataFrame, block_bytes: int, num_tasks: int
) -> DataFrame:
    """Split files into blocks and validate the quoting in each.

    ``quotes`` is the block's quote count, ``in_quotes`` is true if it starts inside a quoted field,
    and ``sound`` is true if its quoting is valid.
    """
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("size_bytes") - 1, F.lit(0)), F.lit(block_bytes)
    )
    cumulative_quotes = F.sum("quotes").over(
        Window.partitionBy("path").orderBy("start")
    )
    return checkpoint(
        files.withColumn("start", F.explode(offsets))
        .select(
            "path",
            "start",
            F.least(F.col("start") + block_bytes, "size_bytes").alias("end"),
        )
        .repartition(num_tasks)
        .mapInArrow(count_quotes, _BLOCK_SCHEMA)
        .withColumn("in_quotes", (cumulative_quotes - F.col("quotes")) % 2 == 1)
        .withColumn("sound", F.expr("sound[int(in_quotes)]"))
    )


def _read_file_metadata(blocks: DataFrame, num_tasks: int) -> DataFrame:
    error = F.when(~F.col("sound"), "broken quoting").when(
        F.col("header").isNull(), "no records"
    )
    headers = _fields(F.make_valid_utf8(F.col("header").cast("string")))
    return checkpoint(
        blocks.groupBy("path")
        .agg(F.expr("every(sound) AND sum(quotes) % 2 = 0 AS sound"))
        .repartition(num_tasks)
        .mapInArrow(read_headers, "path string, sound boolean, header binary")
        .select("path", error.alias("damage"), headers.alias("headers"))
        .transform(with_file_status)
    )


def _fields(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN)
    )
    return F.when(
        record.contains('"'), F.transform(raw_fields, _unquote_field)
    ).otherwise(F.split(record, ","))


def _unquote_field(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
