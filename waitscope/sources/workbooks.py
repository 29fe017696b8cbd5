"""Read release workbooks and validate each file before loading its rows."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from waitscope.folders import store
from waitscope.operators.checkpoints import checkpoint_as_parquet
from waitscope.operators.cleaning import clean, row_kind_counts, row_rules
from waitscope.schema import RAW_COLUMNS, RAW_SCHEMA, RELEASE_HEADERS, YEAR
from waitscope.settings import DEFAULTS, Settings
from waitscope.sources.file_access import distribute_files, list_files
from waitscope.sources.headers import header_check_columns, with_file_status
from waitscope.sources.xlsx import decode_batches

# Records with a null ``sheet_row`` hold file metadata; all others are data rows.
_RECORD_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("sha256", StringType()),
        StructField("damage", StringType()),
        StructField("headers", ArrayType(StringType())),
        StructField("row_count", LongType()),
        StructField("sheet_row", IntegerType()),
        *RAW_SCHEMA,
    ]
)


def read_workbooks(spark: SparkSession, folder: str, reports_dir: str) -> DataFrame:
    """Read a folder's workbooks as raw rows with their source ``path`` and ``sheet_row``.

    Skipped files don't fail the job; they are listed in ``<reports_dir>/skipped_workbooks``.
    """
    workbooks = Workbooks(
        checkpoint_as_parquet(decode_workbooks(list_workbook_files(spark, folder)))
    )
    store(workbooks.skipped(), f"{reports_dir}/skipped_workbooks")
    return workbooks.rows()


def list_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of every workbook in a folder, regardless of name or size."""
    return distribute_files(spark, list_files(spark, folder, ".xlsx"))


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode files into ``Workbooks`` records, from ``content`` if present or else ``path``."""
    decode = partial(
        decode_batches, headers=RELEASE_HEADERS, schema=to_arrow_schema(_RECORD_SCHEMA)
    )
    input_columns = [name for name in ("path", "content") if name in files.columns]
    return files.select(input_columns).mapInArrow(decode, _RECORD_SCHEMA)


@dataclass(frozen=True)
class Workbooks:
    """Decoded workbooks. Materialize ``records`` first if more than one result is needed."""

    records: DataFrame

    @property
    def files(self) -> DataFrame:
        """One metadata row per workbook, with ``status`` and ``reason`` set for skipped files."""
        return with_file_status(self.records.filter("sheet_row IS NULL"))

    def rows(self) -> DataFrame:
        """Return raw rows and source locations from readable workbooks with all nine headers."""
        rows = self.records.filter("sheet_row IS NOT NULL")
        return rows.select("path", "sheet_row", *RAW_COLUMNS)

    def skipped(self) -> DataFrame:
        """Return skipped workbooks with their ``status`` and ``reason``."""
        return self.files.filter("status IS NOT NULL").select(
            "path", "status", "reason"
        )

    def schema_check(self) -> DataFrame:
        """Report each workbook's dimensions and its missing, added or reordered columns."""
        return self.files.select(
            "path",
            F.col("damage").isNull().alias("readable"),
            F.array_size("headers").alias("column_count"),
            "row_count",
            *header_check_columns(F.col("headers")),
        )

    def load_log(self, settings: Settings = DEFAULTS) -> DataFrame:
        """Return each workbook's load status and row counts.

        One invalid row rejects the whole file, so a facility's submission is never partly loaded.
        """
        rules = row_rules(settings)
        counts_df = self.rows().groupBy("path").agg(*row_kind_counts(rules))
        is_decoded = F.col("status").isNull()
        load_status = F.when(F.col("invalid_rows") > 0, "invalid_rows").otherwise(
            "loaded"
        )
        return (
            self.files.join(counts_df, "path", "left")
            .select(
                "path",
                F.coalesce("status", load_status).alias("status"),
                *(
                    F.when(is_decoded, F.coalesce(name, F.lit(0))).alias(name)
                    for name in counts_df.columns[1:]
                ),
            )
            .withColumn(
                "loaded_rows",
                F.expr("if(status = 'loaded', raw_rows - subtotal_rows, 0)"),
            )
        )

    def accepted_fact(
        self, load_log: DataFrame, settings: Settings = DEFAULTS
    ) -> DataFrame:
        """Return fact rows from the workbooks not rejected in ``load_log``.

        File sizes are skewed and each file spans many years, so rows are rebalanced by year into
        evenly sized partitions for writing.
        """
        accepted_df = self.rows().join(
            load_log.filter("status != 'loaded'"), "path", "anti"
        )
        return clean(accepted_df, settings).hint("rebalance", YEAR)
