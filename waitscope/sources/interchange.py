"""Export cleaned rows as UTF-8 CSV with RFC 4180 quoting, for tools that don't read Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waitscope.folders import overwrite_writer
from waitscope.schema import FACT_SCHEMA

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap each at about 128 MB for downstream readers.
_RECORDS_PER_FILE = 1_000_000

# Labels are highly repetitive, so even the fastest compression level saves most of the space.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_export(fact: DataFrame, folder: str, compressed: bool = False) -> None:
    """Overwrite the CSV export, writing nulls as empty fields and empty strings as ``""``.

    If ``compressed`` is set, write ``.csv.gz`` files. ``read_export`` supports both formats.
    """
    options = _CSV_OPTIONS | (_GZIP_OPTIONS if compressed else {})
    overwrite_writer(fact, folder).options(
        **options, maxRecordsPerFile=_RECORDS_PER_FILE
    ).csv(folder)


def read_export(
    spark: SparkSession, folder: str, schema: StructType | None = FACT_SCHEMA
) -> DataFrame:
    """Read a CSV export, failing on a bad header or value. Infer types if ``schema`` is None."""
    # Spark reads an unquoted empty field as ``nullValue``. Using a sentinel that no trimmed label
    # can match prevents quoted empty strings from being read as null too.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=" ", mode="FAILFAST"
    )
    if schema is None:
        return reader.csv(folder, inferSchema=True)
    return reader.csv(folder, schema=schema, enforceSchema=False)
