"""Read a release's files in any mix of formats, validating each file's header."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitscope.errors import BadFilesError, MissingFilesError
from waitscope.operators.checkpoints import (
    checkpoint_with_metrics,
    checkpoint_as_parquet,
)
from waitscope.operators.cleaning import require_raw_columns, row_rules
from waitscope.schema import RAW_COLUMNS
from waitscope.settings import DEFAULTS, Settings
from waitscope.sources.file_access import distribute_files, list_files, open_file
from waitscope.sources.headers import header_check_columns, with_file_status
from waitscope.sources.release_csv import parse_csvs
from waitscope.sources.workbooks import Workbooks, decode_workbooks

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMATS = ("xlsx", "csv", "parquet")

_FILE_STATUS_SCHEMA = "path string, status string, reason string, headers array<string>"
_ROW_SCHEMA = ", ".join(f"{name} string" for name in ("path", *RAW_COLUMNS))


@dataclass(frozen=True)
class Delivery:
    """A release's ``raw`` rows, per-file validation ``checks`` and ``malformed`` CSV records.

    A file's ``status`` is ``accepted``, ``unreadable``, ``bad_header`` or ``invalid_rows``.
    """

    raw: DataFrame
    checks: DataFrame
    malformed: DataFrame
    files: int
    bad_files: int

    def whole_release(self) -> DataFrame:
        """Return the raw rows, raising on an empty delivery or bad file to avoid a partial load."""
        if not self.files:
            raise MissingFilesError("the delivery holds no release file")
        if self.bad_files:
            bad = self.checks.filter("status != 'accepted'").orderBy("path").first()
            summary = f"{self.bad_files} of {self.files} files"
            raise BadFilesError(
                f"{summary} can't be loaded, such as {bad.path}: {bad.reason}"
            )
        return self.raw


def open_delivery(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    formats: Sequence[str] = FORMATS,
) -> Delivery:
    """Read and validate a file, or all files in a directory, with an extension in ``formats``.

    Extra and reordered columns are reported but allowed. With ``settings.strict``, a file is also
    rejected if any of its rows can't be cast to the schema.
    """
    file_dfs = [_empty_dataframe(spark, _FILE_STATUS_SCHEMA)]
    row_dfs = [_empty_dataframe(spark, _ROW_SCHEMA)]
    malformed = _empty_dataframe(spark, "path string, record string")
    for file_format in formats:
        if not len(listing := list_files(spark, source, f".{file_format}")):
            continue
        if file_format == "xlsx":
            parsed = Workbooks(
                checkpoint_as_parquet(
                    decode_workbooks(distribute_files(spark, listing))
                )
            )
        elif file_format == "csv":
            parsed = parse_csvs(spark, listing)
            malformed = parsed.malformed()
        else:
            parsed = _ParquetFiles(spark, source, listing)
        file_dfs.append(parsed.files.select(file_dfs[0].columns))
        row_dfs.append(parsed.rows().select(row_dfs[0].columns))

    file_statuses = reduce(DataFrame.union, file_dfs)
    raw = reduce(DataFrame.union, row_dfs)
    if settings.strict:
        file_statuses = _reject_files_with_invalid_rows(file_statuses, raw, settings)
    status = F.coalesce("status", F.lit("accepted")).alias("status")
    checks, metrics = checkpoint_with_metrics(
        file_statuses.select(
            "path", status, "reason", *header_check_columns(F.col("headers"))
        ),
        files=F.count("*"),
        bad_files=F.count("reason"),
    )
    return Delivery(
        raw.drop("path"), checks, malformed, metrics["files"], metrics["bad_files"]
    )


class _ParquetFiles:
    """Parquet reader that validates every footer, since Spark infers the schema from only one."""

    def __init__(self, spark: SparkSession, source: str, listing: pa.Table) -> None:
        self._spark, self._source = spark, source
        footer = F.arrow_udf(_read_footers, "damage string, headers array<string>")(
            "path"
        )
        footers = (
            distribute_files(spark, listing)
            .withColumn("footer", footer)
            .select("path", "footer.*")
        )
        self.files, self._seen = checkpoint_with_metrics(
            with_file_status(footers), bad=F.count("status")
        )

    def rows(self) -> DataFrame:
        """Return the rows of all files, or an empty DataFrame if any file failed validation."""
        if self._seen["bad"]:
            return _empty_dataframe(self._spark, _ROW_SCHEMA)
        reader = self._spark.read.option(
            "pathGlobFilter", "*.[pP][aA][rR][qQ][uU][eE][tT]"
        )
        path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
        return require_raw_columns(
            reader.parquet(self._source).withColumn("path", path)
        )


def _read_footers(paths: pa.Array) -> pa.Array:
    footer_type = pa.struct({"damage": pa.string(), "headers": pa.list_(pa.string())})
    return pa.array(map(_read_footer, paths.to_pylist()), footer_type)


def _read_footer(path: str) -> dict:
    if path.rpartition("/")[2].startswith(("_", ".")):
        return {
            "damage": "Spark does not read a Parquet file whose name starts with _ or ."
        }
    try:
        with open_file(path) as file:
            return {"headers": [name.upper() for name in pq.read_schema(file).names]}
    except (pa.ArrowInvalid, OSError) as error:
        return {"damage": str(error)}


def _reject_files_with_invalid_rows(
    files: DataFrame, raw: DataFrame, settings: Settings
) -> DataFrame:
    rules = row_rules(settings)
    errors = (
        raw.filter(rules.is_invalid)
        .groupBy("path")
        .agg(F.min(rules.complaint).alias("fault"))
    )
    return files.join(errors, "path", "left").withColumns(
        {
            "status": F.expr("if(fault IS NULL, status, 'invalid_rows')"),
            "reason": F.coalesce("fault", "reason"),
        }
    )


def _empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)
