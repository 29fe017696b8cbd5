"""Stored release profiles, used to detect drift without rereading the previous raw release."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitscope.folders import is_committed, store
from waitscope.functions.measures import sum_or_zero
from waitscope.functions.text import strip
from waitscope.operators.checkpoints import checkpoint, checkpoint_as_parquet
from waitscope.operators.cleaning import require_raw_columns
from waitscope.quality.raw_profile import (
    column_names,
    inspect_release,
    null_rate_pct,
    numeric_statistics,
    text_counts,
)
from waitscope.schema import LABELS, MEASURES, RAW_COLUMNS
from waitscope.settings import DEFAULTS, Settings
from waitscope.sources.headers import header_check_columns

_KEY = ["column_name", "metric"]


@dataclass(frozen=True)
class Profile:
    """A ``value`` per ``column_name`` and ``metric``, plus a single row of ordered ``headers``."""

    statistics: DataFrame
    layout: DataFrame


def store_profile(
    raw: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> Profile:
    """Profile all raw rows in two scans, write the result and return the stored profile.

    Table-level metrics from ``inspect_release`` use the column name ``*``. All columns get null
    statistics, measures get ``numeric_profile`` statistics, and labels get distinct and subtotal
    row counts. Columns missing from the release are profiled as all null.
    """
    headers = [name.lower() for name in raw.columns]
    missing_columns = {
        name: F.lit(None).cast("string") for name in RAW_COLUMNS if name not in headers
    }
    raw = require_raw_columns(raw.withColumns(missing_columns))
    table_stats = checkpoint(
        inspect_release(raw)
        .drop("first_fiscal_year", "last_fiscal_year")
        .withColumns({"column_name": F.lit("*"), "column_count": F.lit(len(headers))})
    )
    value_counts = checkpoint_as_parquet(text_counts(raw, RAW_COLUMNS))
    metric_dfs = (
        table_stats,
        _null_stats(value_counts, table_stats.first().row_count),
        numeric_statistics(value_counts, MEASURES),
        _aggregate_per_column(
            value_counts,
            LABELS,
            F.count_distinct(strip(F.col("text"))).alias("distinct_count"),
        ),
        _subtotal_counts(value_counts, settings),
    )
    return Profile(
        store(
            reduce(DataFrame.union, map(_unpivot_metrics, metric_dfs)),
            f"{folder}/statistics",
        ),
        store(table_stats.select(F.lit(headers).alias("headers")), f"{folder}/layout"),
    )


def read_profile(spark: SparkSession, folder: str) -> Profile | None:
    """Read the profile stored in ``folder``, or return None if none has been committed."""
    if not is_committed(spark, f"{folder}/layout"):
        return None
    return Profile(
        *(spark.read.parquet(f"{folder}/{name}") for name in ("statistics", "layout"))
    )


def profile_drift(baseline: Profile, current: Profile) -> DataFrame:
    """Return ``baseline_value``, ``new_value`` and ``delta`` for each metric, even if unchanged."""
    return (
        baseline.statistics.withColumnRenamed("value", "baseline_value")
        .join(current.statistics.withColumnRenamed("value", "new_value"), _KEY, "full")
        .withColumn("delta", F.col("new_value") - F.col("baseline_value"))
    )


def column_drift(baseline: Profile, current: Profile) -> DataFrame:
    """Return one row describing schema drift: missing, added and reordered columns."""
    layouts = baseline.layout.toDF("expected").unionByName(
        current.layout, allowMissingColumns=True
    )
    header_pair = layouts.agg(*(F.max(name).alias(name) for name in layouts.columns))
    return header_pair.select(header_check_columns(F.col("headers"), F.col("expected")))


def _aggregate_per_column(
    value_counts: DataFrame, columns: Collection[str], agg_expr: Column
) -> DataFrame:
    """Aggregate value counts per column, returning a row even for columns with no values."""
    return (
        value_counts.filter(F.col("column_name").isin(*columns))
        .unionByName(
            column_names(value_counts.sparkSession, columns), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(agg_expr)
    )


def _null_stats(value_counts: DataFrame, total_rows: int) -> DataFrame:
    null_counts = _aggregate_per_column(
        value_counts,
        RAW_COLUMNS,
        (total_rows - sum_or_zero("row_count")).alias("null_count"),
    )
    return null_counts.withColumn("null_rate_pct", null_rate_pct(F.lit(total_rows)))


def _subtotal_counts(value_counts: DataFrame, settings: Settings) -> DataFrame:
    labels = settings.subtotal_labels
    label_map = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))
    subtotal_count = F.when(
        strip(F.col("text")) == label_map[F.col("column_name")], F.col("row_count")
    )
    return _aggregate_per_column(
        value_counts, labels, sum_or_zero(subtotal_count).alias("subtotal_rows")
    )


def _unpivot_metrics(figures: DataFrame) -> DataFrame:
    metric_columns = [name for name in figures.columns if name != "column_name"]
    metrics = figures.withColumns(
        {name: F.col(name).cast("double") for name in metric_columns}
    )
    return metrics.unpivot("column_name", metric_columns, "metric", "value")
