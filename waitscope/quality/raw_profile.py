"""Profiling of a release before cleaning, including subtotal, invalid and duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitscope.functions.measures import count_where, sum_or_zero
from waitscope.functions.numbers import is_numeric, parse_number
from waitscope.functions.rounding import (
    percent,
    integer_divide,
    rounded_ratio,
    to_wide_decimal,
)
from waitscope.functions.text import is_blank, strip, equals_trimmed
from waitscope.operators.cleaning import require_raw_columns, row_kind_counts, row_rules
from waitscope.operators.histograms import value_at
from waitscope.operators.joins import with_group_aggregates
from waitscope.operators.levels import aggregate_into_rows
from waitscope.operators.selection import filter_not_null
from waitscope.operators.sequences import with_running_totals
from waitscope.schema import MEASURES, P50, P90, RAW_COLUMNS
from waitscope.settings import DEFAULTS, Settings
from waitscope.sources.headers import header_check_columns


def release_schema_check(raw: DataFrame) -> DataFrame:
    """Return one row with the table's size and any missing, added or reordered columns."""
    headers = F.lit([name.upper() for name in raw.columns])
    return raw.agg(F.count("*").alias("row_count")).select(
        "row_count",
        F.size(headers).alias("column_count"),
        *header_check_columns(headers),
    )


def stage_counts(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row that splits the raw row count into subtotal, invalid and clean rows."""
    return (
        require_raw_columns(raw)
        .agg(*row_kind_counts(row_rules(settings)))
        .withColumn("clean_rows", F.expr("raw_rows - subtotal_rows - invalid_rows"))
    )


def inspect_release(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of shape, null percentiles, anomalies, zero-activity rows and years.

    When both percentiles are null, the likely cause is deliberate suppression, not data loss.
    """
    p50_is_null = F.col(P50).isNull()
    p90_is_null = F.col(P90).isNull()
    conditions = {
        "both_null": p50_is_null & p90_is_null,
        "only_p50_null": p50_is_null & ~p90_is_null,
        "only_p90_null": ~p50_is_null & p90_is_null,
        "neither_null": ~p50_is_null & ~p90_is_null,
        "anomalous_rows": p50_is_null & (F.col("completed") > 0),
        "zero_activity_rows": F.expr("waiting = 0 AND completed = 0"),
    }
    year = F.when(F.col("label").rlike("^[0-9]{4}"), F.col("label"))
    return (
        require_raw_columns(raw)
        .withColumns({name: parse_number(F.col(name)) for name in MEASURES})
        .groupBy(strip(F.col("fiscal_year")).alias("label"))
        .agg(
            F.count("*").alias("rows"),
            *(
                count_where(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
        .agg(
            sum_or_zero("rows").alias("row_count"),
            F.lit(len(raw.columns)).alias("column_count"),
            *(sum_or_zero(name).alias(name) for name in conditions),
            F.count(year).alias("fiscal_year_count"),
            F.min(year).alias("first_fiscal_year"),
            F.max(year).alias("last_fiscal_year"),
        )
    )


def null_profile(raw: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Count the nulls and blanks in each raw column. Masked values such as ``<5`` are non-null."""
    counts = aggregate_into_rows(
        raw,
        [
            {
                "column_name": F.lit(name),
                "row_count": F.count("*"),
                "null_count": count_where(F.col(name).isNull()),
                "blank_count": count_where(is_blank(F.col(name))),
            }
            for name in columns
        ],
    )
    return counts.withColumn("null_rate_pct", null_rate_pct(F.col("row_count")))


def null_rate_pct(total_rows: Column) -> Column:
    """Return ``null_count`` as a percentage of ``total_rows``, rounded to two decimal places."""
    return (
        rounded_ratio(to_wide_decimal(F.col("null_count")) * 10_000, total_rows) / 100
    )


def subtotal_label_counts(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count subtotal rows and the waiting cases they would double-count, per label and overall."""
    labels = settings.subtotal_labels
    subtotals = raw.filter(row_rules(settings).is_subtotal).select(
        *(
            equals_trimmed(F.col(name), label).alias(name)
            for name, label in labels.items()
        ),
        F.lit(True).alias("any"),
        parse_number(F.col("waiting")).alias("waiting"),
    )
    return aggregate_into_rows(
        subtotals,
        [
            {
                "column_name": F.lit(name),
                "subtotal_label": F.lit(label).cast("string"),
                "row_count": count_where(F.col(name)),
                "waiting_sum": sum_or_zero(F.when(F.col(name), F.col("waiting"))),
            }
            for name, label in {**labels, "any": None}.items()
        ],
    )


def numeric_profile(raw: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Profile each measure's numeric values: count, range, mean, exact median, negative count."""
    return numeric_statistics(text_counts(raw, columns), columns)


def numeric_statistics(value_counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``numeric_profile`` of the given columns from their ``text_counts``.

    Unrounded values may all be distinct, so the median uses a cumulative count over range buckets.
    """
    value = F.col("value")
    row_count = F.col("row_count")
    measures = value_counts.filter(F.col("column_name").isin(*columns))
    parsed = measures.withColumn("value", parse_number(F.col("text")))
    cumulative_counts = with_running_totals(
        filter_not_null(parsed, "value").drop("text"),
        ["column_name"],
        ["value"],
        row_count,
    )
    lower_median, upper_median = (
        value_at("value", integer_divide(F.col("group_size") - offset, 2))
        for offset in (1, 0)
    )
    return (
        cumulative_counts.unionByName(
            column_names(value_counts.sparkSession, columns), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            sum_or_zero(row_count).alias("numeric_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (F.sum(value * row_count) / F.sum(row_count)).alias("mean_value"),
            (lower_median / 2 + upper_median / 2).alias("median_value"),
            sum_or_zero(F.when(value < 0, row_count)).alias("negative_count"),
        )
    )


def unparsed_value_profile(
    raw: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Return strings that cleaning converts to null, with their share of each column's values."""
    text = F.col("text")
    token_counts = (
        text_counts(raw, columns)
        .withColumn("token", F.when(~is_numeric(text), strip(text)))
        .groupBy("column_name", "token")
        .agg(F.sum("row_count").alias("row_count"))
    )
    non_null_count = F.sum("row_count").alias("values")
    return (
        with_group_aggregates(
            token_counts, ["column_name"], non_null_count, max_groups=len(columns)
        )
        .filter("token IS NOT NULL")
        .withColumn("share_pct", percent(F.col("row_count"), F.col("values")))
        .drop("values")
    )


def text_counts(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each non-null ``text`` per ``column_name``.

    Values repeat heavily, so profiles aggregate first and parse or trim each distinct value once.
    """
    unpivoted = raw.unpivot([], list(columns), "column_name", "text")
    return (
        filter_not_null(unpivoted, "text")
        .groupBy("column_name", "text")
        .agg(F.count("*").alias("row_count"))
    )


def column_names(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return one ``column_name`` row per column so that empty columns still appear in a profile."""
    return spark.range(1).select(F.explode(F.lit(list(columns))).alias("column_name"))
