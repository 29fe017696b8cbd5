"""Label profiling for raw releases, where inconsistent spelling can split a category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitscope.functions.text import normalise_label, strip
from waitscope.operators.joins import null_safe_join, with_group_aggregates
from waitscope.operators.reuse import shared
from waitscope.quality.raw_profile import text_counts
from waitscope.schema import LABELS, SERIES


def label_counts(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each trimmed, non-null ``label`` per ``column_name``."""
    return (
        text_counts(raw, columns)
        .groupBy("column_name", strip(F.col("text")).alias("label"))
        .agg(F.sum("row_count").alias("row_count"))
    )


def category_coverage(
    raw: DataFrame, columns: Sequence[str] = LABELS, sample_size: int = 10
) -> DataFrame:
    """Return each column's distinct count and its first ``sample_size`` labels in sorted order."""
    labels = shared(label_counts(raw, columns))
    distinct_counts = labels.groupBy("column_name").agg(
        F.count("*").alias("distinct_count")
    )
    # Spark applies the rank limit in every task before the shuffle.
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy("label"))
    sample = labels.select(
        "column_name",
        rank.alias("sample_rank"),
        F.col("label").alias("sample_value"),
        "row_count",
    ).filter(F.col("sample_rank") <= sample_size)
    return null_safe_join(sample, distinct_counts, ["column_name"])


def label_variants(raw: DataFrame, columns: Sequence[str] = SERIES) -> DataFrame:
    """Find labels that differ only in case or whitespace, with their most frequent spelling."""
    spellings = label_counts(raw, columns).withColumn(
        "folded", normalise_label(F.col("label"))
    )
    most_frequent = F.min(F.struct(-F.col("row_count"), "label"))["label"]
    return (
        with_group_aggregates(
            spellings,
            ["column_name", "folded"],
            F.count("*").alias("spelling_count"),
            most_frequent.alias("preferred_spelling"),
        )
        .filter("spelling_count > 1")
        .withColumnRenamed("label", "spelling")
        .drop("folded")
    )
