"""Exact order statistics for discrete values, such as days or tenths of days.

Rows are first counted per value with map-side aggregation. Windows then process one row per
distinct value, so their size is bounded by value cardinality rather than by the group's row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitscope.operators.joins import null_safe_join
from waitscope.operators.reuse import shared


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute ``frequency``, ``below`` (preceding rows) and ``group_size`` per group and value."""
    frequency = F.count("*") if weight is None else F.sum(weight)
    value_window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*keys, value_col)
        .agg(frequency.alias("frequency"))
        .withColumns(
            {
                "below": F.sum("frequency").over(cumulative_window)
                - F.col("frequency"),
                "group_size": F.sum("frequency").over(group_window),
            }
        )
    )


def value_at(value_col: str, position: Column) -> Column:
    """Build a histogram aggregate for the value at a zero-based position in the sorted group."""
    return F.max(F.when(F.col("below") <= position, F.col(value_col)))


def percentiles(value_col: str, levels: Mapping[str, int]) -> list[Column]:
    """Build histogram aggregates for the nearest-rank percentiles at ``levels``, in percent."""
    return [
        F.max(
            F.when(F.col("below") * 100 < F.col("group_size") * level, F.col(value_col))
        ).alias(name)
        for name, level in levels.items()
    ]


def with_rank(
    summary_df: DataFrame, keys: Sequence[str], order_by: Column, rank_col: str
) -> DataFrame:
    """Add each row's ascending SQL ``RANK`` within its group, or null if ``order_by`` is null."""
    shared_df = shared(summary_df.withColumn("_order", order_by), keys)
    ranks_df = histogram(shared_df.filter("_order IS NOT NULL"), keys, "_order").select(
        *keys, "_order", (F.col("below") + 1).cast("int").alias(rank_col)
    )
    return null_safe_join(shared_df, ranks_df, [*keys, "_order"], "left").drop("_order")
