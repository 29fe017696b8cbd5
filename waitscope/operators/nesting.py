"""Count strictly nested spans (intervals of days) without materializing the pairs.

Each window partition holds at most one row per day, regardless of the number of spans in a group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitscope.functions.measures import sum_or_zero
from waitscope.operators.joins import null_safe_join
from waitscope.operators.reuse import shared


def count_nesting(spans_df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Count nested spans per group, given rows with a ``start``, an ``end`` and a unique ``id_col``.

    ``span_count`` counts the rows, ``nested_pairs`` the pairs in which one starts later and ends
    earlier than the other, and ``enclosing_spans`` the spans that strictly contain another.
    """
    ranked_df = shared(_rank_spans_by_start(spans_df, keys, id_col))
    group_counts_df = ranked_df.groupBy(*keys, "group_id").agg(
        F.sum("frequency").alias("span_count"),
        sum_or_zero(F.when(F.col("encloses"), F.col("frequency"))).alias(
            "enclosing_spans"
        ),
    )
    pair_counts_df = _count_nested_pairs(ranked_df)
    return (
        group_counts_df.join(pair_counts_df, "group_id", "left")
        .fillna(0, "nested_pairs")
        .drop("group_id")
    )


def _rank_spans_by_start(
    spans_df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Return distinct spans with a zero-based dense rank by start (``place``) and nesting flags."""
    distinct_df = shared(
        spans_df.groupBy(*keys, "start", "end").agg(
            F.count("*").alias("frequency"), F.min(id_col).alias(id_col)
        )
    )
    group_window = Window.partitionBy(*keys)
    earlier_window = group_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_window = group_window.orderBy(F.desc("start")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts_df = distinct_df.groupBy(*keys, "start").agg(
        # Use the minimum row ID as a compact, collision-free surrogate key for the group.
        F.min(F.min(id_col)).over(group_window).alias("group_id"),
        F.count("*").over(group_window).alias("places"),
        F.count("*").over(earlier_window).alias("place"),
        F.max(F.max("end")).over(earlier_window).alias("last_earlier_end"),
        F.min(F.min("end")).over(later_window).alias("first_later_end"),
    )
    return null_safe_join(distinct_df, starts_df, [*keys, "start"]).withColumns(
        {
            "encloses": F.expr("first_later_end < end"),
            "enclosed": F.expr("last_earlier_end > end"),
        }
    )


def _count_nested_pairs(ranked_df: DataFrame) -> DataFrame:
    """Count nested pairs by merge-sort inversion counting, processing all levels at once.

    Recursively bisect a group's start ranks. Any two ranks are first separated at exactly one
    *pivot*, with the outer span on its left and the inner on its right. Each span is exploded to
    its few ancestor pivots, where a running total by end counts the inner spans per outer span.
    """
    is_right = F.col("place") >= F.col("pivot")
    pivot_counts_df = (
        ranked_df.withColumn("bit", F.explode(F.expr("sequence(0, int(log2(places)))")))
        .withColumn("pivot", F.expr("shiftleft(shiftright(place, bit) | 1, bit)"))
        .filter("pivot < places")
        .filter(F.when(is_right, F.col("enclosed")).otherwise(F.col("encloses")))
        .groupBy("group_id", "pivot", "end")
        .agg(
            F.sum(F.when(~is_right, F.col("frequency"))).alias("outer"),
            F.sum(F.when(is_right, F.col("frequency"))).alias("inner"),
        )
    )
    end_window = Window.partitionBy("group_id", "pivot").orderBy("end")
    running_inner_count = F.sum("inner").over(
        end_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pivot_counts_df.withColumn("pairs", F.col("outer") * running_inner_count)
        .groupBy("group_id")
        .agg(F.sum("pairs").alias("nested_pairs"))
    )
