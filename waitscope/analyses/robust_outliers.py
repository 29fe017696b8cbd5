"""Robust outlier detection for skewed waits, where a few extreme hospitals distort z-scores.

Both methods run on each peer group's histogram of median waits and join the results back by value.
Histogram size depends on the 0.1-day bin width rather than on the number of hospitals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitscope.analyses.outliers import PEER_GROUP, hospital_waits
from waitscope.functions.measures import outlier_direction
from waitscope.functions.rounding import integer_divide
from waitscope.operators.clipping import find_sigma_clip_outliers
from waitscope.operators.histograms import histogram, value_at
from waitscope.operators.joins import null_safe_join
from waitscope.operators.reuse import shared
from waitscope.operators.selection import filter_not_null
from waitscope.schema import LABELS, PERIOD, YEAR
from waitscope.settings import DEFAULTS, Settings

_VALUE_COLUMN = "p50_tenths"


def quartile_outliers(fact: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each hospital's percentile rank among its peers and flag outliers by Tukey's fences.

    The fences are 1.5 interquartile ranges beyond the quartiles. Values on a fence are not flagged.
    """
    waits_df = _median_waits(fact, settings)
    value = F.col(_VALUE_COLUMN)
    lower = F.col("lower")
    upper = F.col("upper")
    # Quartiles are scaled by 4 and fences by 8 so both remain whole numbers.
    fence_margin = (upper - lower) * 3
    flags_df = (
        histogram(waits_df, PEER_GROUP, _VALUE_COLUMN)
        .withColumns({"lower": _quartile_times_4(1), "upper": _quartile_times_4(3)})
        .select(
            *PEER_GROUP,
            _VALUE_COLUMN,
            F.col("group_size").alias("peer_count"),
            (lower / 40).alias("lower_quartile"),
            (upper / 40).alias("upper_quartile"),
            F.expr("below / greatest(group_size - 1, 1)").alias("percentile_rank"),
            outlier_direction(
                value * 8 > upper * 2 + fence_margin,
                value * 8 < lower * 2 - fence_margin,
            ).alias("outlier_direction"),
        )
    )
    return _join_outlier_flags(waits_df, flags_df)


def clipped_outliers(
    fact: DataFrame, settings: Settings = DEFAULTS, limit: float = 3.0
) -> DataFrame:
    """Find outlier hospitals by sigma clipping at ``limit`` standard deviations until convergence.

    Extreme values inflate the standard deviation and mask milder outliers until later iterations.
    """
    waits_df = _median_waits(fact, settings)
    outliers_df = find_sigma_clip_outliers(
        waits_df, PEER_GROUP, _VALUE_COLUMN, limit
    ).select(
        *PEER_GROUP,
        _VALUE_COLUMN,
        F.col("sweep").alias("removal_round"),
        F.col("group_size").alias("peer_count"),
        (F.col("mean") / 10).alias("peer_mean"),
        (F.col("deviation") / 10).alias("peer_std"),
        F.when(F.col(_VALUE_COLUMN) > F.col("mean"), "high")
        .otherwise("low")
        .alias("outlier_direction"),
    )
    return _join_outlier_flags(waits_df, outliers_df)


def _median_waits(fact: DataFrame, settings: Settings) -> DataFrame:
    waits_df = hospital_waits(fact, settings).select(
        *LABELS, YEAR, PERIOD, _VALUE_COLUMN
    )
    return filter_not_null(shared(waits_df), _VALUE_COLUMN)


def _join_outlier_flags(waits_df: DataFrame, flags_df: DataFrame) -> DataFrame:
    join_keys = (*PEER_GROUP, _VALUE_COLUMN)
    result_columns = [name for name in flags_df.columns if name not in join_keys]
    return null_safe_join(waits_df, flags_df, join_keys).select(
        *LABELS, (F.col(_VALUE_COLUMN) / 10).alias("hospital_p50"), *result_columns
    )


def _quartile_times_4(quartile: int) -> Column:
    """Return the linearly interpolated quartile of the peer group's histogram, scaled by 4."""
    peer_window = Window.partitionBy(*PEER_GROUP)
    position_times_4 = (F.col("group_size") - 1) * quartile
    position = integer_divide(position_times_4, 4)
    remainder = position_times_4 % 4
    lower_value, upper_value = (
        value_at(_VALUE_COLUMN, position + offset).over(peer_window)
        for offset in (0, 1)
    )
    return lower_value * (4 - remainder) + upper_value * remainder
