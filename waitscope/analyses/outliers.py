"""Detect hospitals with unusually long or short waits by z-score within their peer group.

A hospital's peer group is all hospitals, itself included, that report the same procedure in the
same quarter. Group size grows with the data, so peer statistics are aggregated and joined back.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitscope.functions.fiscal import period_to_quarter_index
from waitscope.functions.measures import (
    PERCENTILE_COLUMNS,
    WEIGHTED_SUMS,
    count_where,
    outlier_direction,
    volume_totals,
    weighted_sums,
    weighted_tenths,
)
from waitscope.functions.rounding import (
    all_exact,
    exact,
    percent,
    rounded_ratio,
    rounded_sqrt_ratio,
    to_wide_decimal,
)
from waitscope.operators.joins import with_group_aggregates
from waitscope.operators.selection import filter_not_null, filter_reportable_rows
from waitscope.schema import (
    AUTHORITY,
    HOSPITAL,
    HOSPITAL_KEY,
    LABELS,
    PERIOD,
    PERIOD_COLUMNS,
    PROCEDURE,
    SERIES,
    YEAR,
)
from waitscope.settings import DEFAULTS, Settings

# The year is redundant with the period, but enables partition pruning when filtering by year.
PEER_GROUP = (PROCEDURE, YEAR, PERIOD)

_ROW_KEYS = (HOSPITAL, AUTHORITY, PROCEDURE, *PERIOD_COLUMNS)


def hospital_outliers(fact: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Score each hospital's median wait against its peers and flag scores beyond ``outlier_z``.

    The flag uses the rounded z-score, which is null if the group has one hospital or zero variance.
    """
    # Peers share a standard deviation, so sorting by offset matches sorting by z-score. Score after
    # the sort, which reads its input twice and would otherwise shuffle every score column.
    abs_offset = F.abs(
        F.coalesce(
            F.col("offset").cast("double"),
            _approx_deviation("deviation", 100),
            F.lit(0),
        )
    )
    # The tie-breaker avoids skew by spreading large groups of equal waits across tasks.
    sorted_df = _with_peer_stats(hospital_waits(fact, settings)).orderBy(
        PERIOD, PROCEDURE, abs_offset.desc(), *HOSPITAL_KEY
    )
    return _with_outlier_scores(sorted_df, settings).select(
        *_ROW_KEYS,
        "total_waiting",
        "total_completed",
        "hospital_p50",
        "hospital_p90",
        "provincial_avg_p50",
        "provincial_std_p50",
        "provincial_avg_p90",
        "reporting_hospital_count",
        "deviation_from_avg_pct",
        "z_score_p50",
        "outlier_flag",
        "outlier_direction",
    )


def material_outliers(fact: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the outliers with more than ``material_waiting`` patients on the wait list.

    Small wait lists are noisy. They are filtered out after scoring, so they still count as peers.
    """
    return (
        with_peer_scores(hospital_waits(fact, settings), settings)
        .filter(
            (F.col("total_waiting") > settings.material_waiting) & F.col("outlier_flag")
        )
        .select(
            *LABELS,
            "total_waiting",
            "hospital_p50",
            "provincial_avg_p50",
            "reporting_hospital_count",
            "z_score_p50",
            "outlier_direction",
        )
    )


def persistent_outliers(
    fact: DataFrame, settings: Settings = DEFAULTS, min_quarters: int = 4
) -> DataFrame:
    """Find runs of at least ``min_quarters`` consecutive high-outlier quarters in each series."""
    # Gaps and islands: quarter index minus row number is constant within a consecutive run.
    row_number = F.row_number().over(Window.partitionBy(*SERIES).orderBy(PERIOD))
    return (
        filter_not_null(
            with_peer_scores(hospital_waits(fact, settings), settings), *HOSPITAL_KEY
        )
        .filter(F.col("z_score_p50") > settings.outlier_z)
        .groupBy(*SERIES, PERIOD)
        .agg(F.max("z_score_p50").alias("z"))
        .withColumn("run", period_to_quarter_index(F.col(PERIOD)) - row_number)
        .groupBy(*SERIES, "run")
        .agg(
            F.min(PERIOD).alias("first_period"),
            F.max(PERIOD).alias("last_period"),
            F.count("*").cast("int").alias("quarter_count"),
            F.max("z").alias("max_z_score"),
        )
        .filter(F.col("quarter_count") >= min_quarters)
        .drop("run")
    )


def outlier_threshold_sensitivity(
    fact: DataFrame,
    settings: Settings = DEFAULTS,
    limits: Sequence[float] = (1.5, 2.0, 3.0),
) -> DataFrame:
    """Count the small and large wait lists flagged at each z-score threshold, per year."""
    is_large = F.col("total_waiting") > settings.material_waiting
    volume_band = (
        F.when(is_large, "large").when(~is_large, "small").otherwise("unknown")
    )
    z_score = F.col("z_score_p50")
    z_limit = F.col("z_limit")
    return (
        with_peer_scores(hospital_waits(fact, settings), settings)
        .select(YEAR, volume_band.alias("volume_band"), z_score)
        .withColumn("z_limit", F.explode(F.lit([float(value) for value in limits])))
        .groupBy(YEAR, "volume_band", "z_limit")
        .agg(
            F.count(z_score).alias("scored_rows"),
            count_where(z_score > z_limit).alias("high_count"),
            count_where(z_score < -z_limit).alias("low_count"),
        )
        .filter("scored_rows > 0")
        .withColumn(
            "flagged_pct",
            percent(F.expr("high_count + low_count"), F.col("scored_rows")),
        )
    )


def hospital_waits(fact: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate reportable rows by key into volume totals, ``p50_tenths`` and ``p90_tenths``."""
    return (
        filter_reportable_rows(fact, settings)
        .groupBy(*_ROW_KEYS)
        .agg(*volume_totals(), *weighted_sums())
        .withColumns(waits_in_tenths())
        .drop(*WEIGHTED_SUMS)
    )


def waits_in_tenths() -> dict[str, Column]:
    """Build the ``p50_tenths`` and ``p90_tenths`` expressions from the weighted sums."""
    return {f"{name}_tenths": weighted_tenths(name) for name in PERCENTILE_COLUMNS}


def with_peer_scores(waits_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add peer statistics, z-scores and outlier flags to rows in the ``hospital_waits`` format."""
    return _with_outlier_scores(_with_peer_stats(waits_df), settings)


def _with_peer_stats(waits_df: DataFrame) -> DataFrame:
    """Add peer group statistics and each row's scaled offset from the group mean.

    For n peer medians with sum S and sum of squares Q, ``spread`` (nQ - S^2) and a row's
    ``offset`` (nx - S) are integers, so every derived statistic can be computed exactly.
    If a wait is too large for exact arithmetic, its group falls back to the floating-point mean
    and standard deviation in ``rough``.
    """
    p50 = F.col("p50_tenths")
    p90 = F.col("p90_tenths")
    exact_p50 = exact(p50)
    count = F.count(p50)
    total = F.sum(exact(p50))
    scaled_variance = (
        count * F.sum(to_wide_decimal(exact_p50) * exact_p50)
        - to_wide_decimal(total) * total
    )
    approx_stats = F.struct(F.avg(p50).alias("mean"), F.stddev(p50).alias("deviation"))
    peer_stats_df = with_group_aggregates(
        waits_df,
        PEER_GROUP,
        F.when(count > 0, count).alias("reporting_hospital_count"),
        _exact_sum(p50).alias("peer_total"),
        scaled_variance.alias("spread"),
        F.when(~all_exact(p50), approx_stats).alias("rough"),
        _mean_days(p50).alias("provincial_avg_p50"),
        _mean_days(F.when(p50.isNotNull(), p90)).alias("provincial_avg_p90"),
    )
    offset = F.col("reporting_hospital_count") * exact_p50 - F.col("peer_total")
    return peer_stats_df.withColumn("offset", offset)


def _with_outlier_scores(peer_stats_df: DataFrame, settings: Settings) -> DataFrame:
    peer_count = F.col("reporting_hospital_count")
    offset = F.col("offset")
    z_score = F.col("z_score_p50")
    stddev = rounded_sqrt_ratio([F.col("spread")], [peer_count, peer_count - 1])
    deviation_per_mille = rounded_ratio(
        to_wide_decimal(offset) * 1000, F.col("peer_total")
    )
    abs_z_hundredths = rounded_sqrt_ratio(
        [offset, offset, (peer_count - 1) * 10_000], [peer_count, F.col("spread")]
    )
    z_hundredths = F.signum(offset).cast("long") * abs_z_hundredths
    score_columns = {
        "hospital_p50": F.col("p50_tenths") / 10,
        "hospital_p90": F.col("p90_tenths") / 10,
        "provincial_std_p50": F.coalesce(F.rint("rough.deviation"), stddev) / 10,
        "deviation_from_avg_pct": F.coalesce(
            deviation_per_mille, _approx_deviation("mean", 1000)
        )
        / 10,
        "z_score_p50": F.coalesce(z_hundredths, _approx_deviation("deviation", 100))
        / 100,
    }
    flag_columns = {
        "outlier_flag": F.abs(z_score) > settings.outlier_z,
        "outlier_direction": outlier_direction(
            z_score > settings.outlier_z, z_score < -settings.outlier_z
        ),
    }
    return peer_stats_df.withColumns(score_columns).withColumns(flag_columns)


def _approx_deviation(divisor_field: str, scale: int) -> Column:
    """Divide a row's offset from ``rough.mean`` by a ``rough`` field, then scale and round it."""
    diff_from_mean = F.col("p50_tenths") - F.col("rough.mean")
    return F.rint(F.try_divide(diff_from_mean, f"rough.{divisor_field}") * scale)


def _exact_sum(wait_tenths: Column) -> Column:
    """Sum waits in integer tenths, returning null if any is too large for exact arithmetic."""
    return F.when(all_exact(wait_tenths), F.sum(exact(wait_tenths)))


def _mean_days(wait_tenths: Column) -> Column:
    """Aggregate waits in integer tenths to an unweighted mean in days, rounded to one decimal."""
    return (
        F.coalesce(
            rounded_ratio(_exact_sum(wait_tenths), F.count(wait_tenths)),
            F.rint(F.avg(wait_tenths)),
        )
        / 10
    )
