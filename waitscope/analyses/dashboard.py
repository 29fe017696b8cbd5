"""Dashboard metrics, from province-wide KPIs down to hospital scorecards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitscope.analyses.outliers import waits_in_tenths, with_peer_scores
from waitscope.functions.measures import (
    PERCENTILE_COLUMNS,
    WEIGHTED_SUMS,
    count_where,
    sum_columns,
    volume_totals,
    weighted_means,
    weighted_sums,
    weighted_total,
)
from waitscope.functions.rounding import to_tenths
from waitscope.operators.histograms import with_rank
from waitscope.operators.levels import aggregate_levels
from waitscope.operators.reuse import shared
from waitscope.operators.selection import filter_not_null, is_reportable
from waitscope.schema import (
    AUTHORITY,
    HOSPITAL_KEY,
    LABELS,
    PERIOD,
    PROCEDURE,
    SERIES,
    YEAR,
)
from waitscope.settings import DEFAULTS, Settings

# Drill-down levels. Fine levels aggregate the fact rows; coarse levels roll up those aggregates.
_FINE_LEVELS = {"hospital": HOSPITAL_KEY, "authority_procedure": (AUTHORITY, PROCEDURE)}
_COARSE_LEVELS = {"authority": (AUTHORITY,), "procedure": (PROCEDURE,), "province": ()}


def headline_kpis(fact: DataFrame) -> DataFrame:
    """Return one row of totals, simple and completed-weighted mean waits, and P90/P50 ratios."""
    totals_df = fact.agg(
        *volume_totals(),
        *weighted_sums(where=~F.col("percentile_suppressed")),
        *(
            (F.avg(to_tenths(F.col(column))) / 10).alias(f"mean_{name}")
            for name, column in PERCENTILE_COLUMNS.items()
        ),
    )
    weighted_mean_cols = {
        f"weighted_{name}": F.try_divide(weighted_total(name), "weight") / 10
        for name in PERCENTILE_COLUMNS
    }
    return totals_df.withColumns(weighted_mean_cols).select(
        "total_waiting",
        "total_completed",
        "mean_p50",
        "mean_p90",
        F.try_divide("mean_p90", "mean_p50").alias("mean_ratio"),
        "weighted_p50",
        "weighted_p90",
        F.try_divide("weighted_p90", "weighted_p50").alias("weighted_ratio"),
    )


def waiting_vs_completed(
    fact: DataFrame, dimensions: Sequence[str] = (AUTHORITY, "fiscal_year")
) -> DataFrame:
    """Compare patients waiting with surgeries completed for each value of each dimension."""
    return aggregate_levels(
        fact,
        (),
        {name: (name,) for name in dimensions},
        *volume_totals(),
        F.avg("waiting").alias("mean_waiting"),
        F.avg("completed").alias("mean_completed"),
    ).select(
        F.col("level").alias("dimension"),
        F.coalesce(*dimensions).alias("label"),
        "total_waiting",
        "total_completed",
        F.expr("total_waiting - total_completed").alias("total_gap"),
        "mean_waiting",
        "mean_completed",
        F.expr("mean_waiting - mean_completed").alias("mean_gap"),
    )


def dashboard_rollups(fact: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate the detail rows into quarterly metrics at each drill-down level.

    Counts include all rows, so each level sums to the provincial total. Wait times include only
    reportable rows.
    """
    fine_df = shared(
        aggregate_levels(
            fact.withColumn("reportable", is_reportable(settings)),
            (PERIOD,),
            _FINE_LEVELS,
            F.count("*").alias("row_count"),
            count_where(F.col("percentile_suppressed")).alias("suppressed_rows"),
            *volume_totals(),
            *weighted_sums(where=F.col("reportable")),
        )
    )
    count_cols = ("row_count", "suppressed_rows", "total_waiting", "total_completed")
    coarse_df = aggregate_levels(
        fine_df.filter("level = 'authority_procedure'"),
        (PERIOD,),
        _COARSE_LEVELS,
        *sum_columns(*count_cols, *WEIGHTED_SUMS),
    )
    return fine_df.unionByName(coarse_df, allowMissingColumns=True).select(
        "level", PERIOD, *SERIES, *count_cols, *weighted_means()
    )


def hospital_scorecard(fact: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return volumes, waits, breach and outlier counts, and regional rank per hospital and year."""
    # Non-reportable rows count towards volume but are excluded from peer comparisons, so collapse
    # them into one grouping key per hospital and year before the shuffle.
    reportable = F.col("reportable")
    sentinels = {PROCEDURE: None, "quarter": None, PERIOD: 0}
    aggregated_df = (
        fact.withColumn("reportable", is_reportable(settings))
        .withColumns(
            {
                name: F.when(reportable, F.col(name)).otherwise(sentinels[name])
                for name in sentinels
            }
        )
        .groupBy(*LABELS, YEAR, PERIOD)
        .agg(
            F.sum("completed").alias("total_completed"),
            F.sum(F.when(F.col("quarter_number") == 4, F.col("waiting"))).alias(
                "year_end_waiting"
            ),
            *weighted_sums(where=reportable),
        )
        .withColumns(waits_in_tenths())
    )
    z_score = F.col("z_score_p50")
    in_breach = (F.col("hospital_p50") > settings.p50_target_days) | (
        F.col("hospital_p90") > settings.p90_target_days
    )
    yearly_df = (
        filter_not_null(with_peer_scores(aggregated_df, settings), *HOSPITAL_KEY)
        .groupBy(*HOSPITAL_KEY, YEAR)
        .agg(
            *sum_columns("total_completed", "year_end_waiting", *WEIGHTED_SUMS),
            count_where(in_breach).alias("breach_count"),
            count_where(z_score > settings.outlier_z).alias("high_count"),
            count_where(z_score < -settings.outlier_z).alias("low_count"),
        )
        .select("*", *weighted_means())
        .drop(*WEIGHTED_SUMS)
    )
    ranked_df = with_rank(
        yearly_df, (AUTHORITY, YEAR), F.col("weighted_avg_p50"), "rank_in_authority"
    )
    return ranked_df.select(
        *HOSPITAL_KEY,
        YEAR,
        "total_completed",
        "year_end_waiting",
        "weighted_avg_p50",
        "weighted_avg_p90",
        F.try_divide("weighted_avg_p90", "weighted_avg_p50").alias("tail_ratio"),
        "breach_count",
        "high_count",
        "low_count",
        "rank_in_authority",
    )
