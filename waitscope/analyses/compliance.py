"""Procedure compliance with wait-time targets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitscope.analyses.volumes import volume_tiles
from waitscope.functions.measures import (
    sum_or_zero,
    volume_totals,
    weighted_means,
    weighted_sums,
)
from waitscope.operators.joins import null_safe_join
from waitscope.operators.reuse import select_with_barrier
from waitscope.operators.selection import (
    filter_named_procedures,
    filter_reportable_rows,
)
from waitscope.schema import AUTHORITY, PERIOD, PERIOD_COLUMNS, PROCEDURE, YEAR
from waitscope.settings import DEFAULTS, Settings

_GROUP_KEYS = (PROCEDURE, AUTHORITY, *PERIOD_COLUMNS)
_SHORT_HASH_BITS = 10


def compliance_all_procedures(
    fact: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check every named procedure against the P50 and P90 targets, per authority and quarter."""
    grouped = filter_reportable_rows(fact, settings).groupBy(*_GROUP_KEYS)
    return _with_compliance_flags(
        grouped.agg(*volume_totals(), *weighted_sums()), settings
    )


def benchmark_compliance(fact: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Check high-volume procedures against the P50 and P90 targets, per authority and quarter.

    The high-volume cohort is the top tile by waiting count in ``volume_year`` and applies to all
    years. Suppressed rows count towards that volume but are excluded from wait times.

    The cohort is computed by scanning only that year. A bounded set of its hash prefixes
    pre-filters the fact scan, without a shuffle or a broadcast of unknown size. An exact semi
    join then removes false positives and only has to process aggregated rows.
    """
    volume_year_df = filter_named_procedures(fact, settings).filter(
        F.col(YEAR) == settings.volume_year
    )
    cohort_df = (
        volume_tiles(volume_year_df, settings).filter("high_volume").select(PROCEDURE)
    )
    short_hash = F.shiftright(F.hash(PROCEDURE), 32 - _SHORT_HASH_BITS)
    is_candidate = F.array_contains(
        cohort_df.agg(F.collect_set(short_hash)).scalar(), F.col("short_hash")
    )
    hashed_df = select_with_barrier(
        fact.withColumn("short_hash", short_hash), ["short_hash"], fact.columns
    )
    compliance_df = compliance_all_procedures(hashed_df.filter(is_candidate), settings)
    cohort_compliance_df = null_safe_join(compliance_df, cohort_df, [PROCEDURE], "semi")
    return cohort_compliance_df.orderBy(PERIOD, PROCEDURE, F.asc_nulls_last(AUTHORITY))


def compliance_rate(
    fact: DataFrame,
    settings: Settings = DEFAULTS,
    by: Sequence[str] = (AUTHORITY, "fiscal_year"),
) -> DataFrame:
    """Return the share of high-volume procedure quarters that meet targets, ignoring null flags."""
    flags = {"p50": "p50_compliant", "p90": "p90_compliant", "full": "fully_compliant"}
    waiting_in_breach = F.when(~F.col("fully_compliant"), F.col("total_waiting"))
    return (
        benchmark_compliance(fact, settings)
        .groupBy(*by)
        .agg(
            F.count("*").alias("group_count"),
            F.count("fully_compliant").alias("rated_count"),
            *(
                F.avg(F.col(flag).cast("int")).alias(f"{name}_rate")
                for name, flag in flags.items()
            ),
            sum_or_zero(waiting_in_breach).alias("waiting_in_breach"),
        )
    )


def _with_compliance_flags(aggregated_df: DataFrame, settings: Settings) -> DataFrame:
    """Add compliance flags by comparing the rounded weighted means with the targets.

    ``fully_compliant`` is null if either percentile flag is null, even when the other is false.
    """
    p50_met = F.col("weighted_avg_p50") <= settings.p50_target_days
    p90_met = F.col("weighted_avg_p90") <= settings.p90_target_days
    means_df = aggregated_df.select(
        *_GROUP_KEYS, "total_waiting", "total_completed", *weighted_means()
    )
    return means_df.withColumns(
        {
            "p50_threshold_days": F.lit(settings.p50_target_days),
            "p90_threshold_days": F.lit(settings.p90_target_days),
            "p50_compliant": p50_met,
            "p90_compliant": p90_met,
            "fully_compliant": F.when(
                p50_met.isNotNull() & p90_met.isNotNull(), p50_met & p90_met
            ),
        }
    )
