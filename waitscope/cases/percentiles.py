"""Wait percentiles computed from case-level data rather than averaged across hospitals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitscope.cases.registry import finished_cases, urgency
from waitscope.functions.fiscal import (
    date_to_quarter_index,
    period_of_index,
    fiscal_year_of_date,
)
from waitscope.operators.histograms import histogram, percentiles
from waitscope.operators.joins import null_safe_join
from waitscope.operators.reuse import shared
from waitscope.schema import AUTHORITY, PERIOD, PROCEDURE, SERIES, YEAR
from waitscope.settings import DEFAULTS, Settings


def true_percentiles(cases: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare each authority's exact quarterly P50 and P90 with release-based weighted means."""
    keys = (AUTHORITY, PERIOD)
    period = period_of_index(date_to_quarter_index(F.col("closed_on")))
    completed = shared(finished_cases(cases, *SERIES, period.alias(PERIOD)))

    exact_percentiles = (
        histogram(completed, keys, "wait_days")
        .groupBy(*keys)
        .agg(_case_count(), *percentiles("wait_days", {"true_p50": 50, "true_p90": 90}))
    )
    weighted_means = (
        histogram(completed, (*SERIES, PERIOD), "wait_days")
        .filter(F.col("group_size") >= settings.min_published_count)
        .groupBy(*SERIES, PERIOD)
        .agg(_case_count(), *percentiles("wait_days", {"p50": 50, "p90": 90}))
        .groupBy(*keys)
        .agg(
            F.sum("case_count").alias("reported_cases"),
            F.expr("sum(p50 * case_count) / sum(case_count)").alias("weighted_p50"),
            F.expr("sum(p90 * case_count) / sum(case_count)").alias("weighted_p90"),
        )
    )
    return (
        null_safe_join(exact_percentiles, weighted_means, keys, "left")
        .fillna(0, "reported_cases")
        .withColumn("p50_ratio", F.try_divide("weighted_p50", "true_p50"))
    )


def urgency_segments(cases: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare each series' yearly waits by urgency with the matching provincial median.

    Stratifying by urgency controls for case mix: many urgent cases make a hospital look fast.
    """
    segment_keys = (*SERIES, YEAR, "urgency")
    peer_keys = (PROCEDURE, YEAR, "urgency")
    year = fiscal_year_of_date(F.col("closed_on"))
    completed = shared(finished_cases(cases, *SERIES, year.alias(YEAR), urgency()))
    publishable_wait = F.when(
        F.col("group_size") >= settings.min_published_count, F.col("wait_days")
    )

    segments = (
        histogram(completed, segment_keys, "wait_days")
        .withColumn("wait_days", publishable_wait)
        .groupBy(*segment_keys)
        .agg(_case_count(), *percentiles("wait_days", {"p50_days": 50, "p90_days": 90}))
    )
    provincial = (
        histogram(completed, peer_keys, "wait_days")
        .withColumn("wait_days", publishable_wait)
        .groupBy(*peer_keys)
        .agg(*percentiles("wait_days", {"provincial_p50_days": 50}))
    )
    series_total = F.sum("case_count").over(Window.partitionBy(*SERIES, YEAR))
    return null_safe_join(segments, provincial, peer_keys).select(
        *segment_keys,
        "case_count",
        (F.col("case_count") / series_total).alias("urgency_share"),
        "p50_days",
        "p90_days",
        "provincial_p50_days",
    )


def _case_count() -> Column:
    return F.sum("frequency").alias("case_count")
