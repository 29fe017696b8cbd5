"""Restate regional history on current boundaries so hospital reassignments don't show as growth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitscope.functions.measures import (
    WEIGHTED_SUMS,
    count_where,
    sum_columns,
    weighted_sums,
    weighted_tenths,
)
from waitscope.operators.joins import null_safe_join
from waitscope.operators.reuse import shared
from waitscope.operators.selection import is_reportable
from waitscope.schema import AUTHORITY, COUNTS, HOSPITAL, HOSPITAL_KEY, PERIOD
from waitscope.settings import DEFAULTS, Settings

_SIDES = ("reported", "restated")


def boundary_adjusted_trends(
    fact: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return quarterly metrics per authority, as reported and restated on current boundaries.

    Hospitals are identified by name only and reassigned to their latest authority. A name that
    appears under multiple authorities in one quarter is treated as distinct hospitals and is not
    reassigned, nor are rows with a null or empty authority or name. Quarterly totals are preserved.
    ``hospitals_in`` and ``hospitals_out`` count the reassigned hospitals.
    """
    hospitals_df = shared(
        fact.withColumn("reportable", is_reportable(settings))
        .groupBy(*HOSPITAL_KEY, PERIOD)
        .agg(*sum_columns(*COUNTS), *weighted_sums(where=F.col("reportable")))
    )
    has_hospital_key = (F.col(AUTHORITY) != "") & (F.col(HOSPITAL) != "")
    restated_authority = F.coalesce(F.when(has_hospital_key, F.col("today")), AUTHORITY)
    authority_by_side = F.create_map(
        F.lit("reported"), AUTHORITY, F.lit("restated"), restated_authority
    )
    metrics_df = (
        null_safe_join(
            hospitals_df,
            _current_authorities(hospitals_df.filter(has_hospital_key)),
            [HOSPITAL],
            "left",
        )
        .select(
            "*",
            (restated_authority != F.col(AUTHORITY)).alias("moved"),
            F.explode(authority_by_side),
        )
        .groupBy(F.col("value").alias(AUTHORITY), PERIOD, F.col("key").alias("side"))
        .agg(
            *sum_columns(*COUNTS, *WEIGHTED_SUMS),
            count_where(F.col("moved")).alias("moved"),
        )
        .withColumn("p50", weighted_tenths("p50") / 10)
    )

    def pivot_metric(side: str, metric: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(metric)))

    return metrics_df.groupBy(AUTHORITY, PERIOD).agg(
        *(
            pivot_metric(side, name).alias(f"{side}_{name}")
            for name in (*COUNTS, "p50")
            for side in _SIDES
        ),
        F.zeroifnull(pivot_metric("restated", "moved")).alias("hospitals_in"),
        F.zeroifnull(pivot_metric("reported", "moved")).alias("hospitals_out"),
    )


def _current_authorities(hospitals_df: DataFrame) -> DataFrame:
    """Return the latest authority for each hospital name in the ``today`` column.

    Names that appear under multiple authorities in the same quarter are excluded.
    """
    return (
        hospitals_df.groupBy(HOSPITAL, PERIOD)
        .agg(F.count("*").alias("authorities"), F.min(AUTHORITY).alias(AUTHORITY))
        .groupBy(HOSPITAL)
        .agg(
            F.max("authorities").alias("most"),
            F.max_by(AUTHORITY, PERIOD).alias("today"),
        )
        .filter("most = 1")
        .drop("most")
    )
