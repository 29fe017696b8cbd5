"""Mergeable HLL and KLL sketches for computing rollups without rescanning the cases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitscope.cases.registry import deduplicate_cases, finished_cases
from waitscope.functions.fiscal import fiscal_year_of_date
from waitscope.operators.levels import aggregate_levels
from waitscope.operators.selection import filter_not_null
from waitscope.schema import AUTHORITY, HOSPITAL_KEY, YEAR

# HyperLogLog with 2^14 buckets has a standard error below 1%, and is exact for small groups.
_HLL_BUCKET_BITS = 14

# A KLL sketch of this size is exact up to 800 values; above that, rank error is within about 0.5%.
_KLL_SIZE = 800


def approx_distinct_patients(cases: DataFrame) -> DataFrame:
    """Estimate distinct wait-listed patients by authority and listing year, with rollups."""
    levels = {
        "authority_year": (AUTHORITY, YEAR),
        "authority": (AUTHORITY,),
        "year": (YEAR,),
        "overall": (),
    }
    listed = filter_not_null(cases, "patient_id", "listed_on")
    sketches = (
        deduplicate_cases(
            listed,
            "patient_id",
            AUTHORITY,
            fiscal_year_of_date(F.col("listed_on")).alias(YEAR),
        )
        .groupBy(AUTHORITY, YEAR)
        .agg(
            F.count("*").alias("cases"),
            F.hll_sketch_agg("patient_id", _HLL_BUCKET_BITS).alias("patients"),
        )
    )
    return aggregate_levels(
        sketches,
        (),
        levels,
        F.sum("cases").alias("case_count"),
        F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
    ).select("level", AUTHORITY, YEAR, "case_count", "approx_patients")


def build_wait_sketches(cases: DataFrame) -> DataFrame:
    """Build one KLL quantile sketch (a few kilobytes) per hospital and year of surgery."""
    return (
        finished_cases(
            cases, *HOSPITAL_KEY, fiscal_year_of_date(F.col("closed_on")).alias(YEAR)
        )
        .groupBy(*HOSPITAL_KEY, YEAR)
        .agg(
            F.count("*").alias("cases"),
            F.kll_sketch_agg_bigint("wait_days", _KLL_SIZE).alias("waits"),
        )
    )


def percentiles_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate yearly P50 and P90 at the hospital, authority and province levels."""
    levels = {"hospital": HOSPITAL_KEY, "authority": (AUTHORITY,), "province": ()}
    return aggregate_levels(
        sketches,
        (YEAR,),
        levels,
        F.sum("cases").alias("case_count"),
        F.kll_merge_agg_bigint("waits", _KLL_SIZE).alias("waits"),
    ).select(
        "level",
        *HOSPITAL_KEY,
        YEAR,
        "case_count",
        *(
            F.kll_sketch_get_quantile_bigint("waits", F.lit(rank))
            .cast("double")
            .alias(name)
            for name, rank in {"p50_days": 0.5, "p90_days": 0.9}.items()
        ),
    )
