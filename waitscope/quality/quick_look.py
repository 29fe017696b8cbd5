"""Exploratory checks on the fact table: approximate distributions and samples for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitscope.functions.measures import sum_columns
from waitscope.operators.joins import null_safe_join
from waitscope.operators.reuse import shared
from waitscope.operators.selection import filter_not_null
from waitscope.schema import (
    AUTHORITY,
    COUNTS,
    HOSPITAL,
    MEASURES,
    PERIOD,
    PROCEDURE,
    SERIES,
    YEAR,
)

_QUANTILES = {"q50": 0.5, "q90": 0.9, "q99": 0.99}


def approx_numeric_profile(fact: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute each measure's yearly exact count and range, and quantiles within ``rank_error``."""
    summaries = []
    for name in MEASURES:
        value = F.col(name).cast("double")
        quantiles = F.percentile_approx(
            value, list(_QUANTILES.values()), round(1 / rank_error)
        )
        summaries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(value).alias("value_count"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
                *(
                    quantiles[index].alias(label)
                    for index, label in enumerate(_QUANTILES)
                ),
            )
        )
    return (
        fact.groupBy(YEAR)
        .agg(F.array(*summaries).alias("summaries"))
        .select(YEAR, F.inline("summaries"))
        .filter("value_count > 0")
    )


def spot_check_sample(fact: DataFrame, per_authority: int = 10) -> DataFrame:
    """Return a deterministic sample of the latest quarter's series, stratified by authority.

    The series with the smallest label hashes are selected, so row order and duplicate rows do not
    affect the selection.
    """
    latest_period = fact.agg(F.max(PERIOD)).scalar()
    candidates = shared(
        filter_not_null(fact, *SERIES)
        .filter(F.col(PERIOD) == latest_period)
        .groupBy(*SERIES, PERIOD)
        .agg(*sum_columns(*COUNTS))
    )
    candidate_counts = candidates.groupBy(AUTHORITY).agg(
        F.count("*").alias("candidate_count")
    )
    # Spark applies the rank limit in every task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(AUTHORITY).orderBy("sample_hash", HOSPITAL)
    )
    sample_key = F.concat_ws("|", F.col(PERIOD).cast("string"), HOSPITAL, PROCEDURE)
    sample = (
        candidates.withColumn("sample_hash", F.sha2(sample_key, 256))
        .withColumn("sample_rank", rank)
        .filter(F.col("sample_rank") <= per_authority)
    )
    return null_safe_join(sample, candidate_counts, [AUTHORITY]).select(
        *SERIES, PERIOD, "sample_rank", "sample_hash", "candidate_count", *COUNTS
    )
