"""Build the quarterly release from case records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitscope.cases.registry import (
    finished_cases,
    last_full_quarter,
    open_at_quarter_ends,
)
from waitscope.functions.fiscal import (
    date_to_quarter_index,
    quarter_label,
    year_label,
    year_of_index,
)
from waitscope.functions.measures import sum_or_zero
from waitscope.functions.rounding import percent
from waitscope.operators.histograms import histogram, percentiles
from waitscope.schema import (
    AUTHORITY,
    COUNTS,
    P50,
    P90,
    PERCENTILES,
    RELEASE_HEADERS,
    SERIES,
    YEAR,
)
from waitscope.settings import DEFAULTS, Settings

_CELL_KEYS = (*SERIES, "index")


def release_from_cases(cases: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build publication-ready detail rows with the release's nine upper-case headers.

    Small counts are masked and percentiles based on too few surgeries are suppressed to prevent
    patient re-identification.
    """
    waiting = open_at_quarter_ends(cases, SERIES, settings).withColumnRenamed(
        "cases", "waiting"
    )

    def mask_small_count(count: Column) -> Column:
        is_small = count.between(1, settings.largest_masked_count)
        return F.when(is_small, settings.count_mask).otherwise(count.cast("string"))

    is_publishable = F.sum("completed") >= settings.min_published_count
    return (
        waiting.unionByName(
            _completion_stats(cases, settings), allowMissingColumns=True
        )
        .groupBy(*_CELL_KEYS)
        .agg(
            *(mask_small_count(sum_or_zero(name)).alias(name) for name in COUNTS),
            *(
                F.when(is_publishable, F.max(name)).cast("double").alias(name)
                for name in PERCENTILES
            ),
        )
        .select(
            year_label(F.col("index")),
            quarter_label(F.col("index")),
            *SERIES,
            *COUNTS,
            P50,
            P90,
        )
        .toDF(*RELEASE_HEADERS)
    )


def suppression_bias(cases: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Measure the bias from small-cell suppression in each authority's yearly weighted median.

    ``published_p50`` is the weighted mean of unsuppressed medians; ``complete_p50`` includes all
    medians. A negative ``bias_days`` means that the release understates the wait.
    """
    completed = F.col("completed")
    published_cases = F.when(completed >= settings.min_published_count, completed)
    suppressed_cases = F.sum(completed) - sum_or_zero(published_cases)
    return (
        _completion_stats(cases, settings)
        .groupBy(AUTHORITY, year_of_index(F.col("index")).alias(YEAR))
        .agg(
            F.sum(completed).alias("case_count"),
            suppressed_cases.alias("hidden_cases"),
            percent(suppressed_cases, F.sum(completed)).alias("hidden_pct"),
            (F.sum(published_cases * F.col(P50)) / F.sum(published_cases)).alias(
                "published_p50"
            ),
            (F.sum(completed * F.col(P50)) / F.sum(completed)).alias("complete_p50"),
        )
        .withColumn("bias_days", F.col("published_p50") - F.col("complete_p50"))
    )


def _completion_stats(cases: DataFrame, settings: Settings) -> DataFrame:
    """Compute surgery counts and exact wait percentiles per series and complete quarter."""
    closed_quarter = date_to_quarter_index(F.col("closed_on"))
    completed = finished_cases(
        cases.filter(closed_quarter <= last_full_quarter(settings)),
        *SERIES,
        closed_quarter.alias("index"),
    )
    return (
        histogram(completed, _CELL_KEYS, "wait_days")
        .groupBy(*_CELL_KEYS)
        .agg(
            F.sum("frequency").alias("completed"),
            *percentiles("wait_days", {P50: 50, P90: 90}),
        )
    )
