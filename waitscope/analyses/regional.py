"""Compare health authority waits, with adjustments for procedure mix and population."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitscope.functions.fiscal import MAX_QUARTERS, period_to_quarter_index
from waitscope.functions.measures import (
    PERCENTILE_COLUMNS,
    volume_totals,
    weighted_sums,
    weighted_tenths,
    weighted_total,
)
from waitscope.functions.rounding import (
    all_exact,
    exact,
    rounded_ratio,
    to_tenths,
    to_wide_decimal,
)
from waitscope.operators.joins import null_safe_join, with_group_aggregates
from waitscope.operators.selection import filter_not_null, filter_reportable_rows
from waitscope.schema import AUTHORITY, PERIOD, PERIOD_COLUMNS, PROCEDURE, YEAR
from waitscope.settings import DEFAULTS, Settings

DAYS_PER_WEEK = 7


def regional_wait_times(fact: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare authority and provincial waits per quarter, weighted by completed surgeries.

    Weeks and gaps are derived from the rounded days to keep the published columns consistent.
    """
    authority_df = (
        filter_reportable_rows(fact, settings)
        .groupBy(AUTHORITY, *PERIOD_COLUMNS)
        .agg(*volume_totals(), *weighted_sums())
    )
    provincial_aggs = [
        weighted_tenths(p, F.sum).alias(f"all_{p}") for p in PERCENTILE_COLUMNS
    ]
    comparison_df = with_group_aggregates(
        authority_df, (YEAR, PERIOD), *provincial_aggs, max_groups=MAX_QUARTERS
    ).withColumns({f"own_{p}": weighted_tenths(p) for p in PERCENTILE_COLUMNS})
    gap_columns = [
        ((F.col(f"own_{p}") - F.col(f"all_{p}")) / 10).alias(
            f"gap_vs_provincial_{p}_days"
        )
        for p in PERCENTILE_COLUMNS
    ]
    return comparison_df.select(
        AUTHORITY,
        *PERIOD_COLUMNS,
        "total_completed",
        "total_waiting",
        *_days_and_weeks("own", "weighted_avg"),
        *_days_and_weeks("all", "provincial"),
        *gap_columns,
    ).orderBy(PERIOD, F.asc_nulls_last(AUTHORITY))


def regional_gap_trend(fact: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Report whether each authority's gap to the provincial median is widening or narrowing.

    The slope is an exact least-squares fit of the absolute gap, excluding disrupted and
    provisional quarters.
    """
    gaps_df = (
        filter_not_null(
            regional_wait_times(fact, settings), "gap_vs_provincial_p50_days"
        )
        .filter("NOT covid_flag AND NOT provisional_flag")
        .select(
            AUTHORITY,
            to_tenths(F.col("gap_vs_provincial_p50_days")).alias("gap"),
            to_wide_decimal(period_to_quarter_index(F.col(PERIOD))).alias("time"),
        )
    )
    gap = F.col("gap")
    count = F.count("*")
    time = F.col("time")
    abs_gap = F.abs(exact(gap))
    covariance = count * F.sum(time * abs_gap) - F.sum(time) * F.sum(abs_gap)
    variance = count * F.sum(time * time) - F.sum(time) * F.sum(time)
    # Multiply by 400 to convert tenths of a day per quarter to thousandths of a day per year.
    exact_slope = F.when(all_exact(gap), rounded_ratio(covariance * 400, variance))
    approx_slope = F.rint(F.regr_slope(F.abs(gap), time) * 400)
    exact_mean = F.when(all_exact(gap), rounded_ratio(F.sum(exact(gap)) * 100, count))
    slope = F.col("slope_days_per_year")
    return (
        gaps_df.groupBy(AUTHORITY)
        .agg(
            count.alias("quarter_count"),
            (exact_mean.otherwise(F.rint(F.avg(gap) * 100)) / 1000).alias(
                "mean_gap_days"
            ),
            (exact_slope.otherwise(approx_slope) / 1000).alias("slope_days_per_year"),
        )
        .withColumn(
            "trend",
            F.when(slope > 0, "widening")
            .when(slope < 0, "narrowing")
            .when(slope == 0, "flat"),
        )
    )


def mix_adjusted_waits(fact: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare each authority's yearly median wait with the expected wait for its procedure mix.

    The expected wait assigns each surgery the provincial wait for its procedure and quarter, so a
    ratio above 1 means longer waits for the same procedure mix.
    """
    benchmark_keys = (PROCEDURE, YEAR, PERIOD)
    mean_wait = F.sum("waited") / F.sum("completed") / 10
    procedure_totals_df = (
        filter_reportable_rows(fact, settings)
        .filter("completed > 0")
        .groupBy(AUTHORITY, *benchmark_keys)
        .agg(*weighted_sums())
        .withColumns({"completed": F.col("weight"), "waited": weighted_total("p50")})
        .select(AUTHORITY, *benchmark_keys, "completed", "waited")
    )
    return (
        with_group_aggregates(
            procedure_totals_df, benchmark_keys, mean_wait.alias("benchmark")
        )
        .groupBy(AUTHORITY, YEAR)
        .agg(
            F.sum("completed").alias("total_completed"),
            mean_wait.alias("observed_p50"),
            F.expr("sum(benchmark * completed) / sum(completed)").alias("expected_p50"),
        )
        .withColumn("wait_ratio", F.try_divide("observed_p50", "expected_p50"))
    )


def per_capita_rates(fact: DataFrame, population_df: DataFrame) -> DataFrame:
    """Return surgeries and mean backlog per 100,000 residents, by authority and year.

    Waiting is a snapshot measure, so it is averaged across quarters rather than summed.
    Authorities without a population estimate are kept with null rates.
    """
    keys = (AUTHORITY, YEAR)
    yearly_df = (
        filter_not_null(fact, AUTHORITY)
        .groupBy(*keys, PERIOD)
        .agg(*volume_totals())
        .groupBy(*keys)
        .agg(
            F.sum("total_completed").alias("total_completed"),
            F.avg("total_waiting").alias("mean_waiting"),
        )
    )
    residents_df = population_df.groupBy(*keys).agg(
        F.sum("residents").alias("residents")
    )

    def per_100k(column_name: str) -> Column:
        return F.when(
            F.col("residents") > 0, F.col(column_name) * 100_000.0 / F.col("residents")
        )

    return null_safe_join(yearly_df, residents_df, keys, "left").withColumns(
        {
            "completed_per_100k": per_100k("total_completed"),
            "waiting_per_100k": per_100k("mean_waiting"),
        }
    )


def _days_and_weeks(input_prefix: str, output_prefix: str) -> list[Column]:
    """Convert both percentiles from integer tenths to day columns followed by week columns."""
    means = {
        f"{output_prefix}_{p}": F.col(f"{input_prefix}_{p}") for p in PERCENTILE_COLUMNS
    }
    day_columns = [(mean / 10).alias(name) for name, mean in means.items()]
    # An integer divided by 7 never produces a rounding tie, so floating-point rounding is safe.
    week_columns = [
        (F.round(mean / DAYS_PER_WEEK) / 10).alias(f"{name}_weeks")
        for name, mean in means.items()
    ]
    return day_columns + week_columns
