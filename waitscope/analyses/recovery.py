"""Measure backlog recovery against the pre-disruption baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitscope.functions.measures import volume_totals
from waitscope.functions.rounding import rounded_percent, rounded_ratio, to_wide_decimal
from waitscope.operators.joins import with_global_aggregates
from waitscope.operators.selection import filter_not_null, filter_named_procedures
from waitscope.schema import (
    AUTHORITY,
    COUNTS,
    HOSPITAL_KEY,
    PERIOD,
    PERIOD_COLUMNS,
    PROCEDURE,
    YEAR,
)
from waitscope.settings import DEFAULTS, Settings


def backlog_recovery(fact: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each quarter's total backlog, completion rate and change from the baseline year mean.

    Includes all fact rows. The two baseline columns are named after the baseline year, and are
    null if that year is missing from the table.
    """
    quarterly_df = with_global_aggregates(
        fact.groupBy(*PERIOD_COLUMNS).agg(*volume_totals()),
        # Keep the baseline sum and count separate so the mean stays exact.
        *(
            agg_func(_baseline_value(f"total_{measure}", settings)).alias(
                f"{measure}_{agg_suffix}"
            )
            for measure in COUNTS
            for agg_suffix, agg_func in (("sum", F.sum), ("quarters", F.count))
        ),
    )
    year_suffix = f"{settings.baseline_year}_{(settings.baseline_year + 1) % 100:02d}"
    baseline_columns = [
        rounded_ratio(
            to_wide_decimal(F.col(f"{measure}_sum")), F.col(f"{measure}_quarters")
        )
        .cast("double")
        .alias(f"baseline_avg_{measure}_{year_suffix}")
        for measure in COUNTS
    ]
    waiting = to_wide_decimal(F.col("total_waiting"))
    completed = F.col("total_completed")
    scaled_excess = waiting * F.col("waiting_quarters") - F.col("waiting_sum")
    return quarterly_df.select(
        *PERIOD_COLUMNS,
        "total_waiting",
        "total_completed",
        rounded_percent(completed, waiting + completed).alias("completion_rate_pct"),
        *baseline_columns,
        rounded_percent(scaled_excess, F.col("waiting_sum")).alias(
            "waiting_vs_baseline_pct"
        ),
    ).orderBy(PERIOD, "fiscal_year")


def hospital_recovery(fact: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each hospital's peak backlog since the disruption and when it recovered to baseline.

    Hospitals without baseline data are excluded. Missing quarters are skipped, not treated as 0.
    """
    hospital_window = Window.partitionBy(*HOSPITAL_KEY)
    baseline = _baseline_value("waiting", settings)
    since_disruption = F.col(YEAR) >= settings.disruption_start
    peak_sort_key = F.struct("waiting", (-F.col(PERIOD)).alias("negated_period"))

    quarterly_df = (
        filter_not_null(fact, *HOSPITAL_KEY, "waiting")
        .filter(F.col(YEAR) >= min(settings.baseline_year, settings.disruption_start))
        .groupBy(*HOSPITAL_KEY, YEAR, PERIOD)
        .agg(F.sum("waiting").alias("waiting"))
        .withColumns(
            {
                "baseline_sum": F.sum(baseline).over(hospital_window),
                "baseline_quarters": F.count(baseline).over(hospital_window),
                "peak": F.max(F.when(since_disruption, peak_sort_key)).over(
                    hospital_window
                ),
            }
        )
        .filter("baseline_quarters > 0")
    )

    def scaled_excess(column_name: str) -> Column:
        """Return the excess over the baseline mean, times the number of baseline quarters."""
        return to_wide_decimal(F.col(column_name)) * F.col("baseline_quarters") - F.col(
            "baseline_sum"
        )

    peak_period = -F.col("peak.negated_period")
    is_recovered = (F.col(PERIOD) > peak_period) & (scaled_excess("waiting") <= 0)
    return (
        quarterly_df.groupBy(*HOSPITAL_KEY, "baseline_sum", "baseline_quarters", "peak")
        .agg(
            F.min(F.when(is_recovered, F.col(PERIOD))).alias("recovered_period"),
            F.max(PERIOD).alias("latest_period"),
            F.max_by("waiting", PERIOD).alias("latest_waiting"),
        )
        .select(
            *HOSPITAL_KEY,
            F.try_divide("baseline_sum", "baseline_quarters").alias("baseline_waiting"),
            peak_period.alias("peak_period"),
            F.col("peak.waiting").alias("peak_waiting"),
            "recovered_period",
            "latest_period",
            "latest_waiting",
            rounded_percent(
                scaled_excess("latest_waiting"), F.col("baseline_sum")
            ).alias("latest_vs_baseline_pct"),
        )
    )


def disruption_shortfall(fact: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the cumulative surgery shortfall since the disruption, per authority and procedure.

    Each quarter is compared with the same quarter of the baseline year to account for seasonality.
    """
    keys = (AUTHORITY, PROCEDURE)
    in_baseline = F.col(YEAR) == settings.baseline_year
    since_disruption = F.col(YEAR) >= settings.disruption_start
    seasonal_window = Window.partitionBy(*keys, "quarter_number")
    baseline_completed = F.max(_baseline_value("total_completed", settings)).over(
        seasonal_window
    )
    cumulative_shortfall = F.sum("shortfall").over(
        Window.partitionBy(*keys).orderBy(PERIOD)
    )

    return (
        filter_not_null(filter_named_procedures(fact, settings), AUTHORITY, "completed")
        .filter(in_baseline | since_disruption)
        .groupBy(*keys, YEAR, "quarter_number", PERIOD)
        .agg(F.sum("completed").alias("total_completed"))
        .repartition(*keys)
        .withColumn("baseline_completed", baseline_completed)
        .filter(since_disruption & F.col("baseline_completed").isNotNull())
        .withColumn("shortfall", F.col("baseline_completed") - F.col("total_completed"))
        .withColumn("cumulative_shortfall", cumulative_shortfall)
        .withColumn("caught_up", F.col("cumulative_shortfall") <= 0)
        .drop(YEAR, "quarter_number")
    )


def _baseline_value(column_name: str, settings: Settings) -> Column:
    """Return the column's value for rows in the baseline year, and null otherwise."""
    return F.when(F.col(YEAR) == settings.baseline_year, F.col(column_name))
