"""Wait analyses covering untreated patients, who are excluded from completed-case percentiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitscope.cases.registry import (
    deduplicate_cases,
    has_ordered_dates,
    open_at_quarter_ends,
)
from waitscope.functions.fiscal import quarter_end_date, fiscal_year_of_date
from waitscope.functions.measures import count_where, sum_or_zero
from waitscope.operators.histograms import histogram, percentiles
from waitscope.schema import HOSPITAL_KEY, PROCEDURE, YEAR
from waitscope.settings import DEFAULTS, Settings

# Allow for floating-point error: a product that should equal 0.5 can be slightly above it.
_MEDIAN_SURVIVAL_THRESHOLD = 0.500000001


def long_waiters(cases: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarise the elapsed waits of each hospital's open cases as of every quarter end."""
    keys = (*HOSPITAL_KEY, "quarter_end")
    open_cases = (
        open_at_quarter_ends(cases, (*HOSPITAL_KEY, "listed_on"), settings)
        .withColumn("quarter_end", quarter_end_date(F.col("index")))
        .withColumn("days", F.datediff("quarter_end", "listed_on"))
    )
    over_target_aggs = [
        sum_or_zero(F.when(F.col("days") > days, F.col("frequency"))).alias(
            f"over_{days}_days"
        )
        for days in _target_days(settings)
    ]
    return (
        histogram(open_cases, keys, "days", weight="cases")
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("open_cases"),
            *over_target_aggs,
            *percentiles("days", {"median_days": 50}),
            F.max("days").alias("longest_days"),
        )
    )


def wait_survival(cases: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate the probability of still waiting at the target days, by procedure and listing year.

    Uses the Kaplan-Meier estimator. Patients who left without surgery, or were still listed on the
    extract date, are right-censored at their last observed day.
    """
    keys = (PROCEDURE, YEAR)
    extract_date = F.lit(settings.extract_date)
    observations = deduplicate_cases(
        cases.filter(has_ordered_dates() & (F.col("listed_on") <= extract_date)),
        PROCEDURE,
        fiscal_year_of_date(F.col("listed_on")).alias(YEAR),
        F.datediff(F.least("closed_on", extract_date), "listed_on").alias("days"),
        (
            (F.col("outcome") == "completed") & (F.col("closed_on") <= extract_date)
        ).alias("treated"),
    )

    # Each window partition holds only one row per distinct wait duration.
    cumulative_window = Window.partitionBy(*keys).orderBy("days")
    exits = F.col("leaving")
    survival = F.col("survival")
    at_risk = (
        F.sum(exits).over(Window.partitionBy(*keys))
        - F.sum(exits).over(cumulative_window)
        + exits
    )
    survival_aggs = [
        F.min(F.when(F.col("days") <= days, survival).otherwise(1.0)).alias(
            f"still_waiting_{days}"
        )
        for days in _target_days(settings)
    ]
    return (
        observations.groupBy(*keys, "days")
        .agg(
            F.count("*").alias("leaving"), count_where(F.col("treated")).alias("events")
        )
        .withColumn("hazard", F.col("events") / at_risk)
        .withColumn("survival", F.product(1 - F.col("hazard")).over(cumulative_window))
        .groupBy(*keys)
        .agg(
            F.sum(exits).alias("case_count"),
            F.sum("events").alias("event_count"),
            *survival_aggs,
            F.min(F.when(survival <= _MEDIAN_SURVIVAL_THRESHOLD, F.col("days"))).alias(
                "median_days"
            ),
        )
    )


def _target_days(settings: Settings) -> list[int]:
    return sorted({settings.p50_target_days, settings.p90_target_days})
