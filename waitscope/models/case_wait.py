"""Predict a patient's wait time as of the day they join the wait list."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitscope.cases.registry import finished_cases, urgency
from waitscope.operators.checkpoints import checkpoint_with_metrics
from waitscope.operators.joins import broadcast_if_small, null_safe_join
from waitscope.schema import HOSPITAL_KEY, PROCEDURE, SERIES

# Grouping keys for the model's factors, from coarsest to finest.
_FACTORS = (("urgency", "transferred"), (PROCEDURE,), HOSPITAL_KEY, SERIES)

# An effect estimated from this many recent cases is shrunk by half.
_SHRINKAGE_CASES = 3.0

# Half-life of the exponential decay applied to case weights, by listing date.
_HALF_LIFE_DAYS = 1460


def predict_case_wait(cases: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return predicted and actual waits for finished cases listed in the inclusive date range.

    Trains on cases closed before ``start_date``. Waits are skewed, so they are modelled on a log
    scale as an intercept plus one effect per factor. Each effect is fitted to the residuals of the
    coarser factors and shrunk towards 0, so rare or unseen categories fall back to those factors.
    ``baseline_days`` is the training median, included for comparison.
    """
    transferred = F.col("prior_case_id").isNotNull().alias("transferred")
    feature_cols = (*SERIES, urgency(), transferred)
    train_df = cases.filter(F.col("closed_on") < start_date)
    age_in_half_lives = F.datediff(F.lit(start_date), "listed_on") / _HALF_LIFE_DAYS
    cells, train_metrics = checkpoint_with_metrics(
        finished_cases(train_df, *feature_cols, "listed_on")
        .withColumn("weight", F.pow(F.lit(0.5), age_in_half_lives))
        .groupBy(*SERIES, "urgency", "transferred")
        .agg(
            F.sum("weight").alias("weight"),
            F.expr("sum(weight * log1p(wait_days)) / sum(weight)").alias("log_wait"),
        ),
        level=F.expr("sum(weight * log_wait) / sum(weight)"),
    )

    intercept = F.lit(train_metrics["level"]).cast("double")
    test_df = finished_cases(
        cases.filter(F.col("listed_on").between(start_date, end_date)), *feature_cols
    )
    cells, test_df = (df.withColumn("estimate", intercept) for df in (cells, test_df))
    effect = F.expr("sum(weight * (log_wait - estimate))") / (
        F.sum("weight") + _SHRINKAGE_CASES
    )
    for factor_cols in _FACTORS:
        effects, metrics = checkpoint_with_metrics(
            cells.groupBy(*factor_cols).agg(effect.alias("effect")), rows=F.count("*")
        )
        effects = broadcast_if_small(effects, metrics["rows"])
        cells, test_df = (
            _with_effect(df, effects, factor_cols) for df in (cells, test_df)
        )

    # This aggregate keeps one count per distinct number of days, and combines them map-side.
    median = F.expr("int(percentile_disc(0.5) WITHIN GROUP (ORDER BY wait_days))")
    return test_df.select(
        "case_id",
        F.expr("if(estimate < 0, 0D, expm1(estimate))").alias("predicted_days"),
        finished_cases(train_df).agg(median).scalar().alias("baseline_days"),
        F.col("wait_days").alias("actual_days"),
    )


def _with_effect(
    df: DataFrame, effects: DataFrame, factor_cols: tuple[str, ...]
) -> DataFrame:
    joined = null_safe_join(df, effects, factor_cols, "left")
    return joined.withColumn("estimate", F.expr("estimate + coalesce(effect, 0)")).drop(
        "effect"
    )
