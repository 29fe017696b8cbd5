"""Run the models on the input tables in ``data_dir``. Predictions are evaluated on 2023/24."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waitscope.models import breach, case_wait, forecast, hospital_effects, peer_groups
from waitscope.sources.tables import read_current_fact, read_table

# The latest year with finalized data, held out from training.
HELD_OUT_YEAR = 2023


def forecast_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every wait list four quarters ahead, alongside the actual values."""
    return forecast.forecast_backlog(
        read_current_fact(spark, data_dir), HELD_OUT_YEAR - 1
    )


def predict_target_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each procedure and authority misses a target next quarter."""
    return breach.predict_target_breach(
        read_current_fact(spark, data_dir), HELD_OUT_YEAR * 10 + 1
    )


def predict_case_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each case's wait as of its listing date, alongside the actual wait."""
    cases = read_table(spark, data_dir, "wait_cases")
    start_date = date(HELD_OUT_YEAR, 4, 1)
    end_date = date(HELD_OUT_YEAR + 1, 3, 31)
    return case_wait.predict_case_wait(cases, start_date, end_date)


def hospital_wait_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hospital's effect on wait times, controlling for procedure and quarter."""
    return hospital_effects.hospital_wait_effects(read_current_fact(spark, data_dir))


def hospital_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hospitals into peer groups by procedure mix."""
    return peer_groups.hospital_peer_groups(read_current_fact(spark, data_dir))
