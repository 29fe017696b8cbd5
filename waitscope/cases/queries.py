"""Run the case analyses with default settings on the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from waitscope.cases import (
    access,
    checks,
    overtaking,
    percentiles,
    registry,
    release,
    sketches,
    still_waiting,
    transfers,
)
from waitscope.folders import store
from waitscope.operators.checkpoints import new_work_folder
from waitscope.schema import RAW_COLUMNS
from waitscope.sources.tables import read_table


def case_fiscal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's listing and closing fiscal periods and its wait in days."""
    return registry.case_fiscal_periods(_read_cases(spark, data_dir))


def registry_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, invalid and stale case records per hospital."""
    return checks.registry_faults(_read_cases(spark, data_dir))


def release_from_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the release built from case records and return it with the raw column names."""
    release_df = release.release_from_cases(_read_cases(spark, data_dir))
    return store(release_df, new_work_folder(spark, "release")).toDF(*RAW_COLUMNS)


def suppression_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias from small-cell suppression in each authority's weighted median wait."""
    return release.suppression_bias(_read_cases(spark, data_dir))


def true_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact regional wait percentiles and the error of the weighted-mean approximation."""
    return percentiles.true_percentiles(_read_cases(spark, data_dir))


def urgency_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's wait percentiles by urgency."""
    return percentiles.urgency_segments(_read_cases(spark, data_dir))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients who joined wait lists."""
    return sketches.approx_distinct_patients(_read_cases(spark, data_dir))


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per hospital and year, then merge them to estimate percentiles at each level."""
    wait_sketches = sketches.build_wait_sketches(_read_cases(spark, data_dir))
    return sketches.percentiles_from_sketches(
        store(wait_sketches, new_work_folder(spark, "summaries"))
    )


def long_waiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the elapsed waits of cases still open at each quarter end."""
    return still_waiting.long_waiters(_read_cases(spark, data_dir))


def wait_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of still waiting at the target days, including censored cases."""
    return still_waiting.wait_survival(_read_cases(spark, data_dir))


def age_standardised_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age-standardised surgery rates per authority."""
    population = read_table(spark, data_dir, "area_population")
    return access.age_standardised_rates(_read_cases(spark, data_dir), population)


def queue_overtaking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each queue's cases are treated out of listing order."""
    return overtaking.queue_overtaking(_read_cases(spark, data_dir))


def transfer_chain_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transferred patients' total waits, measured from their first listing."""
    return transfers.transfer_chain_waits(_read_cases(spark, data_dir))


def _read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wait_cases")
