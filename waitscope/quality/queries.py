"""Data quality queries that run with default settings on the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from waitscope.folders import store
from waitscope.operators.checkpoints import new_work_folder
from waitscope.plans.background import background_steps
from waitscope.quality import (
    continuity,
    labels,
    profiles,
    quick_look,
    raw_profile,
    suppression,
    validation,
)
from waitscope.sources.fact_table import write_fact
from waitscope.sources.tables import read_current_fact, current_release, prior_release


def release_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw release's size and its missing, added and reordered columns."""
    return raw_profile.release_schema_check(current_release(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that cleaning drops as subtotals, quarantines and retains."""
    return raw_profile.stage_counts(current_release(spark, data_dir))


def inspect_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw release and store the result as a baseline for later releases."""
    profile = raw_profile.inspect_release(current_release(spark, data_dir))
    return store(profile, new_work_folder(spark, "profile"))


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both releases' profiles and compare the current one with the stored baseline."""
    folder = new_work_folder(spark, "profiles")
    with background_steps(spark) as submit:
        submit(
            profiles.store_profile, prior_release(spark, data_dir), f"{folder}/prior"
        )
        current = profiles.store_profile(
            current_release(spark, data_dir), f"{folder}/current"
        )
    baseline = profiles.read_profile(spark, f"{folder}/prior")
    store(profiles.column_drift(baseline, current), f"{folder}/column_drift")
    return profiles.profile_drift(baseline, current)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and blanks in each raw column."""
    return raw_profile.null_profile(current_release(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range, mean, exact median and negative count of each raw measure."""
    return raw_profile.numeric_profile(current_release(spark, data_dir))


def subtotal_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per subtotal label and the waiting cases they would double-count."""
    return raw_profile.subtotal_label_counts(current_release(spark, data_dir))


def unparsed_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the unparseable measure values that cleaning converts to null."""
    return raw_profile.unparsed_value_profile(current_release(spark, data_dir))


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct count and first ten values of each label column."""
    return labels.category_coverage(current_release(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ only in case or whitespace."""
    return labels.label_variants(current_release(spark, data_dir))


def suppression_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile percentile suppression by year, authority and procedure."""
    return suppression.suppression_profile(read_current_fact(spark, data_dir))


def wait_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each authority's yearly volume covered by the wait time analyses."""
    return suppression.wait_coverage(read_current_fact(spark, data_dir))


def anomalous_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that report completed surgeries but no median wait."""
    return suppression.anomalous_rows(read_current_fact(spark, data_dir))


def masked_backlog_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds on each authority's true backlog, accounting for masked small counts."""
    return suppression.masked_backlog_bounds(current_release(spark, data_dir))


def validate_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, read it back and run the post-load checks."""
    observation = Observation()
    fact = read_current_fact(spark, data_dir).observe(
        observation, F.count("*").alias("rows")
    )
    stored_fact = write_fact(fact, new_work_folder(spark, "fact"))
    return validation.validate_fact(stored_fact, observation.get["rows"])


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys and flag whether their rows are identical or conflicting."""
    return validation.duplicate_keys(read_current_fact(spark, data_dir))


def subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the release's published subtotals with the sums of its detail rows."""
    return validation.subtotal_reconciliation(current_release(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of missing quarters within each hospital and procedure's time series."""
    return continuity.reporting_gaps(read_current_fact(spark, data_dir))


def hospital_authority_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hospitals that moved to another authority."""
    return continuity.hospital_authority_moves(read_current_fact(spark, data_dir))


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of each measure by year using approximate quantiles."""
    return quick_look.approx_numeric_profile(read_current_fact(spark, data_dir))


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of the latest quarter's data, stratified by authority."""
    return quick_look.spot_check_sample(read_current_fact(spark, data_dir))
