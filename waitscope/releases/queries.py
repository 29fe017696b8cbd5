"""Release comparison and revision queries over the input tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from waitscope.folders import store
from waitscope.operators.checkpoints import new_work_folder
from waitscope.operators.shuffles import run_with_scaled_shuffle_partitions
from waitscope.releases import comparison, renames, revisions
from waitscope.sources.tables import (
    read_current_fact,
    current_release,
    read_prior_fact,
    prior_release,
    read_table,
)


def compare_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both releases on four metrics and check each delta against its expected range."""
    return comparison.compare_releases(*_both_facts(spark, data_dir))


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return authorities, hospitals and procedures added or removed since the prior release."""
    prior = prior_release(spark, data_dir)
    return comparison.category_drift(prior, current_release(spark, data_dir))


def anomaly_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomalous rows added, removed or changed since the prior release."""
    facts = _both_facts(spark, data_dir)
    return run_with_scaled_shuffle_partitions(comparison.anomaly_diff(*facts), *facts)


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every added, removed or revised key with its prior and new measures."""
    facts = _both_facts(spark, data_dir)
    return run_with_scaled_shuffle_partitions(
        comparison.release_changes(*facts), *facts
    )


def restatement_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revisions to each past quarter."""
    facts = _both_facts(spark, data_dir)
    return run_with_scaled_shuffle_partitions(
        comparison.restatement_by_period(*facts), *facts
    )


def compliance_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return compliance results that changed between releases."""
    return comparison.compliance_flips(*_both_facts(spark, data_dir))


def renamed_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renames by matching removed and added hospitals on their published history."""
    return renames.renamed_hospitals(*_both_facts(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of revisions, with each version's validity range."""
    history = revisions.revision_history(read_table(spark, data_dir, "wait_revisions"))
    return store(history, new_work_folder(spark, "history"))


def backlog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's total backlog as of the end of each day on which it was revised."""
    feed = read_table(spark, data_dir, "wait_revisions")
    return revisions.backlog_as_of(read_current_fact(spark, data_dir), feed)


def _both_facts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_prior_fact(spark, data_dir), read_current_fact(spark, data_dir)
