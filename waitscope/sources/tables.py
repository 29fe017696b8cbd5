"""Read the publisher's input tables, each a file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from waitscope.operators.cleaning import clean
from waitscope.sources.splits import read_parquet_in_splits


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without transforming it."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def current_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of the current release."""
    return read_parquet_in_splits(spark, f"{data_dir}/wait_release.parquet")


def prior_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of the prior release."""
    return read_parquet_in_splits(spark, f"{data_dir}/prior_release.parquet")


def read_current_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current release as cleaned fact rows."""
    return clean(current_release(spark, data_dir))


def read_prior_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prior release as cleaned fact rows."""
    return clean(prior_release(spark, data_dir))
