"""Read and write the fact table, stored as Parquet partitioned by fiscal year.

Data is finalized one year at a time, so it is also overwritten by year. Single-year queries benefit
from partition pruning.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waitscope.folders import exists, overwrite_writer, write_partitioned
from waitscope.schema import FACT_SCHEMA, YEAR
from waitscope.sources.splits import read_parquet_in_splits


def read_fact(
    spark: SparkSession, path: str, schema: StructType = FACT_SCHEMA
) -> DataFrame:
    """Read the fact table with its columns in schema order."""
    return read_parquet_in_splits(spark, path, schema).selectExpr(*schema.names)


def read_fact_or_empty(
    spark: SparkSession, path: str, schema: StructType = FACT_SCHEMA
) -> DataFrame:
    """Read the fact table, or return an empty DataFrame if it doesn't exist."""
    if exists(spark, path):
        return read_fact(spark, path, schema)
    return spark.createDataFrame([], schema).limit(0)


def write_fact(fact: DataFrame, path: str) -> DataFrame:
    """Overwrite the whole table, dropping all existing partitions, and read it back."""
    write_partitioned(fact.sparkSession, overwrite_writer(fact, path), YEAR, path)
    return read_fact(fact.sparkSession, path)


def overwrite_year_partitions(
    fact: DataFrame, path: str, years: Collection[int]
) -> None:
    """Overwrite the given year partitions from ``fact``, which may be derived from the same table.

    Spark stages the new files and commits them only after every task succeeds, so a retried task
    can still read the old ones. Dynamic partition overwrite only replaces years that have rows, so
    the remaining requested years are truncated afterwards.
    """
    written = Observation()
    rows = fact.filter(F.col(YEAR).isin(*years)).observe(
        written, F.collect_set(YEAR).alias(YEAR)
    )
    write_partitioned(
        fact.sparkSession,
        overwrite_writer(rows, path, partitions="dynamic"),
        YEAR,
        path,
    )
    for empty_year in set(years) - set(written.get[YEAR]):
        fact.drop(YEAR).limit(0).write.mode("overwrite").parquet(
            f"{path}/{YEAR}={empty_year:d}"
        )
