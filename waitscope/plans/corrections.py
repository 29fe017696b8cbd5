"""Incremental fact table updates that rewrite only the affected year partitions.

Each change is logged alongside the table before it is applied. The table always equals the export
plus the logged changes, so it can be rebuilt and an interrupted update can be completed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from waitscope.folders import is_committed, list_entry_numbers, store
from waitscope.operators.checkpoints import checkpoint_with_metrics
from waitscope.operators.cleaning import clean
from waitscope.plans.warehouse import Load, Warehouse
from waitscope.releases.revisions import (
    VALID_REVISION_SCHEMA,
    apply_revisions,
    latest_revisions,
    unusable_revisions,
    clean_revisions,
)
from waitscope.schema import FACT_SCHEMA, YEAR
from waitscope.settings import DEFAULTS, Settings
from waitscope.sources.fact_table import (
    read_fact,
    read_fact_or_empty,
    overwrite_year_partitions,
)

# Files written before the first merge have no revision_id column, so it reads as null.
REVISED_FACT_SCHEMA = StructType([*FACT_SCHEMA, StructField("revision_id", LongType())])


def reload_year(
    raw_df: DataFrame, warehouse: Warehouse, year: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite one fiscal year with the release's rows for it, if any, and return the table.

    Corrections previously merged into that year are reapplied to the new rows.
    """
    spark = raw_df.sparkSession
    load = warehouse.published
    versions_path = f"{load.reloaded_years}/{year:d}"
    version = max(list_entry_numbers(spark, versions_path), default=0) + 1
    year_df = store(
        clean(raw_df, settings).filter(F.col(YEAR) == year),
        f"{versions_path}/{version}",
    )
    overwrite_year_partitions(_apply_corrections(year_df, load), load.fact, [year])
    warehouse.publish(spark, load, settings)
    return read_fact(spark, load.fact)


def merge_revisions(
    feed_df: DataFrame, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge a correction feed into the stored table, and return it with each row's ``revision_id``.

    The latest revision is chosen across all corrections merged since the last full load, so the
    merge is idempotent and the feed may arrive in batches, in any order. Messages that can't be
    applied are written to the ``unusable_revisions`` report.
    """
    spark = feed_df.sparkSession
    load = warehouse.published
    stored_df = read_fact(spark, load.fact, REVISED_FACT_SCHEMA)
    store(unusable_revisions(feed_df, settings), warehouse.report("unusable_revisions"))
    latest_df, metrics = checkpoint_with_metrics(
        latest_revisions(clean_revisions(feed_df, settings)), years=F.collect_set(YEAR)
    )
    latest_df.hint("rebalance", YEAR).write.mode("append").partitionBy(YEAR).parquet(
        load.corrections
    )
    overwrite_year_partitions(
        _apply_corrections(stored_df, load), load.fact, metrics["years"]
    )
    warehouse.publish(spark, load, settings)
    return read_fact(spark, load.fact, REVISED_FACT_SCHEMA)


def apply_post_load_changes(loaded_df: DataFrame, load: Load) -> DataFrame:
    """Replay year reloads and corrections on the originally loaded rows to get the current table."""
    spark = loaded_df.sparkSession
    reloads = _latest_reloads(spark, load)
    fact_df = loaded_df.filter(~F.col(YEAR).isin(*reloads))
    for folder in reloads.values():
        fact_df = fact_df.unionByName(read_fact(spark, folder))
    return _apply_corrections(fact_df, load)


def _apply_corrections(fact_df: DataFrame, load: Load) -> DataFrame:
    corrections_df = read_fact_or_empty(
        fact_df.sparkSession, load.corrections, VALID_REVISION_SCHEMA
    )
    return apply_revisions(fact_df, latest_revisions(corrections_df))


def _latest_reloads(spark: SparkSession, load: Load) -> dict[int, str]:
    return {
        year: folder
        for year in list_entry_numbers(spark, load.reloaded_years)
        for version in list_entry_numbers(spark, f"{load.reloaded_years}/{year}")
        if is_committed(spark, folder := f"{load.reloaded_years}/{year}/{version}")
    }
