"""Warehouse job entry points. Each reads the tables in ``data_dir`` and writes to a new folder."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitscope.analyses.views import summarise_views, summarise_catalog_by_year
from waitscope.folders import store
from waitscope.operators.checkpoints import new_work_folder
from waitscope.plans import corrections
from waitscope.plans.build import publish_release
from waitscope.plans.refresh import archive_release, refresh_warehouse
from waitscope.plans.warehouse import Warehouse
from waitscope.quality.validation import control_totals
from waitscope.schema import AUTHORITY, PERIOD
from waitscope.settings import DEFAULTS
from waitscope.sources.fact_table import write_fact
from waitscope.sources.splits import create_small_split_session
from waitscope.sources.tables import (
    read_current_fact,
    current_release,
    read_prior_fact,
    prior_release,
    read_table,
)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current release and summarise the fact table and each view."""
    publish_release(current_release(spark, data_dir), _new_warehouse(spark))
    return summarise_views(spark)


def catalog_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each release to the catalog in turn and summarise it from a new session."""
    warehouse = Warehouse(
        new_work_folder(spark, "warehouse"), f"waits_{uuid.uuid4().hex}"
    )
    release_readers = {"prior": prior_release, "new": current_release}
    for name, read_release in release_readers.items():
        publish_release(read_release(spark, data_dir), warehouse)
        summary_df = summarise_catalog_by_year(
            create_small_split_session(spark), warehouse.database
        )
        store(
            summary_df.select(F.lit(name).alias("release_name"), "*"),
            warehouse.report(name),
        )
    return spark.read.parquet(*map(warehouse.report, release_readers))


def quarterly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the prior release, refresh it with the current one and return changes per quarter."""
    warehouse = _new_warehouse(spark)
    publish_release(
        archive_release(prior_release(spark, data_dir), warehouse, "prior"), warehouse
    )
    reports = refresh_warehouse(
        current_release(spark, data_dir), warehouse, "current", "prior"
    )
    return reports["period_changes"]


def replace_provisional_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prior release, then reload only the provisional year from the current one."""
    warehouse = _new_warehouse(spark)
    write_fact(read_prior_fact(spark, data_dir), warehouse.fact)
    year = int(DEFAULTS.provisional_year[:4])
    stored_df = corrections.reload_year(
        current_release(spark, data_dir), warehouse, year
    )
    return control_totals(stored_df, AUTHORITY, PERIOD).drop(
        "suppressed_rows", "anomalous_rows"
    )


def merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current release, then merge the correction feed into it."""
    warehouse = _new_warehouse(spark)
    write_fact(read_current_fact(spark, data_dir), warehouse.fact)
    return corrections.merge_revisions(
        read_table(spark, data_dir, "wait_revisions"), warehouse
    )


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(new_work_folder(spark, "warehouse"))
