"""Recovery of a partial load that wrote only its CSV export or only its fact table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitscope.errors import IncompleteLoadError
from waitscope.folders import is_committed
from waitscope.functions.measures import count_where, sum_or_zero, volume_totals
from waitscope.functions.rounding import to_wide_decimal
from waitscope.operators.checkpoints import checkpoint_with_metrics
from waitscope.plans.build import check_load, write_export
from waitscope.plans.corrections import apply_post_load_changes
from waitscope.plans.warehouse import Load, Warehouse
from waitscope.schema import RAW_COLUMNS, YEAR
from waitscope.settings import DEFAULTS, Settings
from waitscope.sources.fact_table import read_fact, write_fact
from waitscope.sources.interchange import read_export

log = logging.getLogger(__name__)


def resume_load(
    spark: SparkSession, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resume the latest load from its committed export or fact table, and publish it.

    The recovery steps are determined from the stored files alone; the release is not cleaned again.
    Returns the exported and stored row counts per year. Corrections and reloaded years are
    preserved by applying them to the export before it is reconciled with or loaded into the table.
    """
    load = warehouse.last_started
    if _failed_row_count_check(spark, load):
        raise IncompleteLoadError(
            f"{load.root} lost rows as it was written; run the build again"
        )
    if not is_committed(spark, load.export):
        # An unpublished table is safe to export because only its own load job has written to it.
        if load == warehouse.published or not is_committed(spark, load.fact):
            raise IncompleteLoadError(
                f"no finished export in {load.export}; run the build again"
            )
        write_export(read_fact(spark, load.fact), load.export)
    expected = apply_post_load_changes(read_export(spark, load.export), load)
    export_checksums, export_metrics = checkpoint_with_metrics(
        _yearly_checksums(expected, "exported"), rows=sum_or_zero("exported_rows")
    )

    has_mismatch = True
    if is_committed(spark, load.fact):
        report, has_mismatch = _reconcile(export_checksums, read_fact(spark, load.fact))
    if has_mismatch:
        log.warning(
            "the table in %s is incomplete; reloading it from the export", load.fact
        )
        report, has_mismatch = _reconcile(
            export_checksums, write_fact(expected, load.fact)
        )
    if has_mismatch:
        raise IncompleteLoadError(
            f"the table in {load.fact} still differs from its export"
        )
    if not is_committed(spark, load.validation):
        check_load(read_fact(spark, load.fact), export_metrics["rows"], load, settings)
    warehouse.publish(spark, load, settings)
    return report


def _failed_row_count_check(spark: SparkSession, load: Load) -> bool:
    """Return whether the row count check failed, in which case an export would also lack rows."""
    failure_condition = "check_name = 'row_count' AND status = 'FAIL'"
    has_report = is_committed(spark, load.validation)
    return (
        has_report
        and not spark.read.parquet(load.validation).filter(failure_condition).isEmpty()
    )


def _yearly_checksums(fact: DataFrame, prefix: str) -> DataFrame:
    """Compute yearly row counts and totals, plus a checksum to detect a same-sized stale table."""
    hash_inputs = [
        expr for name in RAW_COLUMNS for expr in (F.col(name), F.col(name).isNull())
    ]
    return fact.groupBy(YEAR).agg(
        F.count("*").alias(f"{prefix}_rows"),
        F.sum(to_wide_decimal(F.xxhash64(*hash_inputs))).alias(f"{prefix}_checksum"),
        *volume_totals(),
    )


def _reconcile(
    export_checksums: DataFrame, stored_fact: DataFrame
) -> tuple[DataFrame, bool]:
    """Return the per-year reconciliation report and whether any year has a mismatch."""
    is_match = F.expr(
        "exported_rows = stored_rows AND exported_checksum = stored_checksum"
    )
    report, metrics = checkpoint_with_metrics(
        export_checksums.drop("total_waiting", "total_completed")
        .join(_yearly_checksums(stored_fact, "stored"), YEAR, "full")
        .withColumn("status", F.when(is_match, "PASS").otherwise("FAIL"))
        .drop("exported_checksum", "stored_checksum"),
        failures=count_where(F.col("status") == "FAIL"),
    )
    return report, metrics["failures"] > 0
