"""Full loads that build the export, fact table and views from a raw release or workbook folder."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from waitscope.errors import IncompleteLoadError
from waitscope.folders import store
from waitscope.operators.checkpoints import checkpoint_as_parquet
from waitscope.operators.cleaning import clean
from waitscope.plans.background import background_steps
from waitscope.plans.warehouse import Load, Warehouse
from waitscope.quality.validation import validate_fact
from waitscope.settings import DEFAULTS, Settings
from waitscope.sources import interchange
from waitscope.sources.fact_table import write_fact
from waitscope.sources.interchange import read_export
from waitscope.sources.quarantine import quarantine_invalid_rows
from waitscope.sources.workbooks import Workbooks, decode_workbooks, list_workbook_files

log = logging.getLogger(__name__)

# Compress exports: one is retained per load, and plain text is about 20 times the table's size.
write_export = partial(interchange.write_export, compressed=True)


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for a load: read from the source, kept after cleaning, and stored in the table."""

    raw_rows: int
    clean_rows: int
    loaded_rows: int


def publish_release(
    raw_df: DataFrame, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> LoadCounts:
    """Replace the warehouse's export and fact table with a release, and create the views.

    The release is cleaned once, written to a new load's table, and exported from there. Readers
    switch over only when both writes are complete, so a missing column, an invalid row under
    ``settings.strict`` or a failed write leaves the published release unchanged.
    """
    load = warehouse.new_load()
    raw_metrics = Observation()
    clean_metrics = Observation()
    fact_df = _observe_row_count(clean(raw_df, settings), clean_metrics)
    with background_steps(raw_df.sparkSession) as submit:
        quarantine_future = submit(
            quarantine_invalid_rows,
            _observe_row_count(raw_df, raw_metrics),
            load.quarantine,
            settings,
        )
        if settings.strict:
            quarantine_future.result()
        stored_df = write_fact(fact_df, load.fact)
        export_future = submit(write_export, stored_df, load.export)
        check_future = submit(
            check_load, stored_df, clean_metrics.get["rows"], load, settings
        )
        warehouse.publish(
            raw_df.sparkSession,
            load,
            settings,
            after=[quarantine_future, export_future, check_future],
        )
    return _report_load_counts(
        load,
        LoadCounts(
            raw_metrics.get["rows"], clean_metrics.get["rows"], check_future.result()
        ),
    )


def build_from_workbooks(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
) -> LoadCounts:
    """Rebuild the warehouse from a folder of workbooks, staging through the CSV export.

    A workbook that is unreadable, lacks a header or contains an invalid row is rejected entirely;
    the others still load. The ``workbook_load_log`` report records each file's status.
    """
    workbooks = Workbooks(
        checkpoint_as_parquet(decode_workbooks(list_workbook_files(spark, source)))
    )
    load_log_df = store(
        workbooks.load_log(settings), warehouse.report("workbook_load_log")
    )
    rejected_count, raw_rows = load_log_df.selectExpr(
        "count_if(status != 'loaded')", "coalesce(sum(raw_rows), 0)"
    ).first()
    if rejected_count:
        log.warning(
            "refused %d workbooks; see %s",
            rejected_count,
            warehouse.report("workbook_load_log"),
        )

    load = warehouse.new_load()
    clean_metrics = Observation()
    with background_steps(spark) as submit:
        quarantine_future = submit(
            quarantine_invalid_rows, workbooks.rows(), load.quarantine, settings
        )
        if settings.strict:
            quarantine_future.result()
        write_export(
            _observe_row_count(
                workbooks.accepted_fact(load_log_df, settings), clean_metrics
            ),
            load.export,
        )
        stored_df = write_fact(read_export(spark, load.export), load.fact)
        check_future = submit(
            check_load, stored_df, clean_metrics.get["rows"], load, settings
        )
        warehouse.publish(
            spark, load, settings, after=[quarantine_future, check_future]
        )
    return _report_load_counts(
        load, LoadCounts(raw_rows, clean_metrics.get["rows"], check_future.result())
    )


def check_load(
    stored: DataFrame, clean_rows: int, load: Load, settings: Settings
) -> int:
    """Write post-load validation results and return the row count. Raise on a count mismatch."""
    checks_df = store(validate_fact(stored, clean_rows, settings), load.validation)
    loaded_rows = checks_df.filter("check_name = 'row_count'").first().observed
    if loaded_rows != clean_rows:
        raise IncompleteLoadError(
            f"{load.fact} holds {loaded_rows} rows instead of {clean_rows}"
        )
    return loaded_rows


def _observe_row_count(rows: DataFrame, observation: Observation) -> DataFrame:
    return rows.observe(observation, F.count("*").alias("rows"))


def _report_load_counts(load: Load, counts: LoadCounts) -> LoadCounts:
    log.info("published %s: %s", load.root, counts)
    return counts
