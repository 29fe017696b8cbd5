"""End-to-end pipeline for a folder of release files, with an audit log of every run."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitscope.errors import BadFilesError, MissingFilesError
from waitscope.folders import exists, list_entry_numbers, store
from waitscope.plans.background import background_steps
from waitscope.plans.refresh import refresh_warehouse
from waitscope.plans.warehouse import Warehouse
from waitscope.settings import DEFAULTS, Settings
from waitscope.sources.deliveries import FORMATS, open_delivery
from waitscope.sources.fact_table import read_fact_or_empty
from waitscope.sources.manifest import folder_manifest, archive_files

log = logging.getLogger(__name__)

_LOG_SCHEMA = """
    run_number int, status string, bad_files long, stored_rows long, anomalous_rows long,
    new_anomalies long, gone_anomalies long, altered_anomalies long,
    failed_checks int, warned_checks int, release_name string
"""

# Counts logged for a published run: log column -> (source report, filter condition).
_LOG_COUNT_FILTERS = {
    "new_anomalies": ("anomaly_changes", "change = 'new'"),
    "gone_anomalies": ("anomaly_changes", "change = 'gone'"),
    "altered_anomalies": ("anomaly_changes", "change = 'altered'"),
    "failed_checks": ("validation", "status = 'FAIL'"),
    "warned_checks": ("validation", "status = 'WARN'"),
}


def deliver_release(
    spark: SparkSession,
    source: str,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    name: str | None = None,
    prior_name: str | None = None,
    formats: Sequence[str] = FORMATS,
) -> dict[str, DataFrame]:
    """Validate a release's files, publish it if all pass, and append the run to ``delivery_log``.

    Every run writes its ``manifest``, ``file_checks`` and ``malformed_records`` under
    ``runs/<number>``. If there are no files or any is invalid, the run is logged as refused and
    raises, leaving the table, export and views unchanged. Otherwise the files are archived with
    those reports, and the release goes through ``refresh_warehouse``, whose reports are returned.
    By default the release is named after the run and compared with the last published release.
    """
    run_number = max(list_entry_numbers(spark, f"{warehouse.root}/runs"), default=0) + 1
    run_path = f"{warehouse.root}/runs/{run_number}"
    name = name or f"run-{run_number}"
    with background_steps(spark) as submit:
        submit(lambda: store(folder_manifest(spark, source), f"{run_path}/manifest"))
        delivery = open_delivery(spark, source, settings, formats)
        checks_df = store(delivery.checks, f"{run_path}/file_checks")
        if malformed_count := store(
            delivery.malformed, f"{run_path}/malformed_records"
        ).count():
            log.warning(
                "set %d records aside in %s/malformed_records",
                malformed_count,
                run_path,
            )

    entry = {
        "run_number": run_number,
        "release_name": name,
        "bad_files": delivery.bad_files,
    }
    try:
        raw_df = delivery.whole_release()
    except (BadFilesError, MissingFilesError) as error:
        _append_delivery_log(spark, warehouse, entry | {"status": "refused"}, {})
        raise type(error)(f"{error}; see {run_path}/file_checks") from None

    archive_files(spark, source, f"{run_path}/files")
    prior_name = prior_name or _last_published_release(
        spark, warehouse, other_than=name
    )
    reports = refresh_warehouse(
        raw_df, warehouse, name, prior_name, settings, checks_df
    )
    _append_delivery_log(spark, warehouse, entry | {"status": "published"}, reports)
    return reports


def delivery_log(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return one row per finished run, with its status, table row counts and validation results."""
    folder = f"{warehouse.root}/delivery_log"
    if exists(spark, folder):
        return spark.read.schema(_LOG_SCHEMA).parquet(folder)
    return spark.createDataFrame([], _LOG_SCHEMA).limit(0)


def _last_published_release(
    spark: SparkSession, warehouse: Warehouse, other_than: str
) -> str | None:
    published_df = delivery_log(spark, warehouse).filter("status = 'published'")
    prior_runs_df = published_df.filter(F.col("release_name") != other_than)
    return prior_runs_df.agg(F.max_by("release_name", "run_number")).first()[0]


def _append_delivery_log(
    spark: SparkSession,
    warehouse: Warehouse,
    entry: dict,
    reports: dict[str, DataFrame],
) -> None:
    def count_report_rows(report_name: str, condition: str) -> Column:
        if report_name not in reports:
            return F.lit(None)
        return reports[report_name].agg(F.count_if(F.expr(condition))).scalar()

    log_cols = {
        **{name: F.lit(value) for name, value in entry.items()},
        **{name: count_report_rows(*spec) for name, spec in _LOG_COUNT_FILTERS.items()},
    }
    fact_counts_df = read_fact_or_empty(spark, warehouse.fact).selectExpr(
        "count(*) AS stored_rows", "count_if(anomalous_percentile) AS anomalous_rows"
    )
    entry_df = fact_counts_df.withColumns(log_cols).to(
        delivery_log(spark, warehouse).schema
    )
    entry_df.write.mode("append").parquet(f"{warehouse.root}/delivery_log")
