"""Quarterly full refresh that replaces the published release with a new one."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitscope.errors import MissingFilesError, UnsafeFolderError
from waitscope.folders import is_committed, store
from waitscope.operators.cleaning import clean, require_raw_columns
from waitscope.plans.background import background_steps
from waitscope.plans.build import publish_release
from waitscope.plans.warehouse import Warehouse
from waitscope.quality.profiles import profile_drift, read_profile, store_profile
from waitscope.quality.raw_profile import release_schema_check
from waitscope.releases.comparison import anomaly_diff, category_drift, compare_releases
from waitscope.schema import COUNTS, PERIOD
from waitscope.settings import DEFAULTS, Settings
from waitscope.sources.fact_table import read_fact, read_fact_or_empty


def archive_release(
    raw: DataFrame, warehouse: Warehouse, release_name: str
) -> DataFrame:
    """Archive a raw release under its name for comparison with later releases."""
    return store(require_raw_columns(raw), warehouse.release(release_name))


def refresh_warehouse(
    raw: DataFrame,
    warehouse: Warehouse,
    release_name: str,
    prior_name: str | None = None,
    settings: Settings = DEFAULTS,
    file_checks: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Archive, profile and publish a release, then compare it with the archived ``prior_name``.

    Each release restates all history, so the old table is fully replaced. A missing column fails
    the job before anything is written; other findings do not. Reports are stored under the release
    name and returned keyed by report name. ``anomaly_changes`` and ``period_changes`` compare the
    table before and after the refresh; the other comparisons require a prior release. Data read
    from files no longer has its original headers, so pass ``file_checks`` to use as the
    ``schema_check`` report.
    """
    spark = raw.sparkSession
    raw = require_raw_columns(raw)
    if release_name == prior_name:
        raise UnsafeFolderError(
            f"the new release needs a name other than {prior_name!r}"
        )
    if prior_name and not is_committed(spark, warehouse.release(prior_name)):
        raise MissingFilesError(f"no release named {prior_name!r} has been archived")
    old_fact = read_fact_or_empty(spark, warehouse.fact)
    report_futures = {}
    with background_steps(spark) as submit:

        def submit_report(name: str, df: DataFrame) -> None:
            report_futures[name] = submit(
                store, df, warehouse.report(f"{release_name}/{name}")
            )

        raw = archive_release(raw, warehouse, release_name)
        profile_future = submit(
            store_profile, raw, warehouse.profile(release_name), settings
        )
        submit_report(
            "schema_check",
            release_schema_check(raw) if file_checks is None else file_checks,
        )
        publish_release(raw, warehouse, settings)

        new_fact = read_fact(spark, warehouse.fact)
        submit_report("validation", spark.read.parquet(warehouse.published.validation))
        submit_report("anomaly_changes", anomaly_diff(old_fact, new_fact))
        submit_report("period_changes", _period_changes(old_fact, new_fact))
        if prior_name:
            prior_raw = spark.read.parquet(warehouse.release(prior_name))
            prior_fact = clean(prior_raw, replace(settings, strict=False))
            submit_report("category_drift", category_drift(prior_raw, raw))
            submit_report("release_metrics", compare_releases(prior_fact, new_fact))
            if baseline := read_profile(spark, warehouse.profile(prior_name)):
                submit_report(
                    "profile_drift", profile_drift(baseline, profile_future.result())
                )
    return {name: future.result() for name, future in report_futures.items()}


def _period_changes(old_fact: DataFrame, new_fact: DataFrame) -> DataFrame:
    metric_columns = (
        f"{name}_{suffix}"
        for name in ("rows", *COUNTS)
        for suffix in ("before", "after")
    )
    totals = _period_totals(old_fact, "before").join(
        _period_totals(new_fact, "after"), PERIOD, "full"
    )
    return totals.fillna(0, ["rows_before", "rows_after"]).select(
        PERIOD, *metric_columns
    )


def _period_totals(fact: DataFrame, suffix: str) -> DataFrame:
    return fact.groupBy(PERIOD).agg(
        F.count("*").alias(f"rows_{suffix}"),
        *(F.sum(name).alias(f"{name}_{suffix}") for name in COUNTS),
    )
