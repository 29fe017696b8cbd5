"""Registry of named queries on the input tables and named reports on a stored fact table."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from waitscope.analyses import (
    boundaries,
    compliance,
    dashboard,
    outliers,
    reclassification,
    recovery,
    regional,
    robust_outliers,
    series,
    volumes,
)
from waitscope.models import hospital_effects, peer_groups
from waitscope.quality import continuity, quick_look, suppression, validation
from waitscope.settings import Settings

_QUERY_PACKAGES = (
    "sources",
    "plans",
    "analyses",
    "quality",
    "releases",
    "cases",
    "models",
)

# Analyses whose only input table is the fact table.
FACT_REPORTS = {
    analysis.__name__: analysis
    for analysis in (
        recovery.backlog_recovery,
        recovery.hospital_recovery,
        recovery.disruption_shortfall,
        regional.regional_wait_times,
        regional.regional_gap_trend,
        regional.mix_adjusted_waits,
        boundaries.boundary_adjusted_trends,
        volumes.procedure_volume_trends,
        volumes.high_volume_procedures,
        volumes.top_procedures_by_hospital,
        reclassification.late_starting_procedures,
        reclassification.debut_origins,
        reclassification.reclassification_adjusted_trends,
        compliance.benchmark_compliance,
        compliance.compliance_all_procedures,
        compliance.compliance_rate,
        outliers.hospital_outliers,
        outliers.material_outliers,
        outliers.persistent_outliers,
        outliers.outlier_threshold_sensitivity,
        robust_outliers.quartile_outliers,
        robust_outliers.clipped_outliers,
        series.wait_spikes,
        series.queue_flow,
        dashboard.headline_kpis,
        dashboard.waiting_vs_completed,
        dashboard.dashboard_rollups,
        dashboard.hospital_scorecard,
        suppression.suppression_profile,
        suppression.wait_coverage,
        suppression.anomalous_rows,
        validation.duplicate_keys,
        continuity.reporting_gaps,
        continuity.hospital_authority_moves,
        quick_look.approx_numeric_profile,
        quick_look.spot_check_sample,
        hospital_effects.hospital_wait_effects,
        peer_groups.hospital_peer_groups,
    )
}


def run_report(name: str, fact: DataFrame, settings: Settings) -> DataFrame:
    """Run the named report from ``FACT_REPORTS`` on the given fact table."""
    analysis = FACT_REPORTS[name]
    if "settings" in inspect.signature(analysis).parameters:
        return analysis(fact, settings)
    return analysis(fact)


def table_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = (
        import_module(f"waitscope.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
