"""Entry points that run each analysis with default settings on the tables in ``data_dir``."""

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
    views,
    volumes,
)
from waitscope.folders import store
from waitscope.operators.checkpoints import new_work_folder
from waitscope.operators.cleaning import clean
from waitscope.operators.shuffles import run_with_scaled_shuffle_partitions
from waitscope.sources.fact_table import write_fact
from waitscope.sources.tables import read_current_fact, read_table


def backlog_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's backlog, completion rate and change from the baseline year."""
    return recovery.backlog_recovery(read_current_fact(spark, data_dir))


def recovery_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read quarterly backlog and completions from the registered view."""
    views.register_views(read_current_fact(spark, data_dir))
    return views.recovery_series(spark)


def hospital_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hospital's peak backlog and the first quarter it recovered to its baseline."""
    return recovery.hospital_recovery(read_current_fact(spark, data_dir))


def disruption_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surgery shortfall since the disruption began and whether it has been cleared."""
    return recovery.disruption_shortfall(read_current_fact(spark, data_dir))


def regional_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each authority's weighted waits with the provincial waits, per quarter."""
    return regional.regional_wait_times(read_current_fact(spark, data_dir))


def regional_gap_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each authority's gap to the provincial median is widening or narrowing."""
    return regional.regional_gap_trend(read_current_fact(spark, data_dir))


def regional_gap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL views for the authorities furthest above the provincial median in 2023/24."""
    views.register_views(
        write_fact(read_current_fact(spark, data_dir), new_work_folder(spark, "fact"))
    )
    return views.regional_gap_ranking(spark, "2023/24")


def mix_adjusted_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each authority's median wait with the expected wait for its procedure mix."""
    return regional.mix_adjusted_waits(read_current_fact(spark, data_dir))


def boundary_adjusted_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each authority's history as reported and as restated on current boundaries."""
    return boundaries.boundary_adjusted_trends(read_current_fact(spark, data_dir))


def per_capita_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backlog and surgeries per 100,000 residents, by authority and year."""
    population_df = read_table(spark, data_dir, "area_population")
    return regional.per_capita_rates(read_current_fact(spark, data_dir), population_df)


def procedure_volume_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank procedures by yearly waiting volume and report their five-year change."""
    return volumes.procedure_volume_trends(read_current_fact(spark, data_dir))


def high_volume_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign procedures to waiting-volume quartiles for each year."""
    return volumes.high_volume_procedures(read_current_fact(spark, data_dir))


def top_procedures_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five longest wait lists per hospital and year."""
    return volumes.top_procedures_by_hospital(read_current_fact(spark, data_dir))


def late_starting_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return procedures that first appear mid-series, with the residual volume at that time."""
    return reclassification.late_starting_procedures(read_current_fact(spark, data_dir))


def reclassification_adjusted_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate procedure trends so cases moved out of the residual group don't count as growth."""
    return reclassification.reclassification_adjusted_trends(
        read_current_fact(spark, data_dir)
    )


def regrouped_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate procedure trends for ``regrouped_release``, whose procedure list grew over time."""
    fact = clean(read_table(spark, data_dir, "regrouped_release"))
    return reclassification.reclassification_adjusted_trends(fact)


def regrouped_debuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the residual cases reclassified to each new procedure in ``regrouped_release``."""
    return reclassification.debut_origins(
        clean(read_table(spark, data_dir, "regrouped_release"))
    )


def benchmark_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check high-volume procedures against the wait targets, per authority and quarter."""
    return compliance.benchmark_compliance(read_current_fact(spark, data_dir))


def compliance_all_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every named procedure against the wait targets, per authority and quarter."""
    return compliance.compliance_all_procedures(read_current_fact(spark, data_dir))


def compliance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of high-volume procedure quarters that meet the targets."""
    return compliance.compliance_rate(read_current_fact(spark, data_dir))


def hospital_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each hospital's median wait against its peers."""
    return outliers.hospital_outliers(read_current_fact(spark, data_dir))


def material_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier hospitals whose wait lists exceed the materiality threshold."""
    return outliers.material_outliers(read_current_fact(spark, data_dir))


def persistent_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hospitals that remain high outliers for at least four consecutive quarters."""
    return outliers.persistent_outliers(read_current_fact(spark, data_dir))


def outlier_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the small and large wait lists flagged at 1.5, 2 and 3 standard deviations."""
    return outliers.outlier_threshold_sensitivity(read_current_fact(spark, data_dir))


def quartile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hospital percentile ranks and flag outliers by interquartile range."""
    return robust_outliers.quartile_outliers(read_current_fact(spark, data_dir))


def clipped_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier hospitals by sigma clipping, including those masked by more extreme peers."""
    return robust_outliers.clipped_outliers(read_current_fact(spark, data_dir))


def wait_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quarters in which a series' median wait spiked relative to the preceding year."""
    fact = read_current_fact(spark, data_dir)
    return run_with_scaled_shuffle_partitions(series.wait_spikes(fact), fact)


def queue_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net demand and estimated clearance time for each wait list."""
    fact = read_current_fact(spark, data_dir)
    return run_with_scaled_shuffle_partitions(series.queue_flow(fact), fact)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's headline totals and waits."""
    return dashboard.headline_kpis(read_current_fact(spark, data_dir))


def waiting_vs_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare patients waiting with surgeries completed, by authority and by year."""
    return dashboard.waiting_vs_completed(read_current_fact(spark, data_dir))


def dashboard_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the drill-down extract with every subtotal level and return the stored data."""
    rollups_df = dashboard.dashboard_rollups(read_current_fact(spark, data_dir))
    return store(rollups_df, new_work_folder(spark, "dashboard"))


def hospital_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a management scorecard with one row per hospital and year."""
    return dashboard.hospital_scorecard(read_current_fact(spark, data_dir))
