"""Expose the fact table and the five analyses as named views for SQL users."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitscope.analyses.compliance import benchmark_compliance
from waitscope.analyses.outliers import hospital_outliers
from waitscope.analyses.recovery import backlog_recovery
from waitscope.analyses.regional import regional_wait_times
from waitscope.analyses.volumes import procedure_volume_trends
from waitscope.operators.histograms import with_rank
from waitscope.schema import AUTHORITY, COUNTS, PERIOD, YEAR
from waitscope.settings import DEFAULTS, Settings

FACT_VIEW = "fact_surgical_waits"
ANALYSIS_VIEWS = {
    "view_covid_recovery": backlog_recovery,
    "view_regional_wait_times": regional_wait_times,
    "view_procedure_volume_trends": procedure_volume_trends,
    "view_benchmark_compliance": benchmark_compliance,
    "view_hospital_outliers": hospital_outliers,
}


def view_definitions(
    fact: DataFrame, settings: Settings = DEFAULTS
) -> dict[str, DataFrame]:
    """Return the fact DataFrame and its five analyses, keyed by view name."""
    views = {
        name: analysis(fact, settings) for name, analysis in ANALYSIS_VIEWS.items()
    }
    return {FACT_VIEW: fact, **views}


def register_views(
    fact: DataFrame, settings: Settings = DEFAULTS, years: Collection[int] = ()
) -> None:
    """Create or replace the six temporary views, which are evaluated lazily.

    If ``years`` is given, each view is filtered to those fiscal years. The regional, compliance
    and outlier views then benefit from partition pruning, as they do with a filter on
    ``fiscal_year_start``.
    """
    for name, df in view_definitions(fact, settings).items():
        (df.filter(F.col(YEAR).isin(*years)) if years else df).createOrReplaceTempView(
            name
        )


def summarise_views(spark: SparkSession) -> DataFrame:
    """Query each registered view for its row count, column count and volume totals."""

    def summarise_view(name: str) -> DataFrame:
        view = spark.table(name)
        return view.agg(
            F.lit(name).alias("object_name"),
            F.count("*").alias("row_count"),
            F.lit(len(view.columns)).alias("column_count"),
            *_volume_sums(view),
        )

    return reduce(DataFrame.union, map(summarise_view, (FACT_VIEW, *ANALYSIS_VIEWS)))


def summarise_catalog_by_year(spark: SparkSession, database: str) -> DataFrame:
    """Return yearly row counts, flag counts and totals for the six objects in ``database``."""

    def summarise_object(name: str) -> DataFrame:
        view = spark.sql(
            "SELECT * FROM IDENTIFIER(:name)", args={"name": f"{database}.{name}"}
        )
        return view.groupBy(F.lit(name).alias("object_name"), YEAR).agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(F.col(f"{flag}_flag").cast("boolean")).alias(f"{flag}_rows")
                for flag in ("covid", "provisional")
            ),
            *_volume_sums(view),
        )

    return reduce(DataFrame.union, map(summarise_object, (FACT_VIEW, *ANALYSIS_VIEWS)))


def recovery_series(spark: SparkSession) -> DataFrame:
    """Read the provincial backlog and completions from the registered view, oldest quarter first."""
    quarters = spark.table("view_covid_recovery").orderBy(PERIOD)
    return quarters.select(
        "fiscal_year", "quarter", *(f"total_{column}" for column in COUNTS)
    )


def regional_gap_ranking(spark: SparkSession, fiscal_year: str) -> DataFrame:
    """Rank one year's rows of the regional view by their gap to the provincial P50, descending."""
    gaps = spark.sql(
        """
        SELECT health_authority, fiscal_year, quarter, weighted_avg_p50, gap_vs_provincial_p50_days
        FROM view_regional_wait_times
        WHERE fiscal_year_start = :start AND fiscal_year = :label
        """,
        args={"start": int(fiscal_year[:4]), "label": fiscal_year},
    )
    ranked = with_rank(
        gaps, ["fiscal_year"], -F.col("gap_vs_provincial_p50_days"), "gap_rank"
    )
    ordered = ranked.orderBy(F.asc_nulls_last("gap_rank"), AUTHORITY, "quarter")
    return ordered.select(*gaps.columns, "gap_rank")


def _volume_sums(view: DataFrame) -> list[Column]:
    prefix = next(p for p in ("", "total_", "annual_") if f"{p}waiting" in view.columns)
    return [F.sum(prefix + column).alias(f"total_{column}") for column in COUNTS]
