"""Register the fact table and five views in the Spark catalog for use by later sessions.

The catalog stores views as SQL text, so the analyses are reimplemented here in SQL, with settings
inlined and no dependency on this library. Tests check parity with the DataFrame implementations.
The views outlive the application if the catalog is persistent, such as a Hive metastore.
"""

from pyspark.sql import SparkSession

from waitscope.analyses.views import FACT_VIEW
from waitscope.errors import UnsafeFolderError
from waitscope.folders import qualify_path
from waitscope.functions.measures import PERCENTILE_COLUMNS
from waitscope.functions.rounding import EXACT_TENTHS_LIMIT
from waitscope.schema import FACT_SCHEMA, PERIOD_COLUMNS, YEAR
from waitscope.settings import DEFAULTS, Settings

_PERIOD = ", ".join(PERIOD_COLUMNS)
_TOTALS = "sum(waiting) AS total_waiting, sum(completed) AS total_completed"


def register_in_catalog(
    spark: SparkSession,
    database: str,
    database_path: str,
    fact_path: str,
    settings: Settings = DEFAULTS,
) -> None:
    """Register the stored fact table in ``database`` and create or replace its five views.

    The table is external, so the catalog never moves or deletes data files. An existing managed
    table with the same name is rejected. ``database_path`` applies only if the database is new.
    """
    prefix = ".".join(f"`{part.replace('`', '``')}`" for part in database.split("."))
    fact = f"{prefix}.{FACT_VIEW}"
    staging = f"{prefix}.{FACT_VIEW}_upcoming"
    for table in filter(spark.catalog.tableExists, (fact, staging)):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise UnsafeFolderError(f"{table} is not a table that waitscope made")

    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {prefix} LOCATION {_string_literal(qualify_path(spark, database_path))}"
    )
    # Use a staging table and rename it only after all year partitions have been recovered.
    spark.sql(f"DROP TABLE IF EXISTS {staging}")
    spark.sql(
        f"CREATE TABLE {staging} ({FACT_SCHEMA.toDDL()}) USING parquet "
        f"PARTITIONED BY ({YEAR}) LOCATION {_string_literal(qualify_path(spark, fact_path))}"
    )
    spark.sql(f"ALTER TABLE {staging} RECOVER PARTITIONS")
    spark.sql(f"DROP TABLE IF EXISTS {fact}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {fact}")
    for name, build_sql in _VIEW_SQL_BUILDERS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {prefix}.{name} AS {build_sql(fact, settings)}"
        )


def _recovery_sql(fact: str, settings: Settings) -> str:
    suffix = f"{settings.baseline_year}_{(settings.baseline_year + 1) % 100:02d}"
    waiting = _wide_decimal_sql("total_waiting")
    return f"""
        WITH quarters AS (SELECT {_PERIOD}, {_TOTALS} FROM {fact} GROUP BY {_PERIOD}),
        compared AS (
            SELECT *, (
                SELECT struct(
                    sum(total_waiting) AS waiting, count(total_waiting) AS waiting_quarters,
                    sum(total_completed) AS completed, count(total_completed) AS completed_quarters
                )
                FROM quarters WHERE {YEAR} = {settings.baseline_year:d}
            ) AS base
            FROM quarters
        )
        SELECT
            {_PERIOD}, total_waiting, total_completed,
            {_rounded_percent_sql("total_completed", f"{waiting} + total_completed")} AS completion_rate_pct,
            double({_rounded_ratio_sql("base.waiting", "base.waiting_quarters")})
                AS baseline_avg_waiting_{suffix},
            double({_rounded_ratio_sql("base.completed", "base.completed_quarters")})
                AS baseline_avg_completed_{suffix},
            {_rounded_percent_sql(f"{waiting} * base.waiting_quarters - base.waiting", "base.waiting")}
                AS waiting_vs_baseline_pct
        FROM compared
        ORDER BY period_sort_key, fiscal_year
    """


def _regional_sql(fact: str, settings: Settings) -> str:
    return f"""
        WITH own AS ({_weighted_waits_sql(fact, settings, f"health_authority, {_PERIOD}")}),
        province AS ({_weighted_waits_sql(fact, settings, f"{YEAR}, period_sort_key")})
        SELECT
            health_authority, {_PERIOD}, own.total_completed, own.total_waiting,
            own.p50 / 10 AS weighted_avg_p50, own.p90 / 10 AS weighted_avg_p90,
            round(own.p50 / 7) / 10 AS weighted_avg_p50_weeks,
            round(own.p90 / 7) / 10 AS weighted_avg_p90_weeks,
            province.p50 / 10 AS provincial_p50, province.p90 / 10 AS provincial_p90,
            round(province.p50 / 7) / 10 AS provincial_p50_weeks,
            round(province.p90 / 7) / 10 AS provincial_p90_weeks,
            (own.p50 - province.p50) / 10 AS gap_vs_provincial_p50_days,
            (own.p90 - province.p90) / 10 AS gap_vs_provincial_p90_days
        FROM own JOIN province USING ({YEAR}, period_sort_key)
        ORDER BY period_sort_key, health_authority NULLS LAST
    """


def _trends_sql(fact: str, settings: Settings) -> str:
    lag = f"{settings.trend_years:d}"
    return f"""
        WITH years AS (
            SELECT
                procedure_group, min(fiscal_year) AS fiscal_year, {YEAR},
                int(max(covid_flag)) AS covid_flag, int(max(provisional_flag)) AS provisional_flag,
                sum(waiting) AS annual_waiting, sum(completed) AS annual_completed
            FROM {fact} WHERE {_non_residual_predicate(settings)} GROUP BY procedure_group, {YEAR}
        ), compared AS (
            SELECT
                *, max(annual_waiting) OVER earlier AS waiting_{lag}yr_ago,
                max(annual_completed) OVER earlier AS completed_{lag}yr_ago
            FROM years
            WINDOW earlier AS (
                PARTITION BY procedure_group ORDER BY {YEAR}
                RANGE BETWEEN {lag} PRECEDING AND {lag} PRECEDING
            )
        )
        SELECT
            *, annual_waiting - waiting_{lag}yr_ago AS waiting_{lag}yr_change_abs,
            {_rounded_percent_sql(f"waiting_{lag}yr_change_abs", f"greatest(waiting_{lag}yr_ago, 0)")}
                AS waiting_{lag}yr_change_pct,
            row_number() OVER (PARTITION BY {YEAR} ORDER BY annual_waiting DESC, procedure_group)
                AS rank_by_waiting
        FROM compared
        ORDER BY {YEAR} DESC, rank_by_waiting
    """


def _compliance_sql(fact: str, settings: Settings) -> str:
    group_keys = f"procedure_group, health_authority, {_PERIOD}"
    return f"""
        WITH tiles AS (
            SELECT procedure_group, ntile({settings.volume_tiles:d}) OVER (
                PARTITION BY {YEAR} ORDER BY sum(waiting) NULLS LAST, procedure_group
            ) AS tile
            FROM {fact} WHERE {_non_residual_predicate(settings)} AND {YEAR} = {settings.volume_year:d}
            GROUP BY {YEAR}, procedure_group
        ), cohort AS (SELECT procedure_group FROM tiles WHERE tile = {settings.volume_tiles:d}),
        high_volume AS (SELECT * FROM {fact} LEFT SEMI JOIN cohort USING (procedure_group))
        SELECT
            {group_keys}, total_waiting, total_completed,
            p50 / 10 AS weighted_avg_p50, p90 / 10 AS weighted_avg_p90,
            {settings.p50_target_days:d} AS p50_threshold_days,
            {settings.p90_target_days:d} AS p90_threshold_days,
            weighted_avg_p50 <= p50_threshold_days AS p50_compliant,
            weighted_avg_p90 <= p90_threshold_days AS p90_compliant,
            CASE WHEN p50 IS NOT NULL AND p90 IS NOT NULL THEN p50_compliant AND p90_compliant END
                AS fully_compliant
        FROM ({_weighted_waits_sql("high_volume", settings, group_keys)})
        ORDER BY period_sort_key, procedure_group, health_authority NULLS LAST
    """


def _outliers_sql(fact: str, settings: Settings) -> str:
    group_keys = f"hospital_name, health_authority, procedure_group, {_PERIOD}"
    peer_keys = f"procedure_group, {YEAR}, period_sort_key"
    threshold = f"{float(settings.outlier_z)!r}D"
    scaled_deviation = "(n * x - total)"
    scaled_abs_z = _root(
        f"{_wide_decimal_sql(scaled_deviation)} * {scaled_deviation}",
        "(n - 1) * 10000",
        "spread",
        "n",
    )
    # Block column pruning of the totals, as in ``operators.reuse``, so the hospitals and peers
    # branches reuse one shuffle.
    return f"""
        WITH hospitals AS (
            SELECT
                {group_keys}, p50, p90, {_exact_tenths_sql("p50")} AS x, if(p50 IS NULL, NULL, p90) AS peer_p90,
                inline(array(struct(total_waiting, total_completed)))
            FROM ({_weighted_waits_sql(fact, settings, group_keys)})
        ), peers AS (
            SELECT
                {peer_keys}, nullif(count(p50), 0) AS n, sum(x) AS total,
                count(x) * sum({_wide_decimal_sql("x")} * x) - {_wide_decimal_sql("sum(x)")} * sum(x) AS spread,
                count(x) = count(p50) AS exact, avg(p50) AS mean, stddev(p50) AS deviation,
                if(
                    count({_exact_tenths_sql("peer_p90")}) = count(peer_p90),
                    {_rounded_ratio_sql(f"sum({_exact_tenths_sql('peer_p90')})", "count(peer_p90)")}, round(avg(peer_p90))
                ) AS mean_p90
            FROM hospitals GROUP BY {peer_keys}
        )
        SELECT
            {group_keys}, total_waiting, total_completed,
            p50 / 10 AS hospital_p50, p90 / 10 AS hospital_p90,
            if(exact, {_rounded_ratio_sql("total", "n")}, round(mean)) / 10 AS provincial_avg_p50,
            if(exact, {_root("spread", "1", "n", "n - 1")}, round(deviation)) / 10
                AS provincial_std_p50,
            mean_p90 / 10 AS provincial_avg_p90, n AS reporting_hospital_count,
            if(exact, {_rounded_percent_sql(scaled_deviation, "total")}, round(try_divide(p50 - mean, mean) * 100, 1))
                AS deviation_from_avg_pct,
            if(
                exact, bigint(sign({scaled_deviation})) * {scaled_abs_z} / 100,
                round(try_divide(p50 - mean, deviation), 2)
            ) AS z_score_p50,
            abs(z_score_p50) > {threshold} AS outlier_flag,
            CASE WHEN z_score_p50 > {threshold} THEN 'high' WHEN z_score_p50 < -{threshold} THEN 'low'
                 WHEN z_score_p50 IS NOT NULL THEN 'within_range' END AS outlier_direction
        FROM hospitals JOIN peers USING ({peer_keys})
        ORDER BY period_sort_key, procedure_group, abs(coalesce(z_score_p50, 0)) DESC,
                 health_authority, hospital_name
    """


_VIEW_SQL_BUILDERS = {
    "view_covid_recovery": _recovery_sql,
    "view_regional_wait_times": _regional_sql,
    "view_procedure_volume_trends": _trends_sql,
    "view_benchmark_compliance": _compliance_sql,
    "view_hospital_outliers": _outliers_sql,
}


def _weighted_waits_sql(table: str, settings: Settings, group_keys: str) -> str:
    """Build SQL that aggregates reportable rows into totals and weighted P50 and P90 in tenths."""

    def weighted_mean_sql(column: str) -> str:
        tenths = f"rint({column} * 10)"
        exact = _rounded_ratio_sql(
            f"sum({_wide_decimal_sql('completed')} * {_exact_tenths_sql(tenths)})",
            "sum(completed)",
        )
        approx = f"round(try_divide(sum(completed * {tenths}), sum(completed)))"
        return f"if(max(abs({tenths})) < {EXACT_TENTHS_LIMIT}, {exact}, {approx})"

    mean_exprs = ", ".join(
        f"{weighted_mean_sql(column)} AS {name}"
        for name, column in PERCENTILE_COLUMNS.items()
    )
    return f"""
        SELECT {group_keys}, {_TOTALS}, {mean_exprs} FROM {table}
        WHERE {_non_residual_predicate(settings)} AND NOT percentile_suppressed GROUP BY {group_keys}
    """


def _non_residual_predicate(settings: Settings) -> str:
    return f"procedure_group != {_string_literal(settings.residual_procedure)}"


def _string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


# SQL equivalents of the helpers in ``functions.rounding``.


def _wide_decimal_sql(integer_expr: str) -> str:
    return f"CAST({integer_expr} AS DECIMAL(38, 0))"


def _exact_tenths_sql(tenths: str) -> str:
    return (
        f"if(abs({tenths}) < {EXACT_TENTHS_LIMIT}, try_cast({tenths} AS BIGINT), NULL)"
    )


def _rounded_ratio_sql(numerator: str, denominator: str) -> str:
    doubled_ratio = f"({_wide_decimal_sql(numerator)} * 2 div nullif({denominator}, 0))"
    return f"({doubled_ratio} - {doubled_ratio} div 2)"


def _rounded_percent_sql(numerator: str, denominator: str) -> str:
    return f"{_rounded_ratio_sql(f'{_wide_decimal_sql(numerator)} * 1000', denominator)} / 10"


def _root(a: str, b: str, c: str, d: str) -> str:
    """Build SQL for ``sqrt((a * b) / (c * d))``, rounded to the nearest integer."""
    root = f"sqrt(try_divide(double({a}) * ({b}), double({c}) * ({d})))"
    doubled_midpoint = _wide_decimal_sql(f"floor({root}) * 2 + 1")
    lhs = f"try_multiply({_wide_decimal_sql(a)}, ({b}) * 4)"
    rhs = f"try_multiply({_wide_decimal_sql(c)}, try_multiply({doubled_midpoint} * {doubled_midpoint}, {d}))"
    return f"(floor({root}) + int(coalesce({lhs} >= {rhs}, {root} - floor({root}) >= 0.5)))"
