"""Test the analyses against hand-computed examples to catch errors shared with the reference SQL."""

import random
import statistics
from collections import defaultdict
from fractions import Fraction

import pytest

from tests.builders import fact, row, values
from tests.compare import assert_same_rows, run_sql
from waitscope import Settings
from waitscope.analyses import queries
from waitscope.analyses.compliance import (
    benchmark_compliance,
    compliance_all_procedures,
)
from waitscope.analyses.outliers import hospital_outliers
from waitscope.analyses.reclassification import (
    debut_origins,
    reclassification_adjusted_trends,
)
from waitscope.analyses.recovery import backlog_recovery
from waitscope.analyses.regional import regional_wait_times
from waitscope.analyses.robust_outliers import clipped_outliers
from waitscope.analyses.volumes import procedure_volume_trends
from waitscope.catalog import run_report
from waitscope.quality.queries import anomalous_rows
from waitscope.schema import HOSPITAL, LABELS, PERIOD, PROCEDURE, YEAR
from waitscope.statements import statement

RESIDUAL = "All Other Procedures"


def test_recovery_uses_unrounded_baseline(spark):
    baseline = [
        row(2018, f"Q{n}", waiting=w) for n, w in enumerate((100, 101, 101, 100), 1)
    ]
    result = backlog_recovery(fact(spark, [*baseline, row(waiting=120, completed=80)]))
    assert tuple(result.collect()[-1])[-4:] == (40.0, 101.0, 10.0, 19.4)


def test_recovery_retains_quarters_when_baseline_year_is_missing(spark):
    result = backlog_recovery(fact(spark, [row(2018)]), Settings(baseline_year=1999))
    columns = ("baseline_avg_waiting_1999_00", "waiting_vs_baseline_pct")
    assert values(result, "total_waiting", *columns) == [(10, None, None)]


def test_regional_wait_times_are_weighted_by_completions(spark):
    rows = [
        row(authority="A", p50=10, p90=80, completed=10),
        row(authority="A", p50=20, p90=None, completed=30),
        row(authority="B", p50=30, completed=60),
        row(authority="C", completed=0),
        row(authority="D", procedure=RESIDUAL),
    ]
    columns = (
        "weighted_avg_p50",
        "weighted_avg_p90",
        "weighted_avg_p50_weeks",
        "provincial_p50",
    )
    assert values(
        regional_wait_times(fact(spark, rows)), *columns, "gap_vs_provincial_p50_days"
    ) == [
        (17.5, 20.0, 2.5, 25.0, -7.5),
        (30.0, 100.0, 4.3, 25.0, 5.0),
        (None, None, None, 25.0, None),
    ]


def test_weighted_means_are_exact_for_very_large_counts(spark):
    rows = [
        row(authority=authority, p50=p50, completed=10**18 + extra)
        for authority, p50, extra in (
            ("A", 10, 0),
            ("A", 10.1, 0),
            ("B", 10, 1),
            ("B", 10.1, 0),
        )
    ]
    assert values(regional_wait_times(fact(spark, rows)), "weighted_avg_p50") == [
        10.1,
        10.0,
    ]


def test_metrics_are_computed_when_wait_time_overflows_exact_sums(spark):
    fact_df = fact(
        spark, [row(hospital=n, p50=p50) for n, p50 in enumerate(["1e18", *[10] * 9])]
    )
    assert values(regional_wait_times(fact_df), "weighted_avg_p50") == [
        pytest.approx(1e17)
    ]
    compliance = values(
        compliance_all_procedures(fact_df), "p50_compliant", "p90_compliant"
    )
    assert compliance == [(False, True)]
    scores = values(hospital_outliers(fact_df), "deviation_from_avg_pct", "z_score_p50")
    assert scores == [(900.0, 2.85)] + [(-100.0, -0.32)] * 9


@pytest.mark.parametrize(
    "name",
    [
        *(
            "regional_gap_trend",
            "mix_adjusted_waits",
            "headline_kpis",
            "dashboard_rollups",
        ),
        *(
            "hospital_outliers",
            "hospital_scorecard",
            "quartile_outliers",
            "clipped_outliers",
        ),
        *("wait_spikes", "boundary_adjusted_trends", "hospital_wait_effects"),
    ],
)
def test_analysis_handles_extreme_finite_wait_times(spark, name):
    waits = ["1e18", "-1e18", "1e9", "1e40", "1e200", "1.7e308"]
    rows = [
        row(
            2010 + year,
            authority=i % 2,
            hospital=i,
            p50=wait,
            p90=wait,
            completed=10**15,
        )
        for year, extreme in enumerate(waits)
        for i, wait in enumerate([extreme, *range(1, 13)])
    ]
    run_report(name, fact(spark, rows), Settings()).collect()


def test_trend_lookback_uses_year_not_row_offset(spark):
    waiting = {2015: 200, 2016: 0, 2020: 250, 2021: 40, 2022: 10}
    result = procedure_volume_trends(
        fact(spark, [row(y, waiting=w) for y, w in waiting.items()])
    )
    assert values(result, YEAR, "waiting_5yr_change_abs", "waiting_5yr_change_pct")[
        :3
    ] == [
        (2022, None, None),
        (2021, 40, None),
        (2020, 50, 25.0),
    ]


@pytest.mark.parametrize(
    ("procedures", "cohort"), [(3, []), (6, ["5"]), (9, ["7", "8"])]
)
def test_high_volume_cohort_is_top_quartile_rounded_down(spark, procedures, cohort):
    rows = [row(procedure=i, waiting=i) for i in range(procedures)]
    assert values(benchmark_compliance(fact(spark, rows)), PROCEDURE) == cohort


def test_compliance_uses_rounded_mean_and_propagates_null_waits(spark):
    rows = [
        row(procedure="A", p50=182, p90=364, completed=6),
        row(procedure="A", p50=182.1, p90=364, completed=4),
        row(procedure="B", p50=182.1, p90=300),
        row(procedure="C", p50=200, p90=None),
    ]
    result = compliance_all_procedures(fact(spark, rows)).orderBy(PROCEDURE)
    assert values(result, "p50_compliant", "p90_compliant", "fully_compliant") == [
        (True, True, True),
        (False, True, False),
        (False, None, None),
    ]


def test_outlier_requires_at_least_six_peers_and_nonzero_variance(spark):
    medians = {"A": [40] + [10] * 5, "B": [10] + [40] * 5, "C": [40] + [10] * 4}
    medians |= {"D": [7], "E": [7, 7]}
    rows = [
        row(procedure=procedure, hospital=i, p50=p50)
        for procedure, waits in medians.items()
        for i, p50 in enumerate(waits)
    ]
    scored_df = hospital_outliers(fact(spark, rows)).filter(f"{HOSPITAL} = '0'")
    columns = (
        "provincial_std_p50",
        "deviation_from_avg_pct",
        "z_score_p50",
        "outlier_direction",
    )
    assert values(scored_df, *columns) == [
        (12.2, 166.7, 2.04, "high"),
        (12.2, -71.4, -2.04, "low"),
        (13.4, 150.0, 1.79, "within_range"),
        (None, 0.0, None, None),
        (0.0, 0.0, None, None),
    ]


def test_sigma_clipping_detects_masked_outlier(spark):
    waits = [1000, 60] + [10, 11] * 10
    result = clipped_outliers(
        fact(spark, [row(hospital=n, p50=w) for n, w in enumerate(waits)])
    )
    actual = values(result, "removal_round", "hospital_p50", "peer_count")
    assert sorted(actual) == [(1, 1000.0, 22), (2, 60.0, 21)]


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_sigma_clipping_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups, expected = defaultdict(dict), []
    for record in run_sql(statement("hospital_outliers"), data_dir).to_pylist():
        if record["hospital_p50"] is not None:
            key = tuple(record[name] for name in LABELS)
            groups[record[PROCEDURE], record[PERIOD]][key] = Fraction(
                str(record["hospital_p50"])
            )
    for remaining in groups.values():
        for removal_round in range(1, len(remaining)):
            mean, variance = statistics.mean(remaining.values()), statistics.variance(
                remaining.values()
            )
            outliers = [
                key
                for key, wait in remaining.items()
                if (wait - mean) ** 2 > 9 * variance
            ]
            if not outliers:
                break
            peer_stats = (
                removal_round,
                len(remaining),
                float(mean),
                float(variance) ** 0.5,
            )
            for key in outliers:
                wait = remaining.pop(key)
                expected.append(
                    (*key, float(wait), *peer_stats, "high" if wait > mean else "low")
                )
    assert_same_rows(queries.clipped_outliers(spark, data_dir).collect(), expected)


def adjusted(spark, waiting: dict[str, list[int | None]]) -> dict[str, list[int]]:
    """Return adjusted waiting counts per quarter, given one constant count per year from 2015."""
    rows = [
        row(year, f"Q{quarter}", procedure=procedure, waiting=count)
        for procedure, counts in waiting.items()
        for year, count in enumerate(counts, 2015)
        for quarter in range(1, 5)
        if count is not None
    ]
    result = reclassification_adjusted_trends(fact(spark, rows)).orderBy(YEAR)
    series = defaultdict(list)
    for procedure, total in values(result, PROCEDURE, "adjusted_waiting"):
        series[procedure].append(total // 4)
    return series


def test_reclassification_from_residual_restates_prior_years(spark):
    reported = {RESIDUAL: [100, 80, 50], "Eye": [None, 20, 20], "Ear": [None, None, 30]}
    assert adjusted(spark, reported) == {
        RESIDUAL: [50] * 3,
        "Eye": [20] * 3,
        "Ear": [30] * 3,
    }


@pytest.mark.parametrize(
    "reported",
    [
        pytest.param({RESIDUAL: [100, 100], "Eye": [None, 20]}, id="new activity"),
        pytest.param(
            {RESIDUAL: [100, 50], "Hip": [80, 40], "Eye": [None, 20]}, id="general dip"
        ),
        pytest.param(
            {RESIDUAL: [100, 80], "Hip": [80, 80], "HIP": [None, 20]}, id="respelling"
        ),
        pytest.param({"Hip": [80, 80], "Eye": [None, 20]}, id="no residual"),
    ],
)
def test_new_procedures_without_reclassification_are_not_restated(spark, reported):
    unchanged = {
        name: [n for n in counts if n is not None] for name, counts in reported.items()
    }
    assert adjusted(spark, reported) == unchanged


def make_quarterly_fact(spark, waiting: dict[str, list[float | None]]):
    """Build a fact DataFrame from each procedure's quarterly waiting counts, starting in 2010."""
    rows = [
        row(
            2010 + index // 4,
            f"Q{index % 4 + 1}",
            procedure=procedure,
            waiting=round(count),
        )
        for procedure, counts in waiting.items()
        for index, count in enumerate(counts)
        if count is not None
    ]
    return fact(spark, rows)


def test_consecutive_new_procedures_are_not_reclassified_when_residual_is_constant(
    spark,
):
    waiting = {RESIDUAL: [100] * 4, "Hip": [60] * 4, "Eye": [None] + [40] * 3}
    fact_df = make_quarterly_fact(spark, waiting | {"Ear": [None, None, 40, 40]})
    assert set(
        values(reclassification_adjusted_trends(fact_df), "reclassified_waiting")
    ) == {0}


def test_distinguishes_reclassification_from_noise_and_transient_dip(spark):
    rng = random.Random(0)

    def make_noisy_series(level: float, start: int = 0) -> list[float | None]:
        seasonal_factors = (1 + 0.1 * (index % 4) for index in range(start, 60))
        return [None] * start + [
            level * factor * rng.gauss(1, 0.02) for factor in seasonal_factors
        ]

    waiting = {
        "Hip": make_noisy_series(9000),
        "Moved": make_noisy_series(3000, 20),
        "In a dip": make_noisy_series(2000, 40),
    }
    waiting |= {
        f"New {start}": make_noisy_series(500, start)
        for start in (3, 9, 14, 27, 33, 47, 52, 58)
    }
    residual_shares = [1] * 20 + [0.7] * 20 + [0.5] * 2 + [0.7] * 18
    waiting[RESIDUAL] = [
        count * share
        for count, share in zip(make_noisy_series(10_000), residual_shares)
    ]
    reclassified = dict(
        values(
            debut_origins(make_quarterly_fact(spark, waiting)),
            PROCEDURE,
            "moved_waiting",
        )
    )
    assert reclassified.pop("Moved") == pytest.approx(3000, rel=0.15)
    assert set(reclassified.values()) == {0}


def test_restatement_preserves_yearly_totals(spark, sample_tables):
    result = queries.reclassification_adjusted_trends(spark, sample_tables)
    totals = result.groupBy(YEAR).sum("reported_waiting", "adjusted_waiting").collect()
    assert totals and all(reported == restated for _, reported, restated in totals)


def nulls_last(value):
    return value is None, value


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (queries.backlog_recovery, lambda r: r[PERIOD]),
        (
            queries.regional_wait_times,
            lambda r: (r[PERIOD], nulls_last(r.health_authority)),
        ),
        (queries.procedure_volume_trends, lambda r: (-r[YEAR], r.rank_by_waiting)),
        (
            queries.benchmark_compliance,
            lambda r: (r[PERIOD], r[PROCEDURE], nulls_last(r.health_authority)),
        ),
        (
            queries.hospital_outliers,
            lambda r: (r[PERIOD], r[PROCEDURE], -abs(r.z_score_p50 or 0)),
        ),
        (queries.regional_gap_ranking, lambda r: nulls_last(r.gap_rank)),
        (anomalous_rows, lambda r: (r.fiscal_year, r.quarter)),
    ],
)
def test_query_results_are_sorted(spark, odd_tables, many_partitions, query, order):
    keys = [order(record) for record in query(spark, odd_tables).collect()]
    assert len(keys) > 1 and keys == sorted(keys)
