"""Boundary value tests for query thresholds, with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from tests.builders import CASES, fact, frame, row, values
from waitscope import Settings
from waitscope.analyses.boundaries import boundary_adjusted_trends
from waitscope.analyses.dashboard import hospital_scorecard
from waitscope.analyses.outliers import material_outliers, persistent_outliers
from waitscope.analyses.recovery import disruption_shortfall, hospital_recovery
from waitscope.analyses.regional import mix_adjusted_waits, regional_gap_trend
from waitscope.analyses.robust_outliers import quartile_outliers
from waitscope.analyses.series import queue_flow, wait_spikes
from waitscope.cases.access import age_standardised_rates
from waitscope.cases.checks import registry_faults
from waitscope.cases.release import suppression_bias
from waitscope.quality.profiles import (
    column_drift,
    profile_drift,
    read_profile,
    store_profile,
)
from waitscope.quality.suppression import masked_backlog_bounds, wait_coverage
from waitscope.quality.validation import (
    duplicate_keys,
    subtotal_reconciliation,
    validate_fact,
)
from waitscope.releases.comparison import compare_releases, compliance_flips
from waitscope.schema import AUTHORITY, HOSPITAL, PERIOD, PROCEDURE

LISTED_DATE = date(2023, 4, 1)


def period_at(index: int) -> dict:
    """Return the fiscal year and quarter ``index`` quarters after 2010/11 Q1."""
    return {"year": 2010 + index // 4, "quarter": f"Q{index % 4 + 1}"}


def make_case(number: int, wait: int = 10, **overrides) -> dict:
    """Build a valid completed case, then apply any field overrides."""
    defaults = [
        number,
        number,
        None,
        "North",
        "General",
        "Hip",
        "elective",
        50,
        LISTED_DATE,
    ]
    return (
        dict(zip(CASES.names, [*defaults, LISTED_DATE + timedelta(wait), "completed"]))
        | overrides
    )


def test_post_load_checks_count_violations_independently(spark):
    rows = [
        *[row(hospital=None)] * 3,
        row(hospital="", waiting=0),
        row(2022, p50=-0.1, p90=None),
        row(p50=None, p90=None, completed=1),
        row(procedure="Eye", p50=None, p90=None, completed=0),
    ]
    checks_df = validate_fact(
        fact(spark, rows), 7, Settings(expected_years=2, expected_anomalies=2)
    )
    assert {name: tuple(rest) for name, *rest in checks_df.collect()} == {
        "row_count": (7, 7, "PASS"),
        "subtotal_rows": (0, 0, "PASS"),
        "duplicate_keys": (1, 0, "FAIL"),
        "missing_labels": (4, 0, "FAIL"),
        "negative_values": (1, 0, "FAIL"),
        "unaligned_percentiles": (1, 0, "FAIL"),
        "fiscal_years": (2, 2, "PASS"),
        "anomalous_rows": (1, 2, "WARN"),
    }


def test_duplicate_keys_distinguishes_exact_duplicates_from_conflicts(spark):
    rows = [
        row(),
        row(waiting="10.0"),
        row(hospital=None),
        row(hospital=None, p90=100.1),
        row(2010),
    ]
    actual = values(
        duplicate_keys(fact(spark, rows)), HOSPITAL, "version_count", "conflicting"
    )
    assert set(actual) == {("General", 1, False), (None, 2, True)}


@pytest.mark.parametrize(("added", "expected"), [(2000, True), (1999, False)])
def test_release_growth_and_drift_thresholds_are_inclusive(spark, added, expected):
    prior_rows = [row()] * 500
    suppressed_rows = [row(quarter="Q2", waiting=1, completed=0, p50=None)] * 50
    new_rows = (
        prior_rows + suppressed_rows + [row(quarter="Q2", waiting=1)] * (added - 50)
    )
    assert sorted(
        compare_releases(fact(spark, prior_rows), fact(spark, new_rows)).collect()
    ) == [
        ("anomalous_rows", 0, 0, 0, True),
        ("latest_quarter_waiting", 5000, added, added - 5000, None),
        ("p50_null_pct", 0, 5000 / (500 + added), 5000 / (500 + added), expected),
        ("total_rows", 500, 500 + added, added, expected),
    ]


def test_compliance_flips_when_wait_exceeds_target_or_becomes_null(spark):
    prior_rows = [row(procedure=name, p50=181) for name in "ABC"]
    new_rows = [
        row(procedure="A", p50=182),
        row(procedure="B", p50=182.1),
        row(procedure="C", p90=None),
    ]
    flips_df = compliance_flips(fact(spark, prior_rows), fact(spark, new_rows))
    assert dict(values(flips_df, PROCEDURE, "new_compliant")) == {"B": False, "C": None}


def test_subtotal_reconciliation_tolerates_up_to_four_per_masked_count(spark):
    cases = {
        "equal": (10, [10, "<5"], "match"),
        "four over": (14, [10, "<5"], "within_mask"),
        "five over": (15, [10, "<5"], "mismatch"),
        "one under": (9, [10, "<5"], "mismatch"),
        "four under": ("<5", [4], "within_mask"),
        "five under": ("<5", [5], "mismatch"),
    }
    rows = [
        row(authority=name, hospital=hospital, waiting=count)
        for name, (total, details, _) in cases.items()
        for hospital, count in [("All Facilities", total), *enumerate(details)]
    ]
    actual = values(subtotal_reconciliation(frame(spark, rows)), AUTHORITY, "status")
    assert dict(actual) == {name: status for name, (*_, status) in cases.items()}


def test_scorecard_ranks_ties_equally_and_counts_only_waits_above_target(spark):
    rows = [
        row(hospital="A", p50=182, p90=364),
        row(hospital="B", quarter="Q3", p50=182.1, p90=182),
        row(hospital="B", quarter="Q4", p50=181.9, p90=364, waiting=7),
        row(hospital="C", p50=200, p90=400),
        row(hospital="D", p50=None),
    ]
    assert [
        record[3:] for record in sorted(hospital_scorecard(fact(spark, rows)).collect())
    ] == [
        (10, None, 182, 364, 2, 0, 0, 0, 1),
        (20, 7, 182, 273, 1.5, 1, 0, 0, 1),
        (10, None, 200, 400, 2, 1, 0, 0, 3),
        (10, None, None, None, None, 0, 0, 0, None),
    ]


def test_wait_on_iqr_fence_is_not_an_outlier(spark):
    waits = {"on": [9.8, 10.1, 10.1, 10.3, 10.6], "past": [9.7, 10.1, 10.2, 10.3, 10.7]}
    rows = [
        row(procedure=p, hospital=n, p50=w)
        for p in waits
        for n, w in enumerate(waits[p])
    ]
    result_df = quartile_outliers(fact(spark, rows)).orderBy(PROCEDURE, HOSPITAL)
    in_range = ["within_range"]
    assert values(result_df, "outlier_direction") == in_range * 5 + [
        "low",
        *in_range * 3,
        "high",
    ]
    assert values(result_df, "percentile_rank")[:5] == [0, 0.25, 0.25, 0.75, 1]
    assert set(values(result_df, "lower_quartile", "upper_quartile")) == {(10.1, 10.3)}


def test_spike_requires_fifty_percent_increase_and_consecutive_quarters(spark):
    series = {
        "exactly": [0.1, 0.3, 0.2, 0.2, 0.3],
        "short": [20, 20, 20, 20, 29.9],
        "gap": [20, 20, None, 20, 20, 90],
    }
    rows = [
        row(**period_at(n), hospital=h, p50=w)
        for h in series
        for n, w in enumerate(series[h])
    ]
    assert [record[1:] for record in wait_spikes(fact(spark, rows)).collect()] == [
        ("exactly", "Hip", 20111, False, 0.3, 0.2, 1.5)
    ]


def make_outlier_with_peers(**slow) -> list[dict]:
    """Build rows for one outlier hospital (z-score 2.04) and five peers."""
    return [
        row(**slow, p50=40),
        *(row(**slow, hospital=number, p50=10) for number in range(5)),
    ]


def test_persistent_outliers_detects_four_consecutive_quarters_across_year_end(spark):
    rows = [
        raw_row
        for index in (2, 3, 4, 5, 7, 8, 9)
        for raw_row in make_outlier_with_peers(**period_at(index))
    ]
    streaks = persistent_outliers(fact(spark, rows)).collect()
    assert streaks == [("North", "General", "Hip", 20103, 20112, 4, 2.04)]


def test_material_outlier_requires_more_than_twenty_waiting(spark):
    rows = [
        raw_row
        for size in (20, 21)
        for raw_row in make_outlier_with_peers(procedure=size, waiting=size)
    ]
    assert values(material_outliers(fact(spark, rows)), "total_waiting") == [21]


@pytest.mark.parametrize(
    ("waits", "expected"),
    [
        ({2010: 60, 2012: 70, 2020: 999, 2024: 999}, (2, 7.5, 2.5, "widening")),
        ({2010: 30, 2011: 40}, (2, -7.5, -5, "narrowing")),
        ({2010: 60, 2011: 40}, (2, 0, 0, "flat")),
        ({2010: 50, 2210: 50.2}, (2, 0.05, 0.001, "widening")),
        ({2010: 60}, (1, 5, None, None)),
    ],
)
def test_gap_trend_uses_rounded_slope_of_absolute_gap(spark, waits, expected):
    rows = [
        r
        for year, p50 in waits.items()
        for r in (row(year, p50=p50), row(year, authority="S"))
    ]
    assert (
        regional_gap_trend(fact(spark, rows)).orderBy(AUTHORITY).first()[1:] == expected
    )


def test_wait_ratio_adjusts_for_procedure_mix(spark):
    rows = [
        row(authority=authority, procedure=p50, p50=p50, completed=completed)
        for authority, p50, completed in [
            ("A", 10, 30),
            ("A", 90, 10),
            ("B", 10, 10),
            ("B", 90, 30),
        ]
    ]
    actual = values(mix_adjusted_waits(fact(spark, rows)), "observed_p50", "wait_ratio")
    assert sorted(actual) == [(30, 1), (70, 1)]


def test_hospital_recovers_when_backlog_returns_to_baseline(spark):
    rows = [
        row(year, waiting=count)
        for year, count in zip(range(2018, 2025), (8, 99, 20, 20, 9, 8, 10))
    ]
    actual = hospital_recovery(fact(spark, rows)).first()
    assert actual[2:] == (8, 20201, 20, 20231, 20241, 10, 25)


def test_caught_up_when_cumulative_shortfall_reaches_zero(spark):
    completed_by_year = {2018: 10, 2020: 6, 2021: 13, 2022: 11}
    result_df = disruption_shortfall(
        fact(spark, [row(y, completed=n) for y, n in completed_by_year.items()])
    )
    actual = values(result_df.orderBy(PERIOD), "cumulative_shortfall", "caught_up")
    assert actual == [(4, False), (1, False), (0, True)]


def test_quarters_to_clear_requires_four_consecutive_quarters(spark):
    rows = [row(**period_at(index), waiting=10 * index) for index in (1, 2, 3, 4, 6)]
    actual = values(
        queue_flow(fact(spark, rows)).orderBy(PERIOD),
        "net_additions",
        "quarters_to_clear",
    )
    assert actual == [(None, None), (20, None), (20, None), (20, 4), (None, None)]


def test_hospital_history_maps_to_latest_authority_unless_name_is_ambiguous(spark):
    rows = [
        row(2022, authority="Old", waiting=1, p50=10),
        row(2023, authority="New", waiting=2),
        row(2022, authority="", waiting=4),
        row(2022, authority="Old", hospital="Shared", waiting=8, p50=20),
        row(2022, authority="Other", hospital="Shared", waiting=16, p50=None),
    ]
    assert sorted(boundary_adjusted_trends(fact(spark, rows)).collect()) == [
        ("", 20221, 4, 4, 10, 10, 50, 50, 0, 0),
        ("New", 20221, None, 1, None, 10, None, 10, 1, 0),
        ("New", 20231, 2, 2, 10, 10, 50, 50, 0, 0),
        ("Old", 20221, 9, 8, 20, 10, 15, 20, 0, 1),
        ("Other", 20221, 16, 16, 10, 10, None, None, 0, 0),
    ]


def test_wait_coverage_categories_are_mutually_exclusive(spark):
    rows = [
        row(waiting=5),
        row(waiting="<5"),
        row(waiting=7, p50=None),
        row(waiting=6, p50=None, procedure="All Other Procedures"),
        row(waiting=2, procedure=None),
        row(2024, waiting=0),
    ]
    assert sorted(wait_coverage(fact(spark, rows)).collect()) == [
        ("North", 2023, 20, 8, 7, 5, 25),
        ("North", 2024, 0, 0, 0, 0, None),
    ]


def test_backlog_bounds_add_one_to_four_per_masked_count_and_ignore_other_text(spark):
    rows = [row(waiting=count) for count in (5, "<5", " <5 ", "n/a")]
    assert masked_backlog_bounds(frame(spark, rows)).first()[2:] == (5, 2, 1, 7, 13)


def test_age_standardisation_uses_inclusive_band_bounds(spark):
    ages = [19, 20, 120, 121, -1, None]
    cases = [make_case(n, age_years=age) for n, age in enumerate(ages)] * 2
    cases.append(make_case(9, health_authority="South"))
    residents = {"North": (100, 200, 300, 400), "South": (400, 300, 0, 300)}
    population_df = spark.createDataFrame(
        [
            (authority, 2023, band, size)
            for authority, sizes in residents.items()
            for band, size in zip(("0-19", "20-44", "45-64", "65+"), sizes)
        ],
        "health_authority string, fiscal_year_start int, age_band string, residents long",
    )
    assert sorted(
        age_standardised_rates(frame(spark, cases, CASES), population_df).collect()
    ) == [
        ("North", 2023, 3, 300, pytest.approx(250 + 125 + 87.5)),
        ("South", 2023, 1, None, None),
    ]


def test_suppression_bias_comes_from_groups_under_five_cases(spark):
    cases = [make_case(n, 10) for n in range(5)]
    cases += [make_case(n, 55, procedure_group="Eye") for n in range(5, 9)]
    actual = suppression_bias(frame(spark, cases, CASES)).first()
    assert actual[2:] == (9, 4, pytest.approx(400 / 9), 10, 30, -20)


def test_registry_faults_are_counted_once_per_case(spark):
    open_case_fields = {"closed_on": None, "outcome": None}
    cases = [
        make_case(1, wait=0, age_years=120),
        make_case(2, listed_on=date(2022, 4, 1), **open_case_fields),
        make_case(3, listed_on=date(2022, 3, 31), **open_case_fields),
        *[make_case(4, wait=-1, patient_id=None, age_years=None)] * 3,
        make_case(5, age_years=121, outcome=None, urgency="unassessed"),
        make_case(6, procedure_group=None, listed_on=None, urgency=" URGENT"),
    ]
    counts = (
        registry_faults(frame(spark, cases, CASES))
        .drop(AUTHORITY, HOSPITAL)
        .first()
        .asDict()
    )
    assert counts.pop("case_count") == 6
    assert set(counts.values()) == {1} and {"no_age", "no_patient"} < set(counts)


def test_detects_data_and_schema_drift_against_stored_profile(spark, tmp_path):
    prior_df = frame(
        spark,
        [
            row(waiting=1),
            row(waiting=2.5, hospital="All Facilities "),
            row(waiting=None),
        ],
    )
    store_profile(prior_df, str(tmp_path / "prior"))
    drifted_df = frame(spark, [row(waiting=-4)]).withColumnRenamed("quarter", "term")
    new_profile = store_profile(
        drifted_df.select(drifted_df.columns[::-1]), str(tmp_path / "new")
    )
    baseline_profile = read_profile(spark, str(tmp_path / "prior"))

    drift = {
        record[:2]: record[2:]
        for record in profile_drift(baseline_profile, new_profile).collect()
    }
    assert len(drift) == 59
    assert drift["waiting", "median_value"] == (1.75, -4, -5.75)
    assert drift["waiting", "null_rate_pct"] == (33.33, 0, -33.33)
    assert (
        drift[HOSPITAL, "subtotal_rows"]
        == drift["quarter", "distinct_count"]
        == (1, 0, -1)
    )
    assert column_drift(baseline_profile, new_profile).first() == (
        "quarter",
        "term",
        True,
        False,
    )
