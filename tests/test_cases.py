"""Tests for case-level analyses, using synthetic patients and hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from tests.builders import CASES, frame, values
from waitscope import clean
from waitscope.cases.overtaking import queue_overtaking
from waitscope.cases.percentiles import true_percentiles
from waitscope.cases.release import release_from_cases
from waitscope.cases.still_waiting import long_waiters, wait_survival
from waitscope.cases.transfers import transfer_chain_waits
from waitscope.schema import MEASURES, PERIOD, RELEASE_HEADERS


def make_case(
    listed_on: str, days: int | None = None, outcome: str = "completed", **overrides
) -> dict:
    """Build a case that closes after ``days`` days, or stays open if ``days`` is None."""
    listed_date = date.fromisoformat(listed_on)
    closure_fields = (
        {}
        if days is None
        else {"closed_on": listed_date + timedelta(days), "outcome": outcome}
    )
    return {"listed_on": listed_date, **closure_fields, **overrides}


def make_registry(spark, *cases: dict):
    """Build a registry DataFrame with case IDs starting at 1 and every row duplicated."""
    rows = [{"case_id": case_id, **fields} for case_id, fields in enumerate(cases, 1)]
    return frame(spark, rows * 2, CASES)


def test_release_from_cases_masks_small_groups_and_can_be_cleaned(spark):
    treated_cases = [make_case("2024-12-31", days) for days in (1, 2, 3, 4, 90)]
    boundary_cases = [
        make_case("2024-12-31", 0),
        make_case("2024-12-31", 91),
        make_case("2024-12-31", -1),
    ]
    release_df = release_from_cases(
        make_registry(spark, *treated_cases, *boundary_cases)
    )
    assert tuple(release_df.columns) == RELEASE_HEADERS
    assert sorted(values(release_df, "quarter", *MEASURES)) == [
        ("Q3", "6", "<5", None, None),
        ("Q4", "<5", "5", 3.0, 90.0),
    ]
    assert sorted(values(clean(release_df), PERIOD, "waiting")) == [
        (20243, 6),
        (20244, None),
    ]


def test_weighted_mean_of_medians_differs_from_true_median(spark):
    short_waits = [make_case("2024-04-01", 10, hospital_name="Quick")] * 15
    long_waits = [make_case("2024-04-01", 50, hospital_name="Slow")] * 5
    suppressed_waits = [make_case("2024-04-01", 80)] * 4
    result_df = true_percentiles(
        make_registry(spark, *short_waits, *long_waits, *suppressed_waits)
    )
    assert tuple(result_df.first()) == (None, 20241, 24, 10, 80, 20, 20.0, 20.0, 2.0)


def test_long_waiter_threshold_is_exclusive(spark):
    cases = [
        make_case("2024-09-30"),
        make_case("2024-09-29"),
        make_case("2024-01-01", 455),
        make_case("2025-04-01"),
    ]
    result_df = long_waiters(make_registry(spark, *cases)).filter(
        "quarter_end = '2025-03-31'"
    )
    assert tuple(result_df.first())[3:] == (2, 1, 0, 182, 183)


def test_wait_survival_censors_untreated_patients_at_removal(spark):
    listed_on = "2023-04-01"
    cases = [
        make_case(listed_on, 100),
        make_case(listed_on, 150, "removed"),
        make_case(listed_on, 364),
        make_case(listed_on),
    ]
    result_df = wait_survival(make_registry(spark, *cases))
    assert tuple(result_df.first())[2:] == (
        4,
        2,
        pytest.approx(3 / 4),
        pytest.approx(3 / 8),
        364,
    )


def test_queue_overtaking_ignores_tied_dates(spark):
    cases = [
        make_case("2024-01-01", 30),
        make_case("2024-01-01", 5),
        make_case("2024-01-11", 20),
        make_case("2024-01-12", 0),
    ]
    assert tuple(queue_overtaking(make_registry(spark, *cases)).first())[4:] == (
        4,
        2,
        2,
        2 / 6,
    )


def test_transfer_chains_resolve_to_first_listing(spark):
    cases = [
        make_case("2024-01-01", 10, "transferred"),
        make_case("2024-01-11", 10, "transferred", prior_case_id=1),
        make_case("2024-01-21", 5, prior_case_id=2),
        make_case("2024-02-01", 7, prior_case_id=99),
        make_case("2024-02-08", 1, prior_case_id=4),
        make_case("2024-03-01", 3, prior_case_id=6),
    ]
    result_df = transfer_chain_waits(make_registry(spark, *cases)).drop(
        "first_listed_on"
    )
    assert sorted(result_df.collect()) == [
        (2, "complete", 1, 1, None, None),
        (3, "complete", 1, 2, 5, 25),
        (4, "broken", 4, 0, 7, 7),
        (5, "broken", 4, 1, 1, 8),
        (6, "loop", None, None, 3, None),
    ]
