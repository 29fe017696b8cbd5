"""Tests that approximate results are within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.compare import run_sql
from waitscope.cases.queries import approx_distinct_patients, approx_wait_percentiles
from waitscope.quality.queries import approx_numeric_profile
from waitscope.statements import expand


@pytest.fixture(params=["odd_tables", "sample_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def sorted_values(sql: str, folder: str) -> dict[tuple, list]:
    """Run a query and return each row's last column as a sorted list, keyed by its other columns."""
    rows = (
        tuple(record.values()) for record in run_sql(expand(sql), folder).to_pylist()
    )
    return {record[:-1]: sorted(record[-1]) for record in rows}


def is_near_rank(
    estimate: float, exact_values: list, rank: float, tolerance: float
) -> bool:
    return (
        bisect_left(exact_values, estimate)
        <= (rank + tolerance) * len(exact_values) + 1
        and bisect_right(exact_values, estimate)
        >= (rank - tolerance) * len(exact_values) - 1
        and estimate in exact_values
    )


def test_numeric_profile(spark, tables):
    exact_by_group = sorted_values(
        """
        SELECT fiscal_year_start, name, list(value::DOUBLE)
        FROM $fact_rows
        UNPIVOT (value FOR name IN (waiting, completed, percentile_comp_50th, percentile_comp_90th))
        GROUP BY ALL
        """,
        tables,
    )
    for record in approx_numeric_profile(spark, tables).collect():
        exact_values = exact_by_group.pop(record[:2])
        assert record[2:5] == (len(exact_values), exact_values[0], exact_values[-1])
        assert record.q50 <= record.q90 <= record.q99
        for estimate, rank in zip(record[5:], (0.5, 0.9, 0.99)):
            assert is_near_rank(estimate, exact_values, rank, 0.005)
    assert not exact_by_group


def test_distinct_patients(spark, tables):
    exact_by_group = sorted_values(
        """
        SELECT ['authority_year', 'authority', 'year', 'overall']
                   [1 + grouping(health_authority, listed_year)],
               health_authority, listed_year, list(patient_id)
        FROM $dated_cases
        WHERE patient_id IS NOT NULL AND listed_on IS NOT NULL
        GROUP BY CUBE (health_authority, listed_year)
        """,
        tables,
    )
    for record in approx_distinct_patients(spark, tables).collect():
        patients = exact_by_group.pop(record[:3])
        assert record.case_count == len(patients)
        assert record.approx_patients == pytest.approx(
            len(set(patients)), rel=0.05, abs=2
        )
    assert not exact_by_group


def test_wait_percentiles(spark, tables):
    exact_by_group = sorted_values(
        """
        SELECT ['hospital', 'authority', NULL, 'province']
                   [1 + grouping(health_authority, hospital_name)],
               health_authority, hospital_name, closed_year, list(wait_days)
        FROM $finished_cases
        GROUP BY closed_year, ROLLUP (health_authority, hospital_name)
        """,
        tables,
    )
    for record in approx_wait_percentiles(spark, tables).collect():
        waits = exact_by_group.pop(record[:4])
        assert record.case_count == len(waits) and record.p50_days <= record.p90_days
        assert is_near_rank(record.p50_days, waits, 0.5, 0.02)
        assert is_near_rank(record.p90_days, waits, 0.9, 0.02)
    assert not exact_by_group
