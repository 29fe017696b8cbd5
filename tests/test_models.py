"""Test model accuracy on held-out data and compare results with brute-force references."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import CASES, fact, frame, row, values
from tests.compare import assert_same_rows, run_sql
from waitscope import clean
from waitscope.models import peer_groups, queries
from waitscope.models.breach import predict_target_breach
from waitscope.models.case_wait import predict_case_wait
from waitscope.models.forecast import forecast_backlog
from waitscope.models.hospital_effects import hospital_wait_effects
from waitscope.models.peer_groups import hospital_peer_groups
from waitscope.operators import joins
from waitscope.schema import (
    AUTHORITY,
    HOSPITAL,
    HOSPITAL_KEY,
    P50,
    PERIOD,
    PROCEDURE,
    RAW_COLUMNS,
    SERIES,
)
from waitscope.sources.tables import read_current_fact
from waitscope.statements import expand


def sql_rows(sql: str, folder: str) -> list[tuple]:
    return [
        tuple(record.values()) for record in run_sql(expand(sql), folder).to_pylist()
    ]


def triple_from_period(df, period: int, column: str):
    return df.withColumn(
        column, F.expr(f"if({PERIOD} >= {period}, {column} * 3, {column})")
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_tables):
    result = queries.forecast_backlog(spark, sample_tables).toPandas().dropna()
    errors = (
        result[["forecast_waiting", "naive_waiting"]]
        .sub(result.actual_waiting, axis=0)
        .abs()
    )
    assert len(result) >= 500
    assert errors.forecast_waiting.sum() <= 0.95 * errors.naive_waiting.sum()


def test_forecast_covers_complete_series_without_data_leakage(spark, odd_tables):
    fact_df = read_current_fact(spark, odd_tables)
    result = forecast_backlog(fact_df, 2022)
    expected_sql = """
        WITH sums AS (
            SELECT health_authority, hospital_name, procedure_group, period_sort_key AS period,
                   sum(waiting)::BIGINT AS total
            FROM $fact_rows GROUP BY ALL
        ), known AS (
            SELECT * EXCLUDE (period, total), period + 10 AS period, total AS naive
            FROM sums WHERE COLUMNS(*) IS NOT NULL AND sums.period // 10 = 2022
            WINDOW series AS (PARTITION BY health_authority, hospital_name, procedure_group)
            QUALIFY count(*) OVER series = 4
        )
        SELECT * FROM known NATURAL LEFT JOIN sums
    """
    actual = values(result, *SERIES, PERIOD, "naive_waiting", "actual_waiting")
    assert actual
    assert_same_rows(actual, sql_rows(expected_sql, odd_tables))

    forecasts = values(result, *SERIES, PERIOD, "forecast_waiting")
    perturbed = forecast_backlog(triple_from_period(fact_df, 20231, "waiting"), 2022)
    assert_same_rows(values(perturbed, *SERIES, PERIOD, "forecast_waiting"), forecasts)
    assert all(0 <= forecast[-1] < float("inf") for forecast in forecasts)


def test_forecast_without_history_falls_back_to_last_year_mean(spark):
    rows = [row(2022, f"Q{quarter}", waiting=10 * quarter) for quarter in range(1, 5)]
    assert (
        values(forecast_backlog(fact(spark, rows), 2022), "forecast_waiting")
        == [25.0] * 4
    )


def test_breach_model_beats_previous_quarter_baseline(spark, sample_tables):
    result = queries.predict_target_breach(spark, sample_tables).toPandas()
    assert len(result) >= 500
    brier_score = ((result.breach_probability - result.breached) ** 2).mean()
    assert brier_score <= 0.9 * (result.breached_before != result.breached).mean()


def test_breach_model_covers_rated_quarters_without_data_leakage(spark, odd_tables):
    fact_df = read_current_fact(spark, odd_tables)
    result = predict_target_breach(fact_df, 20231)
    expected_sql = """
        WITH rated AS (
            SELECT procedure_group, health_authority, period_sort_key,
                   fiscal_year_start * 4 + quarter_number AS t, NOT bool_and(fully_compliant) AS bad
            FROM $compliance_all_procedures WHERE fully_compliant IS NOT NULL GROUP BY ALL
        )
        SELECT procedure_group, health_authority, own.period_sort_key, earlier.bad AS was, own.bad
        FROM rated AS own JOIN rated AS earlier USING (procedure_group, health_authority)
        WHERE own.t = earlier.t + 1 AND own.period_sort_key >= 20231
    """
    assert_same_rows(
        result.drop("breach_probability").collect(), sql_rows(expected_sql, odd_tables)
    )

    perturbed = predict_target_breach(triple_from_period(fact_df, 20231, P50), 20231)
    before, after = (
        values(
            df.filter(f"{PERIOD} = 20231"), PROCEDURE, AUTHORITY, "breach_probability"
        )
        for df in (result, perturbed)
    )
    assert before and all(0 <= probability <= 1 for *_, probability in before)
    assert_same_rows(after, before, tolerance=1e-6)


def test_breach_model_without_training_data_falls_back_to_recent_rate(spark):
    rows = [row(2023, "Q1", p50=200), row(2023, "Q2"), row(2023, "Q3")]
    result = predict_target_breach(fact(spark, rows), 20231).orderBy(PERIOD)
    assert values(result, "breach_probability") == [1.0, 0.5]


def test_case_wait_model_beats_median_baseline(spark, sample_tables):
    result = queries.predict_case_wait(spark, sample_tables).toPandas()
    expected_sql = """
        SELECT case_id, (
            SELECT quantile_disc(wait_days, 0.5) FROM $finished_cases WHERE closed_on < '2023-04-01'
        ) AS baseline, wait_days
        FROM $finished_cases WHERE listed_year = 2023
    """
    actual = result[["case_id", "baseline_days", "actual_days"]].itertuples(index=False)
    assert_same_rows(actual, sql_rows(expected_sql, sample_tables))
    errors = (
        result[["predicted_days", "baseline_days"]]
        .sub(result.actual_days, axis=0)
        .abs()
    )
    assert len(result) >= 500 and (result.predicted_days >= 0).all()
    assert errors.predicted_days.mean() <= 0.9 * errors.baseline_days.mean()


def test_case_wait_model_handles_unseen_categories_and_empty_training_set(spark):
    def make_case(case_id: int, listed_on: date, **features) -> dict:
        dates = {
            "listed_on": listed_on,
            "closed_on": listed_on + timedelta(days=30 * case_id),
        }
        return {"case_id": case_id, "outcome": "completed", **dates, **features}

    def predict(*cases: dict) -> list[tuple]:
        result = predict_case_wait(
            frame(spark, cases, CASES), date(2023, 4, 1), date(2024, 3, 31)
        )
        return values(result, "predicted_days", "baseline_days", "actual_days")

    unseen = make_case(2, date(2023, 5, 1), hospital_name="New", age_years=999)
    assert predict(make_case(1, date(2022, 5, 1)), unseen, unseen) == [
        (pytest.approx(30), 30, 60)
    ]
    assert predict(unseen) == [(None, None, 60)]


def test_hospital_effects_match_least_squares(spark, odd_tables):
    rows = sql_rows(
        """
        SELECT health_authority, hospital_name, procedure_group || period_sort_key AS cell,
               completed, ln(percentile_comp_50th)
        FROM $named_rows
        WHERE p50_tenths > 0 AND completed > 0 AND health_authority || hospital_name IS NOT NULL
        """,
        odd_tables,
    )
    hospitals = sorted({record[:2] for record in rows})
    cells = sorted({record[2] for record in rows})
    at_hospital = np.array(
        [[record[:2] == hospital for hospital in hospitals] for record in rows]
    )
    in_cell = np.array([[record[2] == cell for cell in cells] for record in rows])
    weight, log_wait = np.array([record[3:] for record in rows]).T
    sqrt_weight = np.sqrt(weight)
    design_matrix = np.hstack([at_hospital, in_cell]) * sqrt_weight[:, None]
    effects = np.linalg.lstsq(design_matrix, log_wait * sqrt_weight, rcond=1e-10)[0][
        : len(hospitals)
    ]
    incidence = at_hospital.T @ in_cell
    component_weights = np.linalg.matrix_power(
        incidence @ incidence.T, len(hospitals)
    ) * (weight @ at_hospital)
    factors = np.exp(
        effects - component_weights @ effects / component_weights.sum(axis=1)
    )

    sizes = zip(
        at_hospital.sum(axis=0).tolist(), (weight @ at_hospital).astype(int).tolist()
    )
    expected = [
        (*key, *size, float(f)) for key, size, f in zip(hospitals, sizes, factors)
    ]
    assert_same_rows(
        queries.hospital_wait_effects(spark, odd_tables).collect(), expected, 1e-8
    )


def test_hospital_effects_are_centred_per_connected_component_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    waits = [
        *(("A", "Hip", 10), ("B", "Hip", 20), ("B", "Eye", 70), ("C", "Eye", 140)),
        *(("D", "Ear", 5), ("E", "Ear", 45), ("F", "Toe", 300)),
    ]
    rows = [
        row(hospital=name, procedure=procedure, p50=p50)
        for name, procedure, p50 in waits
    ]
    factors = dict(
        values(hospital_wait_effects(fact(spark, rows)), HOSPITAL, "wait_factor")
    )
    assert factors == pytest.approx(
        {"A": 0.5, "B": 1, "C": 2, "D": 1 / 3, "E": 3, "F": 1}
    )


@pytest.mark.parametrize("tables", ["odd_tables", "sample_tables"])
def test_peer_groups_converge_to_compact_clusters(spark, request, tables):
    folder = request.getfixturevalue(tables)
    volumes = defaultdict(lambda: defaultdict(int))
    for *hospital, procedure, completed in sql_rows(
        """
        SELECT health_authority, hospital_name, procedure_group, completed FROM $named_rows
        WHERE fiscal_year_start = 2023 AND completed > 0
          AND health_authority || hospital_name IS NOT NULL
        """,
        folder,
    ):
        volumes[tuple(hospital)][procedure] += completed
    procedures = sorted({name for case_mix in volumes.values() for name in case_mix})

    result = queries.hospital_peer_groups(spark, folder).toPandas()
    keys = list(result[list(HOSPITAL_KEY)].itertuples(index=False, name=None))
    assert sorted(keys) == sorted(volumes)
    profiles = np.array(
        [[volumes[key][name] for name in procedures] for key in keys], float
    )
    assert list(result.total_completed) == list(profiles.sum(axis=1))
    profiles /= profiles.sum(axis=1, keepdims=True)

    assert sorted(set(result.peer_group)) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [profiles[result.peer_group == group].mean(axis=0) for group in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(keys)), result.peer_group]
    assert result.distance.to_numpy() == pytest.approx(assigned_distances, abs=1e-12)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.9 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    "procedures", [["Hip", "Hip", "Hip"], ["Hip", "Hip", "Eye", "Ear"]]
)
def test_one_peer_group_per_profile_when_fewer_profiles_than_groups(spark, procedures):
    rows = [
        row(hospital=n, procedure=name, completed=n + 1)
        for n, name in enumerate(procedures)
    ]
    result = hospital_peer_groups(fact(spark, rows)).orderBy(HOSPITAL)
    groups, distances = zip(*values(result, "peer_group", "distance"))
    assert groups[0] == groups[1] and set(groups) == set(range(len(set(procedures))))
    assert set(distances) == {0.0}


def test_peer_groups_handle_high_cardinality_procedures(spark):
    key_exprs = (
        "'2023/24'",
        "'Q1'",
        "'North'",
        "id % 10",
        "id % 5 * 10000 + id div 10",
    )
    raw_df = (
        spark.range(45_000)
        .selectExpr(*key_exprs, *["id % 3 + 5"] * 4)
        .toDF(*RAW_COLUMNS)
    )
    groups = values(hospital_peer_groups(clean(raw_df)).orderBy(HOSPITAL), "peer_group")
    assert sorted(set(groups)) == [0, 1, 2, 3, 4]


def test_initially_empty_peer_groups_are_populated(spark, monkeypatch):
    monkeypatch.setattr(peer_groups, "_HASHED_LENGTH", 1)
    rows = [row(hospital=n, procedure=n % 3) for n in range(6)]
    result = hospital_peer_groups(fact(spark, rows), groups=3).orderBy(HOSPITAL)
    groups, distances = zip(*values(result, "peer_group", "distance"))
    assert (
        sorted(groups[:3]) == [0, 1, 2]
        and groups[:3] == groups[3:]
        and set(distances) == {0}
    )
