"""Tests that the catalog table and views can be queried from new sessions without setup."""

import uuid

import pytest

from tests.builders import REVISIONS, fact, frame, make_revision, row, values
from tests.compare import assert_same_rows
from waitscope import DEFAULTS, Settings
from waitscope.analyses.stored_views import register_in_catalog
from waitscope.analyses.views import ANALYSIS_VIEWS
from waitscope.errors import UnsafeFolderError
from waitscope.plans.build import publish_release
from waitscope.plans.corrections import merge_revisions
from waitscope.plans.warehouse import Warehouse
from waitscope.schema import YEAR
from waitscope.sources.fact_table import write_fact
from waitscope.sources.tables import read_current_fact

CUSTOM_SETTINGS = Settings(
    residual_procedure="It's the rest\\",
    baseline_year=2019,
    trend_years=2,
    volume_year=2022,
    volume_tiles=2,
    p50_target_days=20,
    outlier_z=1,
)


@pytest.fixture
def database() -> str:
    return f"waits_{uuid.uuid4().hex}"


@pytest.mark.parametrize("settings", [DEFAULTS, CUSTOM_SETTINGS])
def test_catalog_views_match_dataframe_analyses(
    spark, odd_tables, tmp_path, database, settings
):
    extra_rows = [
        row(procedure=CUSTOM_SETTINGS.residual_procedure),
        row(2017, p50="1e18", p90="1e30"),
    ]
    fact_df = read_current_fact(spark, odd_tables).union(fact(spark, extra_rows))
    stored_df = write_fact(fact_df, str(tmp_path / "fact"))
    register_in_catalog(
        spark, database, str(tmp_path / "home"), str(tmp_path / "fact"), settings
    )
    for name, analysis in ANALYSIS_VIEWS.items():
        view_df = spark.newSession().table(f"{database}.{name}")
        expected_df = analysis(stored_df, settings)
        assert view_df.dtypes == expected_df.dtypes
        assert_same_rows(view_df.collect(), expected_df.collect())


def test_new_session_reads_latest_release_and_revisions(spark, tmp_path, database):
    def read_recovery_view() -> list:
        view_df = spark.newSession().table(f"{database}.view_covid_recovery")
        return values(view_df, YEAR, "total_waiting")

    warehouse = Warehouse(str(tmp_path), database)
    publish_release(frame(spark, [row(2010)]), warehouse)
    assert read_recovery_view() == [(2010, 10)]
    publish_release(frame(spark, [row(2023)]), warehouse)
    merge_revisions(
        frame(spark, [make_revision(1, hour=1, year=2024, waiting=7)], REVISIONS),
        warehouse,
    )
    assert read_recovery_view() == [(2023, 10), (2024, 7)]


def test_registration_does_not_overwrite_unrelated_table(spark, tmp_path, database):
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}'")
    spark.range(3).write.saveAsTable(f"{database}.fact_surgical_waits")
    with pytest.raises(UnsafeFolderError):
        register_in_catalog(spark, database, str(tmp_path), str(tmp_path / "fact"))
    assert spark.table(f"{database}.fact_surgical_waits").count() == 3
