"""Test the physical plan properties that queries rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.builders import frame, row
from waitscope import DEFAULTS, Settings, clean
from waitscope.analyses.outliers import hospital_outliers
from waitscope.analyses.series import wait_spikes
from waitscope.analyses.views import ANALYSIS_VIEWS, register_views
from waitscope.catalog import run_report
from waitscope.folders import store
from waitscope.quality.queries import category_coverage, spot_check_sample
from waitscope.schema import HOSPITAL, P50, PROCEDURE, RAW_COLUMNS, YEAR
from waitscope.sources.fact_table import write_fact
from waitscope.sources.tables import read_current_fact

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def final_plan(capsys):
    """Provide a function that runs a query and returns its final adaptive (AQE) plan."""

    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        # Spark prints the trim characters unescaped, including a newline that splits the plan line.
        return strip_initial_plans(capsys.readouterr().out.replace("\t\n", ""))

    return get_final_plan


def strip_initial_plans(plan: str) -> str:
    """Remove the initial AQE plans that Spark prints for the query and each of its subqueries."""
    output_lines, initial_plan_depth = [], None
    for line in plan.split("\n"):
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is None or depth < initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
            output_lines.append(line)
    return "\n".join(output_lines)


@pytest.fixture(scope="module")
def stored(spark, odd_tables, tmp_path_factory) -> DataFrame:
    return write_fact(
        read_current_fact(spark, odd_tables), str(tmp_path_factory.mktemp("fact"))
    )


def test_cleaning_uses_no_shuffle_or_python_udfs(spark, odd_tables, final_plan):
    assert not re.search(
        "Exchange|Python|Arrow", final_plan(read_current_fact(spark, odd_tables))
    )


@pytest.mark.parametrize(
    "name",
    [
        *("backlog_recovery", "regional_wait_times", "procedure_volume_trends"),
        *("hospital_outliers", "compliance_all_procedures", "boundary_adjusted_trends"),
        *(
            "mix_adjusted_waits",
            "quartile_outliers",
            "hospital_scorecard",
            "dashboard_rollups",
        ),
    ],
)
def test_analysis_scans_release_once(spark, odd_tables, final_plan, name):
    plan = final_plan(run_report(name, read_current_fact(spark, odd_tables), DEFAULTS))
    assert plan.count("FileScan") == 1
    assert not re.search("Cartesian|NestedLoop|Python", plan)
    # Only the partial results of a global aggregate may be shuffled to a single partition.
    single_partition_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert all("HashAggregate(keys=[]" in node for node in single_partition_inputs)


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("analysis", [*ANALYSIS_VIEWS.values(), wait_spikes])
def test_codegen_stays_under_jit_size_limit(
    spark, tmp_path, options, capsys, analysis, strict
):
    options({"spark.sql.adaptive.enabled": "false"})
    raw_df = store(frame(spark, [row(procedure=n) for n in range(4)]), str(tmp_path))
    analysis(clean(raw_df, Settings(strict=strict))).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize("query", [category_coverage, spot_check_sample])
def test_top_n_limit_is_applied_before_shuffle(spark, odd_tables, final_plan, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", final_plan(query(spark, odd_tables))
    )


def test_outliers_are_scored_once_after_sort(stored, final_plan):
    downstream, _, upstream = final_plan(hospital_outliers(stored)).partition(
        "rangepartitioning"
    )
    assert "z_score_p50" in downstream and upstream and "z_score_p50" not in upstream


def test_view_prunes_unused_columns(stored, options, final_plan):
    options({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(ANALYSIS_VIEWS["view_covid_recovery"](stored))
    (columns,) = re.findall("ReadSchema: (.*)", plan)
    assert "waiting" in columns and HOSPITAL not in columns and P50 not in columns


@pytest.mark.parametrize("view", ["view_regional_wait_times", "view_hospital_outliers"])
def test_year_filter_prunes_partitions(spark, stored, options, final_plan, view):
    options({"spark.sql.maxMetadataStringLength": "1000"})
    register_views(stored)
    plan = final_plan(spark.sql(f"SELECT * FROM {view} WHERE {YEAR} = 2023"))
    (scan,) = re.findall("FileScan.*", plan)
    assert re.search(r"PartitionFilters: \[[^]]*= 2023", scan)
    assert "Not(EqualTo(procedure_group,All Other Procedures))" in scan


def test_year_scoped_view_prunes_partitions_for_label_filter(
    spark, stored, options, final_plan
):
    options({"spark.sql.maxMetadataStringLength": "1000"})
    register_views(stored, years=[2023])
    plan = final_plan(
        spark.sql("FROM view_regional_wait_times |> WHERE fiscal_year = '2023/24'")
    )
    (scan,) = re.findall("FileScan.*", plan)
    assert re.search(r"PartitionFilters: \[[^]]*= 2023", scan)


def test_compliance_view_prunes_cohort_partitions_and_pushes_down_filters(
    spark, stored, options, capsys
):
    options({"spark.sql.maxMetadataStringLength": "1000"})
    register_views(stored)
    view = spark.table("view_benchmark_compliance")
    view.filter(f"{YEAR} = 2024 AND {PROCEDURE} = 'Hip'").explain()
    plan = capsys.readouterr().out
    (main_scan,) = (scan for scan in re.findall("FileScan.*", plan) if P50 in scan)
    assert re.search(r"PartitionFilters: \[[^]]*= 2024", main_scan)
    assert "EqualTo(procedure_group,Hip)" in main_scan
    assert re.search(
        r"partial_sum.*\n(?:.*Project.*\n)?.*Filter .*array_contains\(Subquery", plan
    )
    for scan in re.findall("FileScan.*", plan):
        assert scan == main_scan or re.search(r"PartitionFilters: \[[^]]*= 2023", scan)


def test_skewed_peer_group_uses_skew_join_when_broadcast_is_disabled(
    spark, options, final_plan
):
    options(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    key_exprs = (
        "'2023/24'",
        "'Q1'",
        "'North'",
        "id",
        "if(id < 2000, 'Hip', string(id))",
    )
    raw_df = (
        spark.range(2040)
        .selectExpr(*key_exprs, *["id % 90 + 5"] * 4)
        .toDF(*RAW_COLUMNS)
    )
    assert "skew=true" in final_plan(hospital_outliers(clean(raw_df)))
