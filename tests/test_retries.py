"""Test that jobs neither lose nor duplicate rows when every input task fails its first attempt."""

from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.compare import assert_matches_sql, run_sql
from waitscope.cases.transfers import transfer_chain_waits
from waitscope.plans.build import LoadCounts, publish_release
from waitscope.plans.corrections import merge_revisions
from waitscope.plans.warehouse import Warehouse
from waitscope.releases.revisions import revision_history
from waitscope.sources.interchange import read_export
from waitscope.sources.tables import read_table
from waitscope.statements import statement


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it yields all its batches."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    return df.mapInArrow(fail_once, df.schema)


def test_load_and_merge_do_not_lose_or_duplicate_rows_on_retry(
    spark, odd_tables, tmp_path
):
    warehouse = Warehouse(str(tmp_path))
    counts = publish_release(
        inject_task_failures(read_table(spark, odd_tables, "wait_release")), warehouse
    )
    (expected,) = run_sql(statement("stage_counts"), odd_tables).to_pylist()
    assert counts == LoadCounts(expected["raw_rows"], *[expected["clean_rows"]] * 2)
    assert_matches_sql(
        read_export(spark, warehouse.export), statement("clean_release"), odd_tables
    )

    merged_df = merge_revisions(
        inject_task_failures(read_table(spark, odd_tables, "wait_revisions")), warehouse
    )
    assert_matches_sql(merged_df, statement("merge_revisions"), odd_tables)


def test_range_partitions_are_consistent_on_retry(spark, odd_tables, many_partitions):
    history_df = revision_history(
        inject_task_failures(read_table(spark, odd_tables, "wait_revisions"))
    )
    assert_matches_sql(history_df, statement("revision_history"), odd_tables)


def test_iterative_chain_resolution_is_consistent_on_retry(spark, odd_tables):
    chains_df = transfer_chain_waits(
        inject_task_failures(read_table(spark, odd_tables, "wait_cases"))
    )
    assert_matches_sql(chains_df, statement("transfer_chain_waits"), odd_tables)
