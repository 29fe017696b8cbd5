"""Invariants that the five analysis views must satisfy for any input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from waitscope import DEFAULTS, clean
from waitscope.analyses.views import ANALYSIS_VIEWS
from waitscope.sources.fact_table import write_fact
from waitscope.sources.interchange import read_export, write_export
from waitscope.sources.tables import read_current_fact, current_release


@pytest.fixture(scope="module")
def reloaded(spark, odd_tables, tmp_path_factory):
    """Return the fact table after adding subtotal rows, repartitioning and a CSV round trip."""
    raw_df = with_subtotals_df = current_release(spark, odd_tables)
    for column, label in DEFAULTS.subtotal_labels.items():
        with_subtotals_df = with_subtotals_df.union(
            raw_df.withColumn(column, F.lit(label))
        )
    folder = tmp_path_factory.mktemp("reloaded")
    write_export(clean(with_subtotals_df.repartition(5)), str(folder / "export"))
    return write_fact(read_export(spark, str(folder / "export")), str(folder / "fact"))


@pytest.mark.parametrize("analysis", ANALYSIS_VIEWS.values())
def test_views_are_invariant_to_subtotals_order_and_storage(
    spark, odd_tables, reloaded, analysis
):
    expected = analysis(read_current_fact(spark, odd_tables)).collect()
    assert expected and Counter(analysis(reloaded).collect()) == Counter(expected)
