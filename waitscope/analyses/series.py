"""Quarterly time series analyses of the wait list for each hospital and procedure.

Rows are first aggregated by series and quarter, so a window holds at most one row per quarter.
Windows use range frames on the quarter index, so an older quarter never replaces a missing one.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waitscope.functions.fiscal import period_to_quarter_index
from waitscope.functions.measures import sum_columns, weighted_sums, weighted_tenths
from waitscope.operators.selection import filter_not_null, filter_reportable_rows
from waitscope.schema import COUNTS, HOSPITAL_KEY, PERIOD, SERIES
from waitscope.settings import DEFAULTS, Settings


def wait_spikes(
    fact: DataFrame, settings: Settings = DEFAULTS, rise_pct: int = 50
) -> DataFrame:
    """Find quarters with a median wait at least ``rise_pct``% above the prior four-quarter mean."""
    previous_year_window = _quarters(-4, -1)
    median = F.col("median")
    previous_sum = F.col("previous_sum")
    return (
        filter_not_null(filter_reportable_rows(fact, settings), *HOSPITAL_KEY)
        .groupBy(*SERIES, PERIOD, "covid_flag")
        .agg(*weighted_sums())
        .withColumns(
            {
                "median": weighted_tenths("p50"),
                "index": period_to_quarter_index(F.col(PERIOD)),
            }
        )
        .withColumns(
            {
                "previous_sum": F.sum(median).over(previous_year_window),
                "previous_count": F.count(median).over(previous_year_window),
            }
        )
        .filter("previous_count = 4 AND previous_sum > 0")
        .filter(median * 4 * 100 >= previous_sum * (100 + rise_pct))
        .select(
            *SERIES,
            PERIOD,
            "covid_flag",
            (median / 10).alias("hospital_p50"),
            (previous_sum / 40).alias("previous_mean_p50"),
            (median * 4 / previous_sum).alias("spike_ratio"),
        )
    )


def queue_flow(fact: DataFrame) -> DataFrame:
    """Return each wait list's net demand and quarters to clear at its trailing-year throughput.

    Net demand (patients added minus those who left untreated) equals list growth plus completions.
    """
    waiting = F.col("waiting")
    completed = F.col("completed")
    annual_throughput = F.col("completed_last_year")
    trailing_window = _quarters(-3, 0)
    return (
        filter_not_null(fact, *SERIES)
        .groupBy(*SERIES, PERIOD)
        .agg(*sum_columns(*COUNTS))
        .withColumn("index", period_to_quarter_index(F.col(PERIOD)))
        .withColumns(
            {
                "net_additions": waiting
                - F.max(waiting).over(_quarters(-1, -1))
                + completed,
                "completed_last_year": F.when(
                    F.count(completed).over(trailing_window) == 4,
                    F.sum(completed).over(trailing_window),
                ),
            }
        )
        .withColumn(
            "quarters_to_clear",
            F.when(annual_throughput > 0, waiting * 4.0 / annual_throughput),
        )
        .drop("index")
    )


def _quarters(start: int, end: int) -> WindowSpec:
    """Return a per-series range window covering quarter offsets ``start`` to ``end``, inclusive."""
    return Window.partitionBy(*SERIES).orderBy("index").rangeBetween(start, end)
