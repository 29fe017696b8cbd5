"""Streaming jobs that clean and aggregate raw release rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from waitscope.functions.measures import volume_totals, weighted_means, weighted_sums
from waitscope.operators.cleaning import clean, invalid_rows
from waitscope.operators.selection import filter_reportable_rows
from waitscope.schema import AUTHORITY, PERIOD, YEAR
from waitscope.settings import DEFAULTS, Settings
from waitscope.streaming.running import StreamTarget


def stream_clean_release(
    raw: DataFrame, target: StreamTarget, settings: Settings = DEFAULTS
) -> list[StreamingQuery]:
    """Append cleaned rows to the ``fact`` table and invalid rows to ``quarantine``."""
    return [
        target.append("fact", clean(raw, settings), YEAR),
        target.append("quarantine", invalid_rows(raw, settings)),
    ]


def stream_regional_waits(
    raw: DataFrame, target: StreamTarget, settings: Settings = DEFAULTS
) -> list[StreamingQuery]:
    """Maintain weighted waits per authority and quarter in the ``regional_waits`` table.

    The state holds a few exact sums per group, so results don't depend on micro-batch boundaries.
    """
    waits = (
        filter_reportable_rows(clean(raw, settings), settings)
        .groupBy(AUTHORITY, PERIOD)
        .agg(*volume_totals(), *weighted_sums())
        .select(
            AUTHORITY, PERIOD, "total_waiting", "total_completed", *weighted_means()
        )
    )
    return [target.keep_current("regional_waits", waits, (AUTHORITY, PERIOD))]


def current_regional_waits(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Return weighted waits per authority and quarter across all rows processed so far."""
    return target.current(spark, "regional_waits", (AUTHORITY, PERIOD))
