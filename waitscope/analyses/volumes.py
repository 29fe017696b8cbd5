"""Procedure rankings and trends by wait list volume.

Procedure is a low-cardinality column, and every window partition here holds one aggregated row per
procedure or per year, so partition size does not grow with the number of hospitals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitscope.functions.rounding import percent, rounded_percent
from waitscope.operators.selection import filter_not_null, filter_named_procedures
from waitscope.schema import HOSPITAL_KEY, PROCEDURE, YEAR
from waitscope.settings import DEFAULTS, Settings


def procedure_volume_trends(
    fact: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank procedures by yearly waiting volume and compute the change over ``trend_years``.

    ``annual_waiting`` sums quarter-end snapshots, so it measures pressure, not distinct patients.
    """
    lag_label = f"{settings.trend_years}yr"
    lagged_waiting = F.col(f"waiting_{lag_label}_ago")
    return (
        filter_named_procedures(fact, settings)
        # Group by the year label first to keep strings out of the large aggregation's buffers.
        .groupBy(PROCEDURE, "fiscal_year", YEAR, "covid_flag", "provisional_flag")
        .agg(F.sum("waiting").alias("waiting"), F.sum("completed").alias("completed"))
        .repartition(PROCEDURE)
        .groupBy(PROCEDURE, YEAR)
        .agg(
            F.min("fiscal_year").alias("fiscal_year"),
            F.max("covid_flag").cast("int").alias("covid_flag"),
            F.max("provisional_flag").cast("int").alias("provisional_flag"),
            F.sum("waiting").alias("annual_waiting"),
            F.sum("completed").alias("annual_completed"),
        )
        .select(
            PROCEDURE,
            "fiscal_year",
            YEAR,
            "covid_flag",
            "provisional_flag",
            "annual_waiting",
            "annual_completed",
            lagged_total("annual_waiting", settings).alias(f"waiting_{lag_label}_ago"),
            lagged_total("annual_completed", settings).alias(
                f"completed_{lag_label}_ago"
            ),
        )
        .withColumns(
            {
                f"waiting_{lag_label}_change_abs": F.col("annual_waiting")
                - lagged_waiting,
                f"waiting_{lag_label}_change_pct": growth_pct(
                    F.col("annual_waiting"), lagged_waiting
                ),
                "rank_by_waiting": rank_by_volume("annual_waiting", YEAR),
            }
        )
        .orderBy(F.desc(YEAR), "rank_by_waiting")
    )


def high_volume_procedures(fact: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return yearly volume quartiles to show how the high-volume cohort varies by year."""
    in_cohort = F.col("high_volume") & (F.col(YEAR) == settings.volume_year)
    return volume_tiles(filter_named_procedures(fact, settings), settings).withColumn(
        f"in_{settings.volume_year}_cohort",
        F.max(in_cohort).over(Window.partitionBy(PROCEDURE)),
    )


def volume_tiles(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Assign procedures to yearly ntiles by total ``waiting``; flag the top tile as high-volume."""
    volume_window = Window.partitionBy(YEAR).orderBy(
        F.asc_nulls_last("total_waiting"), PROCEDURE
    )
    return (
        df.groupBy(YEAR, PROCEDURE)
        .agg(F.sum("waiting").alias("total_waiting"))
        .withColumn(
            "volume_quartile", F.ntile(settings.volume_tiles).over(volume_window)
        )
        .withColumn("high_volume", F.col("volume_quartile") == settings.volume_tiles)
    )


def top_procedures_by_hospital(
    fact: DataFrame, settings: Settings = DEFAULTS, top: int = 5
) -> DataFrame:
    """Return the ``top`` procedures by waiting volume per hospital and year, with their shares."""
    keys = (*HOSPITAL_KEY, YEAR)
    hospital_total = F.sum("annual_waiting").over(Window.partitionBy(*keys))
    return (
        filter_not_null(
            filter_named_procedures(fact, settings), *HOSPITAL_KEY, "waiting"
        )
        .groupBy(*keys, PROCEDURE)
        .agg(F.sum("waiting").alias("annual_waiting"))
        .select(
            *keys,
            rank_by_volume("annual_waiting", *keys).alias("rank_by_waiting"),
            PROCEDURE,
            "annual_waiting",
            percent(F.col("annual_waiting"), hospital_total).alias("share_pct"),
        )
        .filter(F.col("rank_by_waiting") <= top)
    )


def lagged_total(total_col: str, settings: Settings) -> Column:
    """Return the procedure's total exactly ``trend_years`` ago, or null if that year is missing."""
    offset = -settings.trend_years
    return F.max(total_col).over(
        Window.partitionBy(PROCEDURE).orderBy(YEAR).rangeBetween(offset, offset)
    )


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, or null unless ``previous`` is positive."""
    return rounded_percent(current - previous, F.when(previous > 0, previous))


def rank_by_volume(total_col: str, *partition_cols: str) -> Column:
    """Rank procedures from 1 by descending total, with nulls last and ties broken by name."""
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        F.desc_nulls_last(total_col), PROCEDURE
    )
    return F.row_number().over(rank_window)
