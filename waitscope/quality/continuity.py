"""Detection of discontinuities in a hospital's history that could be mistaken for trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitscope.functions.fiscal import period_to_quarter_index
from waitscope.operators.selection import filter_not_null
from waitscope.schema import AUTHORITY, HOSPITAL, PERIOD, SERIES


def reporting_gaps(fact: DataFrame) -> DataFrame:
    """Return one row per gap of missing quarters within a hospital and procedure's time series."""
    period = F.col("last_period_before")
    next_period = F.col("first_period_after")
    return (
        filter_not_null(fact, *SERIES)
        .groupBy(*SERIES)
        # The set is bounded by the number of quarters and built map-side, so one shuffle is enough.
        .agg(F.sort_array(F.collect_set(PERIOD)).alias("periods"))
        .select("*", F.posexplode("periods").alias("place", "last_period_before"))
        .withColumn("first_period_after", F.get("periods", F.col("place") + 1))
        .drop("periods", "place")
        .withColumn(
            "missing_quarters",
            period_to_quarter_index(next_period) - period_to_quarter_index(period) - 1,
        )
        .filter("missing_quarters > 0")
    )


def hospital_authority_moves(fact: DataFrame) -> DataFrame:
    """Return one row per change in the authority associated with a hospital name.

    Quarters in which the name appears under multiple authorities are ambiguous and are skipped.
    """
    hospital_window = Window.partitionBy(HOSPITAL).orderBy(PERIOD)
    return (
        fact.select(HOSPITAL, PERIOD, AUTHORITY)
        .filter((F.col(HOSPITAL) != "") & (F.col(AUTHORITY) != ""))
        .distinct()
        .groupBy(HOSPITAL, PERIOD)
        .agg(F.min(AUTHORITY).alias("to_authority"), F.count("*").alias("authorities"))
        .filter("authorities = 1")
        .select(
            HOSPITAL,
            F.lag("to_authority").over(hospital_window).alias("from_authority"),
            "to_authority",
            F.lag(PERIOD).over(hospital_window).alias("last_period_before"),
            F.col(PERIOD).alias("first_period_after"),
        )
        .filter("from_authority != to_authority")
    )
