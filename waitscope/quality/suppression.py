"""Analysis of the publisher's small-cell privacy suppression and its effect on data coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitscope.functions.measures import count_where, sum_or_zero, sum_columns
from waitscope.functions.rounding import percent
from waitscope.functions.text import equals_trimmed
from waitscope.operators.cleaning import clean
from waitscope.operators.levels import aggregate_levels
from waitscope.operators.selection import is_named_procedure
from waitscope.schema import AUTHORITY, LABELS, P50, PERIOD, PROCEDURE, YEAR
from waitscope.settings import DEFAULTS, Settings


def suppression_profile(
    fact: DataFrame, dimensions: Sequence[str] = ("fiscal_year", AUTHORITY, PROCEDURE)
) -> DataFrame:
    """Profile percentile suppression and the associated case counts, overall and by dimension.

    The suppression threshold lies between the median completed count of suppressed rows and the
    minimum completed count of unsuppressed rows.
    """
    is_suppressed = F.col("percentile_suppressed")
    completed = F.col("completed")
    # Suppressed counts have low cardinality, so compute the median from a frequency table.
    frequencies = aggregate_levels(
        fact.withColumn("hidden_count", F.when(is_suppressed, completed)),
        ["hidden_count"],
        {**{name: (name,) for name in dimensions}, "overall": ()},
        F.count("*").alias("row_count"),
        count_where(is_suppressed).alias("suppressed_rows"),
        count_where(F.col("anomalous_percentile")).alias("anomalous_rows"),
        F.min(F.when(~is_suppressed, completed)).alias("min_reported"),
    )
    return frequencies.groupBy(
        F.col("level").alias("dimension"), F.coalesce(*dimensions).alias("label")
    ).agg(
        *sum_columns("row_count", "suppressed_rows", "anomalous_rows"),
        percent(F.sum("suppressed_rows"), F.sum("row_count")).alias("suppressed_pct"),
        percent(F.sum("anomalous_rows"), F.sum("row_count")).alias("anomalous_pct"),
        F.percentile("hidden_count", 0.5, F.col("row_count")).alias(
            "median_completed_suppressed"
        ),
        F.min("min_reported").alias("min_completed_reported"),
    )


def wait_coverage(fact: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the share of waiting cases covered by published wait times, per authority and year.

    Wait time analyses exclude unnamed procedures and suppressed rows, so their totals are lower
    than the backlog. The lower the coverage, the less representative the mean wait.
    """
    is_named = F.coalesce(is_named_procedure(settings), F.lit(False))
    is_suppressed = F.col("percentile_suppressed")
    waiting = F.col("waiting")
    conditions = {
        "unnamed": ~is_named,
        "suppressed": is_named & is_suppressed,
        "covered": is_named & ~is_suppressed,
    }
    return (
        fact.groupBy(AUTHORITY, YEAR)
        .agg(
            sum_or_zero(waiting).alias("total_waiting"),
            *(
                sum_or_zero(F.when(condition, waiting)).alias(f"{category}_waiting")
                for category, condition in conditions.items()
            ),
        )
        .withColumn(
            "covered_pct", percent(F.col("covered_waiting"), F.col("total_waiting"))
        )
    )


def anomalous_rows(fact: DataFrame) -> DataFrame:
    """Return rows that report completed surgeries but no median wait, in chronological order."""
    return (
        fact.filter("anomalous_percentile")
        .select(*LABELS, "completed", P50, F.spark_partition_id().alias("split"))
        # A global sort samples its input first, so shuffling here avoids a second table scan.
        .hint("rebalance")
        # Salt the sort key with the partition ID so duplicate rows need not all go to one task.
        .orderBy(*LABELS, "split")
        .drop("split")
    )


def masked_backlog_bounds(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute lower and upper bounds on each authority's backlog, accounting for masked counts."""
    is_masked = F.col("masked")
    flagged = raw.withColumn(
        "masked", equals_trimmed(F.col("waiting"), settings.count_mask)
    )
    reported_waiting = F.col("reported_waiting")
    masked_rows = F.col("masked_rows")
    return (
        clean(flagged, settings, keep=["masked"])
        .groupBy(AUTHORITY, PERIOD)
        .agg(
            sum_or_zero("waiting").alias("reported_waiting"),
            count_where(is_masked).alias("masked_rows"),
            count_where(F.col("waiting").isNull() & ~is_masked).alias("unknown_rows"),
        )
        .withColumns(
            {
                "waiting_at_least": reported_waiting + masked_rows,
                "waiting_at_most": reported_waiting
                + masked_rows * settings.largest_masked_count,
            }
        )
    )
