"""Aggregate and classification expressions for the fact table's four measures."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from waitscope.functions.rounding import (
    EXACT_TENTHS_LIMIT,
    exact,
    rounded_ratio,
    to_tenths,
    to_wide_decimal,
)
from waitscope.schema import P50, P90

PERCENTILE_COLUMNS = {"p50": P50, "p90": P90}

# Output columns of ``weighted_sums``. They are additive, so means can roll up to a coarser grain.
WEIGHTED_SUMS = ("weight", "p50_sum", "p50_huge", "p90_sum", "p90_huge")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def count_where(condition: Column) -> Column:
    """Count the rows where the condition is true."""
    return F.count(F.when(condition, 1))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def volume_totals() -> list[Column]:
    """Return ``total_waiting`` and ``total_completed`` aggregates, ignoring masked counts."""
    return [
        F.sum("waiting").alias("total_waiting"),
        F.sum("completed").alias("total_completed"),
    ]


def weighted_sums(where: Column | None = None) -> list[Column]:
    """Return the exact sums that ``weighted_tenths`` needs, weighting waits by ``completed``.

    A row with a null percentile still contributes its weight. ``where`` filters the input rows.
    Waits too large for the exact sum go into a separate floating-point sum, null if there are none.
    """
    weight = F.col("completed") if where is None else F.when(where, F.col("completed"))
    sums = [F.sum(weight).alias("weight")]
    for name, column in PERCENTILE_COLUMNS.items():
        wait_tenths = to_tenths(F.col(column))
        sums.append(
            F.sum(to_wide_decimal(weight) * exact(wait_tenths)).alias(f"{name}_sum")
        )
        sums.append(
            F.sum(
                F.when(F.abs(wait_tenths) >= EXACT_TENTHS_LIMIT, weight * wait_tenths)
            ).alias(f"{name}_huge")
        )
    return sums


def weighted_total(percentile: str) -> Column:
    """Return the weighted sum of ``"p50"`` or ``"p90"`` in tenths as a double; null if empty."""
    exact_sum = F.col(f"{percentile}_sum").cast("double")
    overflow_sum = F.col(f"{percentile}_huge")
    return F.coalesce(exact_sum + overflow_sum, exact_sum, overflow_sum)


def weighted_tenths(percentile: str, col_fn: Callable[[str], Column] = F.col) -> Column:
    """Return the weighted mean of ``"p50"`` or ``"p90"`` in integer tenths; null without weight.

    Pass ``F.sum`` as ``col_fn`` to aggregate the mean over multiple rows of weighted sums.
    """
    exact_sum = col_fn(f"{percentile}_sum")
    overflow_sum = col_fn(f"{percentile}_huge")
    weight = col_fn("weight")
    approx_mean = F.rint(
        F.try_divide(overflow_sum + F.zeroifnull(exact_sum.cast("double")), weight)
    )
    return F.when(overflow_sum.isNull(), rounded_ratio(exact_sum, weight)).otherwise(
        approx_mean
    )


def weighted_means() -> list[Column]:
    """Return ``weighted_avg_p50`` and ``weighted_avg_p90`` in days, to one decimal place."""
    return [
        (weighted_tenths(name) / 10).alias(f"weighted_avg_{name}")
        for name in PERCENTILE_COLUMNS
    ]


def outlier_direction(is_high: Column, is_low: Column) -> Column:
    """Classify as ``high``, ``low`` or ``within_range``; null where the conditions are null."""
    return F.when(is_high, "high").when(is_low, "low").when(~is_high, "within_range")
