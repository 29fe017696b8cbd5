"""Detect and adjust for procedures reclassified out of the residual group mid-series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitscope.analyses.volumes import growth_pct, lagged_total
from waitscope.functions.fiscal import (
    MAX_QUARTERS,
    period_to_quarter_index,
    period_of_index,
    year_of_index,
)
from waitscope.functions.measures import sum_or_zero
from waitscope.functions.text import normalise_label
from waitscope.operators.checkpoints import checkpoint
from waitscope.operators.reuse import shared
from waitscope.operators.selection import (
    filter_not_null,
    is_named_procedure,
    filter_named_procedures,
)
from waitscope.schema import PERIOD, PROCEDURE, YEAR
from waitscope.settings import DEFAULTS, Settings

# A drop in the residual group counts if it exceeds this many standard deviations of its usual
# quarterly changes, and over half of it persists when comparing the quarters on either side.
_THRESHOLD_DEVIATIONS = 3
_NEIGHBOURING_QUARTERS = 8
# Converts a median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_SCALE_FACTOR = 1.4826


def late_starting_procedures(
    fact: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return procedures that first appear after the table's first quarter.

    Includes the residual group's waiting count in that quarter and the previous one, to show
    whether cases were only reclassified.
    """
    quarterly_df = shared(_quarterly_waiting(fact))
    residual_waiting = F.sum(F.when(~is_named_procedure(settings), F.col("waiting")))
    residual_df = quarterly_df.groupBy("index").agg(residual_waiting.alias("residual"))
    return (
        filter_named_procedures(quarterly_df, settings)
        .groupBy(PROCEDURE)
        .agg(
            F.min("index").alias("index"),
            F.min_by("waiting", "index").alias("first_waiting"),
        )
        .join(_with_previous_quarter(residual_df), "index")
        .select(
            PROCEDURE,
            period_of_index(F.col("index")).alias("first_period"),
            (F.col("index") - quarterly_df.agg(F.min("index")).scalar()).alias(
                "quarters_late"
            ),
            "first_waiting",
            F.col("before.residual").alias("residual_waiting_before"),
            F.col("residual").alias("residual_waiting_after"),
        )
        .filter("quarters_late > 0")
    )


def debut_origins(fact: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Split each late-starting procedure's first wait list into reclassified and new cases.

    Cases count as reclassified only if the residual group has an unusually large, sustained drop
    in that quarter, relative to procedures present both before and after. The count is capped by
    both the drop and the new procedures' total, and is allocated pro rata among procedures that
    start in the same quarter. A drop in the table's last quarter is assumed to be sustained.
    Spelling variants of an existing name are not treated as new procedures.
    """
    quarterly_df = _with_debuts(fact, settings)
    reclassified = F.round(F.expr("lost * waiting / debuts")).cast("long")
    return (
        quarterly_df.filter("is_debut AND waiting > 0")
        .filter(F.col("index") > quarterly_df.agg(F.min("index")).scalar())
        .join(_residual_losses(quarterly_df, settings), "index")
        .select(
            PROCEDURE,
            period_of_index(F.col("index")).alias("first_period"),
            F.col("waiting").alias("first_waiting"),
            reclassified.alias("moved_waiting"),
            (F.col("waiting") - reclassified).alias("new_waiting"),
        )
    )


def reclassification_adjusted_trends(
    fact: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Restate yearly waiting counts per procedure as if the current names had always been used.

    Cases that ``debut_origins`` identifies as reclassified are backcast to all earlier quarters as
    a share of the residual group and subtracted from that group. Yearly totals therefore stay as
    reported, and new activity is not restated.

    Returns one row per procedure (including the residual) and year, with reported, reclassified and
    adjusted waiting counts, growth over ``trend_years`` before and after adjustment, and the
    ``first_period`` in which the procedure was reported. Earlier values are estimates.
    """
    quarterly_df = _with_debuts(fact, settings)
    offsetting_entries = F.array(
        F.struct(PROCEDURE, "moved"),
        F.struct(
            F.lit(settings.residual_procedure).alias(PROCEDURE),
            (-F.col("moved")).alias("moved"),
        ),
    )
    adjustments_df = _backcast_reclassified_cases(quarterly_df, settings).select(
        "index", F.inline(offsetting_entries)
    )
    reported = F.col("reported_waiting")
    reclassified = F.col("reclassified_waiting")
    first_reported_period = F.min(
        F.when(F.col("moved").isNull(), period_of_index(F.col("index")))
    )
    span_label = f"{settings.trend_years}yr"
    return (
        quarterly_df.unionByName(adjustments_df, allowMissingColumns=True)
        .groupBy(PROCEDURE, year_of_index(F.col("index")).alias(YEAR))
        .agg(
            F.min(first_reported_period)
            .over(Window.partitionBy(PROCEDURE))
            .alias("first_period"),
            F.sum("waiting").alias("reported_waiting"),
            sum_or_zero("moved").alias("reclassified_waiting"),
        )
        .withColumn(
            "adjusted_waiting",
            F.coalesce(
                reported + reclassified, F.when(reclassified != 0, reclassified)
            ),
        )
        .withColumns(
            {
                f"{kind}_{span_label}_change_pct": growth_pct(
                    F.col(f"{kind}_waiting"), lagged_total(f"{kind}_waiting", settings)
                )
                for kind in ("reported", "adjusted")
            }
        )
    )


def _quarterly_waiting(fact: DataFrame) -> DataFrame:
    return (
        fact.groupBy(PROCEDURE, PERIOD)
        .agg(F.sum("waiting").alias("waiting"))
        .select(
            PROCEDURE, period_to_quarter_index(F.col(PERIOD)).alias("index"), "waiting"
        )
    )


def _with_previous_quarter(quarterly_df: DataFrame) -> DataFrame:
    """Add the previous quarter's row as the ``before`` struct, or null if it is missing."""
    previous_df = quarterly_df.selectExpr("index + 1 AS index", "struct(*) AS before")
    return quarterly_df.join(previous_df, "index", "left")


def _with_debuts(fact: DataFrame, settings: Settings) -> DataFrame:
    """Return quarterly waiting counts per procedure, with ``is_debut`` and ``waiting_before``."""
    normalised_name_window = Window.partitionBy(normalise_label(F.col(PROCEDURE)))
    previous_quarter_window = (
        Window.partitionBy(PROCEDURE).orderBy("index").rangeBetween(-1, -1)
    )
    is_first_quarter = (
        is_named_procedure(settings)
        & (F.col(PROCEDURE) != "")
        & (F.col("index") == F.min("index").over(normalised_name_window))
    )
    history_columns = {
        "is_debut": is_first_quarter,
        "waiting_before": F.max("waiting").over(previous_quarter_window),
    }
    return checkpoint(
        _quarterly_waiting(filter_not_null(fact, PROCEDURE)).withColumns(
            history_columns
        )
    )


def _residual_losses(quarterly_df: DataFrame, settings: Settings) -> DataFrame:
    """Estimate the count and share of residual cases reclassified to new procedures per quarter.

    The residual is expected to track the procedures present in both quarters, so a seasonal dip
    isn't mistaken for reclassification. ``step`` is the log ratio of actual to expected residual.
    """
    is_named = is_named_procedure(settings)
    waiting = F.col("waiting")
    previous_waiting = F.col("waiting_before")
    in_both = is_named & (waiting > 0) & (previous_waiting > 0)
    growth_factor = F.coalesce(
        F.sum(F.when(in_both, waiting)) / F.sum(F.when(in_both, previous_waiting)),
        F.lit(1.0),
    )
    residual_df = quarterly_df.groupBy("index").agg(
        sum_or_zero(F.when(~is_named & (waiting > 0), waiting)).alias("residual"),
        sum_or_zero(F.when(F.col("is_debut") & (waiting > 0), waiting)).alias("debuts"),
        (
            F.max(F.when(~is_named & (previous_waiting > 0), previous_waiting))
            * growth_factor
        ).alias("expected"),
    )

    # These windows stay small, with only one row per quarter.
    quarter_window = Window.partitionBy(F.col("index").isNull()).orderBy("index")

    def rolling_median(value: Column, start: int, end: int) -> Column:
        return F.percentile(value, 0.5).over(quarter_window.rowsBetween(start, end))

    log_change = F.col("step")
    level = F.col("level")
    has_new_procedure = F.col("debuts") > 0
    median_abs_change = rolling_median(
        F.when(~has_new_procedure, F.abs(log_change)), -MAX_QUARTERS, MAX_QUARTERS
    )
    is_significant = (
        -log_change
        > _THRESHOLD_DEVIATIONS * _MAD_SCALE_FACTOR * F.zeroifnull(median_abs_change)
    )
    # Exclude drops in quarters with new procedures, so one drop can't make another look sustained.
    cumulative_change = F.sum(
        F.when(
            ~has_new_procedure | (log_change > 0), F.zeroifnull(log_change)
        ).otherwise(0)
    ).over(quarter_window)
    rebound = rolling_median(level, 1, _NEIGHBOURING_QUARTERS) - rolling_median(
        level, -_NEIGHBOURING_QUARTERS, -1
    )
    is_sustained = F.zeroifnull(rebound) < -log_change / 2
    capped_loss = F.least(F.col("expected") - F.col("residual"), "debuts")
    return (
        residual_df.withColumn("step", F.log1p("residual") - F.log1p("expected"))
        .withColumn("level", cumulative_change)
        .withColumn(
            "lost", F.when(is_significant & is_sustained, capped_loss).otherwise(0.0)
        )
        .withColumn(
            "lost_share", F.expr("zeroifnull(try_divide(lost, residual + lost))")
        )
        .select("index", "residual", "debuts", "lost", "lost_share")
    )


def _backcast_reclassified_cases(
    quarterly_df: DataFrame, settings: Settings
) -> DataFrame:
    """Estimate the cases ``moved`` from the residual to each new procedure, per earlier quarter."""
    losses_df = checkpoint(_residual_losses(quarterly_df, settings))
    first_index = quarterly_df.agg(F.min("index")).scalar()
    new_procedures_df = (
        quarterly_df.filter("is_debut AND waiting > 0")
        .join(losses_df.filter("lost_share > 0"), "index")
        .select(
            PROCEDURE,
            F.expr("lost_share * waiting / debuts").alias("share"),
            F.sequence(first_index, F.col("index") - 1).alias("earlier"),
        )
    )
    # Earlier residuals also include procedures split out in between, which dilutes the share.
    later_quarters_window = (
        Window.partitionBy(PROCEDURE)
        .orderBy(F.desc("index"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    dilution = F.coalesce(
        F.product(1 - F.col("lost_share")).over(later_quarters_window), F.lit(1.0)
    )
    return (
        new_procedures_df.select(
            PROCEDURE, "share", F.explode("earlier").alias("index")
        )
        .join(losses_df, "index")
        .select(
            PROCEDURE,
            "index",
            F.round(F.col("residual") * F.col("share") * dilution)
            .cast("long")
            .alias("moved"),
        )
        .filter("moved > 0")
    )
