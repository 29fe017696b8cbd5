"""Shared helpers for the case analyses. Registry rows with the same ``case_id`` are duplicates."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitscope.functions.fiscal import (
    date_to_quarter_index,
    period_of_index,
    quarter_label,
    year_label,
)
from waitscope.functions.text import strip
from waitscope.settings import Settings

URGENCIES = ("elective", "semi-urgent", "urgent")


def is_finished() -> Column:
    """Return true for a completed case whose dates are both non-null and in order."""
    return F.expr("outcome = 'completed' AND closed_on >= listed_on")


def has_ordered_dates() -> Column:
    """Return true for a listed case that is still open or closed on or after its listing date."""
    return F.expr(
        "listed_on IS NOT NULL AND (closed_on IS NULL OR closed_on >= listed_on)"
    )


def wait_days() -> Column:
    """Return the days from listing to surgery for a valid completed case, otherwise null."""
    return F.when(is_finished(), F.datediff("closed_on", "listed_on"))


def urgency() -> Column:
    """Normalise ``urgency``, mapping null or unrecognised values to ``unknown``."""
    normalised = F.lower(strip(F.col("urgency")))
    return (
        F.when(normalised.isin(*URGENCIES), normalised)
        .otherwise("unknown")
        .alias("urgency")
    )


def deduplicate_cases(cases: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``case_id`` and ``columns``, then deduplicate. Only those columns are shuffled."""
    return cases.select("case_id", *columns).distinct()


def finished_cases(cases: DataFrame, *columns: Column | str) -> DataFrame:
    """Return valid completed cases, deduplicated, with the given columns and ``wait_days``."""
    return deduplicate_cases(
        cases.filter(is_finished()), *columns, wait_days().alias("wait_days")
    )


def last_full_quarter(settings: Settings) -> Column:
    """Return the index of the last complete quarter as of the extract date."""
    return date_to_quarter_index(F.lit(settings.extract_date + timedelta(days=1))) - 1


def open_at_quarter_ends(
    cases: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Return partial counts of ``cases`` open at quarter end, by ``keys`` and quarter ``index``.

    Cases that span the same quarters are pre-aggregated before exploding to one row per quarter.
    """
    first_quarter = date_to_quarter_index(F.col("listed_on"))
    last_quarter = F.least(
        date_to_quarter_index(F.col("closed_on")) - 1, last_full_quarter(settings)
    )
    return (
        deduplicate_cases(
            cases.filter(first_quarter <= last_quarter),
            *keys,
            first_quarter.alias("first"),
            last_quarter.alias("last"),
        )
        .groupBy(*keys, "first", "last")
        .agg(F.count("*").alias("cases"))
        .select(*keys, F.explode(F.sequence("first", "last")).alias("index"), "cases")
    )


def case_fiscal_periods(cases: DataFrame) -> DataFrame:
    """Return each case's listing and closing fiscal periods and its wait in days."""
    period_cols = []
    for event in ("listed", "closed"):
        quarter_index = date_to_quarter_index(F.col(f"{event}_on"))
        period_cols += [
            year_label(quarter_index).alias(f"{event}_fiscal_year"),
            quarter_label(quarter_index).alias(f"{event}_quarter"),
            period_of_index(quarter_index).alias(f"{event}_period_key"),
        ]
    deduplicated = deduplicate_cases(
        cases, "listed_on", "closed_on", wait_days().alias("wait_days")
    )
    return deduplicated.select("case_id", *period_cols, "wait_days")
