"""Classify raw release rows as fact, subtotal or invalid rows, and cast them to the fact schema.

Every transformation is row-level, so cleaning needs no shuffle and also works on streams.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import lru_cache, reduce, wraps
from operator import or_
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitscope.errors import MissingColumnsError
from waitscope.functions.fiscal import period_key
from waitscope.functions.measures import count_where
from waitscope.functions.numbers import (
    is_bad_count,
    is_numeric,
    parse_count,
    parse_percentile,
)
from waitscope.functions.text import strip, strip_whitespace, equals_trimmed
from waitscope.operators.reuse import select_with_barrier
from waitscope.schema import (
    COUNTS,
    FACT_COLUMNS,
    LABELS,
    P50,
    PERCENTILES,
    PERIOD,
    RAW_COLUMNS,
    YEAR,
)
from waitscope.settings import DEFAULTS, Settings

QUARTERS = ("Q1", "Q2", "Q3", "Q4")

Built = TypeVar("Built")


class RowRules:
    """Validation predicates for raw rows. They are never null, and subtotals are never invalid."""

    def __init__(self, settings: Settings):
        year = F.col("fiscal_year")
        quarter = F.col("quarter")
        is_valid_quarter = quarter.isin(*QUARTERS) | strip_whitespace(quarter).isin(
            *QUARTERS
        )
        period_violations = {
            "fiscal_year": year.isNull() | ~year.rlike(r"(?U)^\s*[0-9]{4}"),
            "quarter": quarter.isNull() | ~is_valid_quarter,
        }
        violations = period_violations | {
            name: is_bad_count(F.col(name)) for name in COUNTS
        }
        self.is_subtotal = reduce(
            or_,
            (
                equals_trimmed(F.col(name), label)
                for name, label in settings.subtotal_labels.items()
            ),
        )
        self.has_period = ~_drop_or_fail(period_violations, settings)
        self.is_invalid = ~self.is_subtotal & reduce(or_, violations.values())

        # Reason code and error message for an invalid row's first violation.
        self.reason = (
            F.when(violations["fiscal_year"], "bad_year")
            .when(violations["quarter"], "bad_quarter")
            .otherwise("bad_count")
        )
        self.complaint = _validation_error_message(violations)


def _cache_per_context(
    build: Callable[[Settings], Built],
) -> Callable[[Settings], Built]:
    """Cache expressions per SparkContext, since building them takes hundreds of JVM calls."""
    cached = lru_cache(maxsize=16)(lambda _context, settings: build(settings))
    return wraps(build)(
        lambda settings: cached(SparkSession.active().sparkContext, settings)
    )


@_cache_per_context
def row_rules(settings: Settings) -> RowRules:
    """Return the cached validation rules for the given settings."""
    return RowRules(settings)


def clean(
    raw_df: DataFrame, settings: Settings = DEFAULTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return a raw release's typed and flagged fact rows, with the ``keep`` columns appended.

    Subtotal rows are dropped to avoid double counting. Invalid rows are also dropped, or fail the
    job under ``settings.strict``. Rows are not deduplicated.
    """
    rules = row_rules(settings)
    details_df = require_raw_columns(raw_df).filter(
        ~rules.is_subtotal & rules.has_period
    )
    return _cast_rows(details_df, settings, keep)


def subtotal_rows(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the release's subtotal rows cast to the fact schema, dropping unparseable ones."""
    lenient_settings = replace(settings, strict=False)
    rules = row_rules(lenient_settings)
    subtotals_df = require_raw_columns(raw_df).filter(
        rules.is_subtotal & rules.has_period
    )
    return _cast_rows(subtotals_df, lenient_settings)


def invalid_rows(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the raw rows with an invalid year, quarter or count, adding a ``reason`` column."""
    rules = row_rules(settings)
    return (
        require_raw_columns(raw_df)
        .filter(rules.is_invalid)
        .withColumn("reason", rules.reason)
    )


def row_kind_counts(rules: RowRules) -> list[Column]:
    """Build the ``raw_rows``, ``subtotal_rows`` and ``invalid_rows`` aggregates for raw rows."""
    return [
        F.count("*").alias("raw_rows"),
        count_where(rules.is_subtotal).alias("subtotal_rows"),
        count_where(rules.is_invalid).alias("invalid_rows"),
    ]


def require_raw_columns(raw_df: DataFrame) -> DataFrame:
    """Lowercase column names and cast the nine required ones to string; raise if any is missing."""
    dtypes = {name.lower(): dtype for name, dtype in raw_df.dtypes}
    missing = [name for name in RAW_COLUMNS if name not in dtypes]
    if missing:
        raise MissingColumnsError(f"the release lacks the columns {', '.join(missing)}")
    if list(dtypes) != raw_df.columns:
        raw_df = raw_df.toDF(*(name.lower() for name in raw_df.columns))
    casts = {
        name: F.col(name).cast("string")
        for name in RAW_COLUMNS
        if dtypes[name] != "string"
    }
    return raw_df.withColumns(casts) if casts else raw_df


def _validation_error_message(violations: dict[str, Column]) -> Column:
    """Build the error message for an invalid row, quoting its first invalid column's value."""
    messages = {
        name: F.format_string(f"invalid {name} '%s'", name) for name in violations
    }
    *earlier, last = violations
    return F.coalesce(
        *(F.when(violations[name], messages[name]) for name in earlier), messages[last]
    )


def _drop_or_fail(violations: dict[str, Column], settings: Settings) -> Column:
    """Build a predicate matching invalid rows to drop. In strict mode it raises on them instead."""
    has_violation = reduce(or_, violations.values())
    if not settings.strict:
        return has_violation
    # Unlike CASE WHEN, AND allows subexpression elimination across the checks and other columns.
    return has_violation & F.raise_error(_validation_error_message(violations)).cast(
        "boolean"
    )


def _cast_rows(
    df: DataFrame, settings: Settings, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast rows that have a valid period, and drop or fail on those with an invalid count."""
    parsed_cols, period_cols, flag_cols = _build_cast_steps(settings)
    # Without an optimizer barrier, count parsing is inlined into every downstream filter, and the
    # generated method grows too large for the JVM to compile.
    return (
        select_with_barrier(
            df.withColumns(parsed_cols),
            (*COUNTS, "bad_count"),
            (*LABELS, *PERCENTILES, *keep),
        )
        .filter("NOT bad_count")
        .withColumns(period_cols)
        .withColumns(flag_cols)
        .selectExpr(*FACT_COLUMNS, *keep)
    )


@_cache_per_context
def _build_cast_steps(settings: Settings) -> tuple[dict[str, Column], ...]:
    """Build the column expressions for each ``withColumns`` step, in dependency order."""
    counts = {name: parse_count(F.col(name)) for name in COUNTS}
    count_violations = {
        name: counts[name].isNull() & is_numeric(F.col(name)) for name in COUNTS
    }
    parsed_cols = {
        **{name: strip(F.col(name)) for name in LABELS},
        **counts,
        **{name: parse_percentile(F.col(name)) for name in PERCENTILES},
        "bad_count": _drop_or_fail(count_violations, settings),
    }
    period_cols = {
        YEAR: _parse_digits("fiscal_year", 1, 4),
        "quarter_number": _parse_digits("quarter", 2, 1),
    }
    is_suppressed = F.col(P50).isNull()
    flag_cols = {
        "percentile_suppressed": is_suppressed,
        "anomalous_percentile": is_suppressed & (F.coalesce("completed", F.lit(0)) > 0),
        PERIOD: period_key(F.col(YEAR), F.col("quarter_number")),
        "covid_flag": F.col(YEAR).isin(*settings.disrupted_years),
        "provisional_flag": F.col("fiscal_year").eqNullSafe(settings.provisional_year),
    }
    return parsed_cols, period_cols, flag_cols


def _parse_digits(col_name: str, start: int, length: int) -> Column:
    """Parse an integer from a validated label. The default only makes the result non-nullable."""
    return F.coalesce(F.substring(col_name, start, length).try_cast("int"), F.lit(0))
