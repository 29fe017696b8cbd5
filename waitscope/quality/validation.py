"""Fact table checks for completeness, uniqueness and consistency with the source release."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitscope.functions.measures import count_where, sum_or_zero, volume_totals
from waitscope.operators.cleaning import QUARTERS, clean, subtotal_rows
from waitscope.operators.joins import null_safe_join
from waitscope.operators.levels import aggregate_into_rows
from waitscope.operators.reuse import shared
from waitscope.schema import LABELS, MEASURES, P50, P90, PERIOD, SERIES
from waitscope.settings import DEFAULTS, Settings


def validate_fact(
    stored_fact: DataFrame, expected_rows: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the post-load checks on the stored table and report each as PASS, WARN or FAIL.

    Publishers revise past quarters, so an unexpected anomaly count is only a warning.
    """
    row_conditions = {
        "row_count": F.lit(True),
        "subtotal_rows": reduce(
            or_,
            (F.col(name) == label for name, label in settings.subtotal_labels.items()),
        ),
        "missing_labels": reduce(
            or_, (F.coalesce(name, F.lit("")) == "" for name in LABELS)
        ),
        "negative_values": F.least(*MEASURES) < 0,
        "unaligned_percentiles": F.col(P50).isNull() != F.col(P90).isNull(),
        "anomalous_rows": F.col("anomalous_percentile"),
    }
    # Pivot a series' four quarters into one shuffle row. Each invalid quarter gets its own row.
    quarter = F.col("quarter")
    is_invalid_quarter = quarter.isNull() | ~quarter.isin(*QUARTERS)
    quarter_conditions = {
        **{name: quarter == name for name in QUARTERS},
        "odd_quarter": is_invalid_quarter,
    }
    series_counts = stored_fact.groupBy(
        "fiscal_year", *SERIES, F.when(is_invalid_quarter, quarter)
    ).agg(
        *(
            count_where(condition).alias(name)
            for name, condition in (row_conditions | quarter_conditions).items()
        )
    )
    observed = {
        **{name: sum_or_zero(name) for name in row_conditions},
        "duplicate_keys": sum(
            count_where(F.col(name) > 1) for name in quarter_conditions
        ),
        "fiscal_years": F.count_distinct("fiscal_year"),
    }
    expected = {
        "row_count": expected_rows,
        "fiscal_years": settings.expected_years,
        "anomalous_rows": settings.expected_anomalies,
    }
    checks = [
        {
            "check_name": F.lit(name),
            "observed": agg_expr,
            "expected": F.lit(expected.get(name, 0)).cast("long"),
        }
        for name, agg_expr in observed.items()
    ]
    return aggregate_into_rows(series_counts, checks).withColumn(
        "status",
        F.when(F.col("observed") == F.col("expected"), "PASS")
        .when(F.col("check_name") == "anomalous_rows", "WARN")
        .otherwise("FAIL"),
    )


def control_totals(fact: DataFrame, *keys: str) -> DataFrame:
    """Compute row counts and volumes per group for reconciling a load with its source."""
    return fact.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        count_where(F.col("percentile_suppressed")).alias("suppressed_rows"),
        count_where(F.col("anomalous_percentile")).alias("anomalous_rows"),
        *volume_totals(),
    )


def duplicate_keys(fact: DataFrame) -> DataFrame:
    """Find duplicate keys and flag whether their rows are identical or conflicting."""
    return (
        fact.groupBy(*LABELS, *MEASURES)
        .count()
        .groupBy(*LABELS)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            (F.count("*") > 1).alias("conflicting"),
            F.min("waiting").alias("min_waiting"),
            F.max("waiting").alias("max_waiting"),
        )
        .filter("row_count > 1")
    )


def subtotal_reconciliation(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Reconcile each published subtotal's waiting count with the sum of its detail rows.

    A difference that null counts on either side could explain gets the status ``within_mask``.
    """
    join_keys = (PERIOD, *SERIES)
    null_count = count_where(F.col("waiting").isNull())
    published_totals = shared(
        subtotal_rows(raw, settings)
        .groupBy(*join_keys)
        .agg(
            sum_or_zero("waiting").alias("published_waiting"),
            null_count.alias("published_unknown"),
        )
    )

    # Each grouping level is a bitmask with one bit per rolled-up column. Detail rows are aggregated
    # only at the levels in the release and given the subtotal labels, which no fact row contains.
    label_bits = [
        (1 << index, *item)
        for index, item in enumerate(settings.subtotal_labels.items())
    ]
    grouping_id = sum(
        F.when(F.col(name) == label, bit).otherwise(0)
        for bit, name, label in label_bits
    )
    detail_totals = (
        clean(raw, settings)
        .withColumn("levels", published_totals.agg(F.collect_set(grouping_id)).scalar())
        .withColumn("level", F.explode("levels"))
        .withColumns(
            {
                name: F.when(F.col("level").bitwiseAND(bit) > 0, label).otherwise(
                    F.col(name)
                )
                for bit, name, label in label_bits
            }
        )
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("detail_rows"),
            F.sum("waiting").alias("detail_waiting"),
            null_count.alias("detail_unknown"),
        )
    )

    difference = F.col("difference")
    max_masked_count = settings.largest_masked_count
    within_tolerance = difference.between(
        F.col("published_unknown") * -max_masked_count,
        F.col("detail_unknown") * max_masked_count,
    )
    return (
        null_safe_join(published_totals, detail_totals, join_keys, "left")
        .fillna(0, ["detail_rows", "detail_waiting", "detail_unknown"])
        .withColumn("difference", F.col("published_waiting") - F.col("detail_waiting"))
        .withColumn(
            "status",
            F.when(difference == 0, "match")
            .when(within_tolerance, "within_mask")
            .otherwise("mismatch"),
        )
    )
