"""Compare two releases, each of which is a full snapshot of all history.

Releases are unioned and aggregated rather than joined. This needs only one shuffle, treats null
labels as equal, and pre-aggregates skewed keys map-side.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitscope.analyses.compliance import compliance_all_procedures
from waitscope.functions.fiscal import period_to_quarter_index
from waitscope.functions.measures import count_where, sum_or_zero
from waitscope.functions.rounding import percent
from waitscope.operators.joins import null_safe_join, with_global_aggregates
from waitscope.operators.levels import aggregate_into_rows
from waitscope.quality.labels import label_counts
from waitscope.schema import AUTHORITY, LABELS, P50, P90, PERIOD, PROCEDURE, SERIES
from waitscope.settings import DEFAULTS, Settings

AggregateSpec = tuple[Callable[[Column], Column], str]

# Aggregations applied to rows that share a key within one release.
_KEY_AGGREGATES: dict[str, AggregateSpec] = {
    "waiting": (F.sum, "waiting"),
    "completed": (F.sum, "completed"),
    "p50": (F.max, P50),
    "p90": (F.max, P90),
}


def union_releases(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Union both releases, adding an ``is_new`` flag to identify each row's source."""
    return prior.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )


def aggregate_by_release(
    prior: DataFrame, new: DataFrame, keys: Sequence[str], **measures: AggregateSpec
) -> DataFrame:
    """Return ``prior_rows``, ``new_rows`` and each measure's prior and new value for every key."""
    sides = {"prior": ~F.col("is_new"), "new": F.col("is_new")}
    aggregates = [
        agg_func(F.when(condition, F.col(column))).alias(f"{side}_{name}")
        for name, (agg_func, column) in {
            "rows": (F.count, "is_new"),
            **measures,
        }.items()
        for side, condition in sides.items()
    ]
    return union_releases(prior, new).groupBy(*keys).agg(*aggregates)


def compare_releases(
    prior: DataFrame,
    new: DataFrame,
    rows_per_quarter: tuple[int, int] = (2000, 4000),
    null_pct_drift: float = 2.0,
) -> DataFrame:
    """Compare two fact tables on four metrics and check each delta against its expected range."""
    periods = aggregate_by_release(
        prior,
        new,
        [PERIOD],
        suppressed=(count_where, "percentile_suppressed"),
        anomalous=(count_where, "anomalous_percentile"),
        waiting=(F.sum, "waiting"),
    )
    new_quarters = count_where(F.col("prior_rows") == 0)

    def build_metric(
        name: str,
        template: str,
        min_delta: Column | float | None,
        max_delta: Column | float | None,
    ) -> dict[str, Column]:
        return {
            "metric": F.lit(name),
            "prior_value": F.expr(template.format(side="prior")).cast("double"),
            "new_value": F.expr(template.format(side="new")).cast("double"),
            "least": F.lit(min_delta).cast("double"),
            "most": F.lit(max_delta).cast("double"),
        }

    row_delta_range = [new_quarters * rows for rows in rows_per_quarter]
    null_pct = "try_divide(100D * sum({side}_suppressed), sum({side}_rows))"
    latest_waiting = (
        "max_by({side}_waiting, if({side}_rows > 0, period_sort_key, NULL))"
    )
    metrics = [
        build_metric("total_rows", "coalesce(sum({side}_rows), 0)", *row_delta_range),
        build_metric("p50_null_pct", null_pct, -null_pct_drift, null_pct_drift),
        build_metric("anomalous_rows", "coalesce(sum({side}_anomalous), 0)", 0, 0),
        build_metric("latest_quarter_waiting", latest_waiting, None, None),
    ]
    return (
        aggregate_into_rows(periods, metrics)
        .withColumn("delta", F.col("new_value") - F.col("prior_value"))
        .withColumn(
            "as_expected", F.col("delta").between(F.col("least"), F.col("most"))
        )
        .drop("least", "most")
    )


def category_drift(prior_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Return labels that appear in only one of two raw releases.

    A new label that starts with ``All`` may be a subtotal that cleaning doesn't yet drop.
    """
    labels = aggregate_by_release(
        label_counts(prior_raw, SERIES),
        label_counts(new_raw, SERIES),
        ["column_name", "label"],
        uses=(F.sum, "row_count"),
    )
    return labels.filter("prior_rows = 0 OR new_rows = 0").select(
        "column_name",
        "label",
        F.when(F.col("prior_rows") == 0, "new").otherwise("vanished").alias("change"),
        F.coalesce("prior_uses", "new_uses").alias("row_count"),
        F.col("label").startswith("All ").alias("possible_subtotal"),
    )


def anomaly_diff(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Diff the anomalous rows of two releases by key to explain a change in the anomaly count."""
    is_anomalous = F.col("anomalous_percentile")
    anomalies = aggregate_by_release(
        prior.filter(is_anomalous),
        new.filter(is_anomalous),
        LABELS,
        completed=(F.sum, "completed"),
    )
    changes = _with_change_type(
        anomalies, ("rows", "completed"), "new", "gone", "altered"
    )
    return changes.filter("change IS NOT NULL")


def release_changes(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Return every added, removed or revised key with its prior and new measures."""
    changes = _diff_keys(prior, new).filter("change IS NOT NULL")
    return changes.drop(PERIOD, "prior_rows", "new_rows")


def restatement_by_period(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Summarize revisions to each quarter of the prior release, with its age in that release."""
    waiting_delta = F.col("new_waiting") - F.col("prior_waiting")
    quarter_index = period_to_quarter_index(F.col(PERIOD))
    periods = (
        _diff_keys(prior, new)
        .groupBy(PERIOD)
        .agg(
            count_where(F.expr("prior_rows > 0 AND new_rows > 0")).alias("shared_keys"),
            *(
                count_where(F.col("change") == change).alias(f"{change}_keys")
                for change in ("revised", "added", "removed")
            ),
            sum_or_zero(waiting_delta).alias("net_waiting_change"),
            sum_or_zero(F.abs(waiting_delta)).alias("gross_waiting_change"),
        )
        .filter("shared_keys + removed_keys > 0")
    )
    return with_global_aggregates(periods, F.max(quarter_index).alias("latest")).select(
        PERIOD,
        (F.col("latest") - quarter_index).alias("age_quarters"),
        "shared_keys",
        "revised_keys",
        "added_keys",
        "removed_keys",
        percent(F.col("revised_keys"), F.col("shared_keys")).alias("revised_pct"),
        "net_waiting_change",
        "gross_waiting_change",
    )


def compliance_flips(
    prior: DataFrame, new: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return compliance results that changed between releases, including to or from null."""
    keys = (PROCEDURE, AUTHORITY, "fiscal_year", "quarter")
    metrics = {
        "p50": "weighted_avg_p50",
        "p90": "weighted_avg_p90",
        "compliant": "fully_compliant",
    }

    def get_compliance(fact: DataFrame, side: str) -> DataFrame:
        renamed = (
            F.col(column).alias(f"{side}_{name}") for name, column in metrics.items()
        )
        return compliance_all_procedures(fact, settings).select(*keys, *renamed)

    return (
        null_safe_join(get_compliance(prior, "prior"), get_compliance(new, "new"), keys)
        .filter("NOT prior_compliant <=> new_compliant")
        .select(
            *keys, *(f"{side}_{name}" for name in metrics for side in ("prior", "new"))
        )
    )


def _diff_keys(prior: DataFrame, new: DataFrame) -> DataFrame:
    aggregated = aggregate_by_release(prior, new, (*LABELS, PERIOD), **_KEY_AGGREGATES)
    return _with_change_type(
        aggregated, tuple(_KEY_AGGREGATES), "added", "removed", "revised"
    )


def _with_change_type(
    df: DataFrame,
    measures: Sequence[str],
    added_label: str,
    removed_label: str,
    changed_label: str,
) -> DataFrame:
    """Insert a ``change`` column after the label columns; it is null for unchanged keys."""
    unchanged_sql = " AND ".join(f"prior_{name} <=> new_{name}" for name in measures)
    change = (
        F.when(F.col("prior_rows") == 0, added_label)
        .when(F.col("new_rows") == 0, removed_label)
        .when(~F.expr(unchanged_sql), changed_label)
    )
    return df.select(*LABELS, change.alias("change"), *df.columns[len(LABELS) :])
