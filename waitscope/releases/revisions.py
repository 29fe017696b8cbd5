"""Process the revision CDC feed: keyed upserts and deletes, possibly out of order or duplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waitscope.functions.measures import sum_or_zero
from waitscope.operators.cleaning import clean, row_rules
from waitscope.operators.joins import null_safe_join, split_by_bloom_filter
from waitscope.operators.reuse import shared
from waitscope.operators.sequences import with_running_totals
from waitscope.schema import (
    FACT_COLUMNS,
    FACT_SCHEMA,
    LABELS,
    MEASURES,
    PERIOD,
    REVISION_SCHEMA,
    YEAR,
)
from waitscope.settings import DEFAULTS, Settings

CHANGE_TYPES = ("upsert", "delete")
IS_UPSERT = "change_type = 'upsert'"

# Sort order that determines the latest revision of a key, regardless of arrival order.
ISSUE_ORDER = ("issued_at", "revision_id")

VALID_REVISION_SCHEMA = StructType(
    [*FACT_SCHEMA, *(REVISION_SCHEMA[name] for name in (*ISSUE_ORDER, "change_type"))]
)

# Timestamps are compared as epoch microseconds to be independent of the session time zone.
MICROSECONDS_PER_DAY = 86_400_000_000


def clean_revisions(feed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return cleaned upserts and deletes for fact rows, without deduplicating redeliveries."""
    changes = feed.filter(F.col("change_type").isin(*CHANGE_TYPES))
    return clean(changes, settings, keep=(*ISSUE_ORDER, "change_type"))


def unusable_revisions(feed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the raw messages that cleaning rejects, deduplicated and with a ``reason`` column."""
    rules = row_rules(settings)
    has_valid_type = F.coalesce(F.col("change_type").isin(*CHANGE_TYPES), F.lit(False))
    reason = (
        F.when(~has_valid_type, "bad_change_type")
        .when(rules.is_subtotal, "subtotal")
        .otherwise(rules.reason)
    )
    is_rejected = ~has_valid_type | rules.is_subtotal | rules.is_invalid
    return feed.filter(is_rejected).distinct().withColumn("reason", reason)


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision per key, pre-aggregating skewed keys map-side."""
    # The year is redundant in the key, but lets year filters push down to the stored revisions.
    key = (*LABELS, YEAR)
    payload = [name for name in revisions.columns if name not in key]
    latest = F.max_by(F.struct(*payload), F.struct(*ISSUE_ORDER))
    return revisions.groupBy(*key).agg(latest.alias("winner")).select(*key, "winner.*")


def apply_revisions(fact: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Merge the latest upsert or delete for each key into the fact rows.

    ``revision_id`` identifies the upsert that produced a row, and is null for unrevised rows.
    """
    keys = latest_changes.select(*LABELS)
    candidates, unmatched = split_by_bloom_filter(fact, keys, LABELS)
    unchanged = unmatched.unionByName(null_safe_join(candidates, keys, LABELS, "anti"))
    upserts = latest_changes.filter(IS_UPSERT).select(*FACT_COLUMNS, "revision_id")
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def revision_history(feed: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build an SCD Type 2 history: each upsert is valid until its key's next upsert or delete."""
    revisions = (
        clean_revisions(feed, settings)
        .select(*LABELS, *MEASURES, *ISSUE_ORDER, "change_type")
        .distinct()
    )
    upsert_flag = F.expr(IS_UPSERT).cast("long")
    return (
        with_running_totals(
            revisions, LABELS, ISSUE_ORDER, upsert_flag, peek=["change_type"]
        )
        .filter(IS_UPSERT)
        .select(
            "revision_id",
            *LABELS,
            *MEASURES,
            (F.col("below") + 1).cast("int").alias("version"),
            F.col("issued_at").alias("valid_from"),
            F.col("following.issued_at").alias("valid_to"),
            F.col("following.change_type").alias("ended_by"),
            F.col("following").isNull().alias("is_current"),
        )
    )


def backlog_as_of(
    fact: DataFrame, feed: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each quarter's total backlog as of the end of each UTC day on which it was revised.

    To avoid rebuilding snapshots, each key's latest revision per day is converted to a delta from
    its previous value. A running total of those deltas is then added to the published backlog.
    """
    utc_day = F.date_from_unix_date(
        F.floor(F.unix_micros("issued_at") / MICROSECONDS_PER_DAY).cast("int")
    )
    effective_waiting = F.coalesce(
        F.when(F.expr(IS_UPSERT), F.col("waiting")), F.lit(0)
    )
    daily = shared(
        clean_revisions(feed, settings)
        .select(*LABELS, PERIOD, *ISSUE_ORDER, effective_waiting.alias("standing"))
        .distinct()
        .groupBy(*LABELS, PERIOD, utc_day.alias("as_of_date"))
        .agg(
            F.count("*").alias("revisions"),
            F.max_by("standing", F.struct(*ISSUE_ORDER)).alias("standing"),
        )
        .withColumn(
            "displaced",
            F.lag("standing").over(Window.partitionBy(*LABELS).orderBy("as_of_date")),
        )
    )
    deltas = daily.selectExpr(
        PERIOD, "as_of_date", "revisions", "standing - coalesce(displaced, 0) AS change"
    )
    # Subtract published values on their key's first revision date. Unrevised keys get a null date.
    first_revision_dates = daily.filter("displaced IS NULL").select(
        *LABELS, "as_of_date"
    )
    published = null_safe_join(fact, first_revision_dates, LABELS, "left").selectExpr(
        PERIOD,
        "as_of_date",
        "waiting AS published",
        "if(as_of_date IS NULL, 0, -waiting) change",
    )

    period_window = Window.partitionBy(PERIOD)
    published_waiting = F.sum("published").over(period_window)
    cumulative_change = F.sum("change").over(period_window.orderBy("as_of_date"))
    return (
        deltas.unionByName(published, allowMissingColumns=True)
        .groupBy("as_of_date", PERIOD)
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("revisions", "published", "change")
            )
        )
        .select(
            "as_of_date",
            PERIOD,
            F.col("revisions").alias("revision_count"),
            published_waiting.alias("published_waiting"),
            (published_waiting + cumulative_change).alias("waiting_as_of"),
        )
        .filter("as_of_date IS NOT NULL")
    )
