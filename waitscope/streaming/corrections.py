"""Streaming jobs for corrections, which may arrive out of order or be delivered more than once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waitscope.folders import overwrite_writer, store
from waitscope.functions.measures import count_where
from waitscope.functions.text import strip
from waitscope.operators.checkpoints import checkpoint_with_metrics
from waitscope.operators.joins import salted_lookup, split_by_bloom_filter
from waitscope.releases.revisions import (
    IS_UPSERT,
    MICROSECONDS_PER_DAY,
    latest_revisions,
    clean_revisions,
)
from waitscope.schema import AUTHORITY, LABELS, MEASURES, P50, P90, PERIOD
from waitscope.settings import DEFAULTS, Settings
from waitscope.streaming.batch_log import BatchLog
from waitscope.streaming.running import StreamTarget

_ACTIVITY_KEY = ("window_start", AUTHORITY)
_KEY_BUCKETS = 1024


def stream_latest_revisions(
    feed: DataFrame, target: StreamTarget, settings: Settings = DEFAULTS
) -> list[StreamingQuery]:
    """Maintain the latest revision per key in the ``latest_revisions`` table.

    Deletes are kept as tombstones so a late-arriving older upsert can't restore a deleted key.
    ``current_figures`` filters them out.
    """
    return [
        target.for_each_batch(
            "latest_revisions",
            clean_revisions(feed, settings),
            lambda batch_df, batch_id: upsert_revisions(batch_df, batch_id, target),
        )
    ]


def upsert_revisions(batch_df: DataFrame, batch_id: int, target: StreamTarget) -> None:
    """Append the batch's latest revision per key, to be merged with earlier batches on read."""
    _get_latest_revisions_log(target).add(batch_df, batch_id)


def current_figures(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Return the corrected measures for each non-deleted key in ``latest_revisions``."""
    latest_df = _get_latest_revisions_log(target).read(spark)
    return latest_df.filter(IS_UPSERT).select(
        *LABELS, *MEASURES, "revision_id", "issued_at"
    )


def stream_revision_activity(
    feed: DataFrame, target: StreamTarget, settings: Settings = DEFAULTS
) -> list[StreamingQuery]:
    """Maintain daily message counts per authority in the ``revision_activity`` table.

    A message is late if it arrives more than 24 hours after it was issued. Deduplication has no
    time limit, so the state store retains every ``revision_id``.
    """
    is_late = (
        F.unix_micros("received_at") - F.unix_micros("issued_at") > MICROSECONDS_PER_DAY
    )
    is_final_year = strip(F.col("fiscal_year")) != settings.provisional_year
    activity = (
        feed.select(
            "revision_id",
            "issued_at",
            strip(F.col(AUTHORITY)).alias(AUTHORITY),
            (F.col("change_type") == "delete").alias("delete"),
            is_late.alias("late"),
            is_final_year.alias("other_year"),
        )
        .dropDuplicates(["revision_id"])
        .groupBy(F.window("issued_at", "1 day"), AUTHORITY)
        .agg(
            F.count("*").alias("revision_count"),
            *(
                count_where(F.col(flag)).alias(f"{flag}_count")
                for flag in ("delete", "late", "other_year")
            ),
        )
        .select(F.col("window.start").alias("window_start"), "*")
        .drop("window")
    )
    return [target.keep_current("revision_activity", activity, _ACTIVITY_KEY)]


def current_activity(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """Return daily message counts per authority across all messages processed so far."""
    return target.current(spark, "revision_activity", _ACTIVITY_KEY)


def store_waits_within_target(
    fact: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the published waits that meet a target as a lookup table for ``stream_breach_alerts``.

    The table is partitioned by quarter and sorted by hash bucket, so each micro-batch scans only
    the partitions and bucket ranges containing its keys. Run this once per release.
    """
    exceeds_target = _build_breach_conditions("published", settings)
    waits = (
        fact.groupBy(*LABELS, PERIOD)
        .agg(F.max(P50).alias("published_p50"), F.max(P90).alias("published_p90"))
        .filter(~exceeds_target["p50"] | ~exceeds_target["p90"])
        .withColumn("bucket", _key_bucket())
    )
    overwrite_writer(waits.orderBy(PERIOD, "bucket"), folder).partitionBy(
        PERIOD
    ).parquet(folder)
    return fact.sparkSession.read.schema(waits.schema).parquet(folder)


def stream_breach_alerts(
    feed: DataFrame,
    target: StreamTarget,
    published: DataFrame,
    settings: Settings = DEFAULTS,
) -> list[StreamingQuery]:
    """Append to ``breach_alerts`` each upsert that raises a ``published`` wait above its target.

    Only upserts that exceed a target enter the deduplication state and the join. Each micro-batch
    overwrites its own partition, so replays are idempotent.
    """
    was_over = _build_breach_conditions("published", settings)
    is_over = _build_breach_conditions("revised", settings)
    candidates_df = (
        clean_revisions(feed.filter(IS_UPSERT), settings)
        .withColumnsRenamed({P50: "revised_p50", P90: "revised_p90"})
        .select(
            "revision_id", "issued_at", *LABELS, PERIOD, "revised_p50", "revised_p90"
        )
        .filter(is_over["p50"] | is_over["p90"])
        .dropDuplicates(["revision_id"])
    )
    wait_columns = [
        f"{prefix}_{p}" for p in is_over for prefix in ("published", "revised")
    ]
    breach_flags = [
        (is_over[p] & ~was_over[p]).eqNullSafe(True).alias(f"{p}_breach")
        for p in is_over
    ]

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts = (
            join_published_waits(batch_df, published)
            .select("revision_id", "issued_at", *LABELS, *wait_columns, *breach_flags)
            .filter("p50_breach OR p90_breach")
        )
        store(alerts, f"{target.table('breach_alerts')}/batch={batch_id}")

    return [target.for_each_batch("breach_alerts", candidates_df, write_alerts)]


def join_published_waits(revisions: DataFrame, published: DataFrame) -> DataFrame:
    """Join revisions to published waits by key, pruning the scan by period and bucket."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        revisions, periods=F.collect_set(PERIOD), buckets=F.collect_set(_key_bucket())
    )
    scan_filter = F.col(PERIOD).isin(metrics["periods"]) & F.col("bucket").isin(
        metrics["buckets"]
    )
    # A large batch hits every bucket range, leaving too many rows for the stream's few shuffle
    # partitions to sort, so prefilter with a Bloom filter.
    lookup_df, _ = split_by_bloom_filter(
        published.filter(scan_filter).drop(PERIOD), checkpointed_df, LABELS
    )
    return salted_lookup(checkpointed_df, lookup_df, LABELS, "revision_id")


def _get_latest_revisions_log(target: StreamTarget) -> BatchLog:
    return BatchLog(target.table("latest_revisions"), latest_revisions)


def _key_bucket() -> Column:
    return F.pmod(F.hash(*LABELS), _KEY_BUCKETS)


def _build_breach_conditions(prefix: str, settings: Settings) -> dict[str, Column]:
    return {
        "p50": F.col(f"{prefix}_p50") > settings.p50_target_days,
        "p90": F.col(f"{prefix}_p90") > settings.p90_target_days,
    }
