"""Detect hospital renames, distinguishing them from unrelated closures and openings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waitscope.operators.checkpoints import checkpoint, checkpoint_with_metrics
from waitscope.operators.histograms import histogram, value_at
from waitscope.operators.joins import broadcast_if_small, null_safe_join
from waitscope.operators.selection import filter_not_null
from waitscope.releases.comparison import union_releases
from waitscope.schema import (
    AUTHORITY,
    COUNTS,
    HOSPITAL,
    HOSPITAL_KEY,
    P50,
    PERIOD,
    PROCEDURE,
)

_ENTRY_COLUMNS = (PERIOD, PROCEDURE, *COUNTS, P50)
_ENTRY_JOIN_KEY = [AUTHORITY, *_ENTRY_COLUMNS]
_OLD_HOSPITAL_KEY = [AUTHORITY, "old_name"]
_PAIR_KEY = [*_OLD_HOSPITAL_KEY, "new_name"]

# A join key that produces more hospital pairs than this is salted across several tasks.
_PAIRS_PER_SALT = 100_000


def renamed_hospitals(
    prior: DataFrame, new: DataFrame, min_shared: int = 5
) -> DataFrame:
    """Match removed and added hospitals within an authority on their published history.

    A pair must share at least ``min_shared`` entries and at least half of the removed hospital's
    entries. Name similarity is not considered.
    """
    entries = _unmatched_hospital_histories(prior, new)
    old = entries.filter("NOT is_new").select(
        *_ENTRY_JOIN_KEY, F.col(HOSPITAL).alias("old_name")
    )
    fresh = entries.filter("is_new").select(
        *_ENTRY_JOIN_KEY, F.col(HOSPITAL).alias("new_name")
    )
    flagged_entries = _flag_probe_entries(old, fresh, min_shared)
    candidates = checkpoint(_candidates(flagged_entries.filter("probed"), fresh))
    unprobed_entries = flagged_entries.filter("NOT probed").select(
        *_ENTRY_JOIN_KEY, "old_name"
    )
    unprobed_hits = (
        null_safe_join(candidates, unprobed_entries, _OLD_HOSPITAL_KEY)
        .join(fresh, [*_ENTRY_JOIN_KEY, "new_name"], "semi")
        .withColumn("hits", F.lit(1))
    )
    return (
        candidates.unionByName(unprobed_hits.select(candidates.columns))
        .groupBy(*_PAIR_KEY, "old_entries", "needed")
        .agg(F.sum("hits").alias("shared_entries"))
        .filter("shared_entries >= needed")
        .select(*_PAIR_KEY, "shared_entries", "old_entries")
    )


def _unmatched_hospital_histories(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Return distinct entries without nulls for hospitals that appear in only one release."""
    combined = filter_not_null(union_releases(prior, new), *HOSPITAL_KEY)
    unmatched, metrics = checkpoint_with_metrics(
        combined.groupBy(*HOSPITAL_KEY)
        .agg((F.min("is_new") == F.max("is_new")).alias("one_sided"))
        .filter("one_sided"),
        hospitals=F.count("*"),
    )
    return checkpoint(
        filter_not_null(combined, *_ENTRY_COLUMNS)
        .join(
            broadcast_if_small(unmatched, metrics["hospitals"]),
            list(HOSPITAL_KEY),
            "semi",
        )
        .select(*HOSPITAL_KEY, *_ENTRY_COLUMNS, "is_new")
        .distinct()
    )


def _flag_probe_entries(old: DataFrame, fresh: DataFrame, min_shared: int) -> DataFrame:
    """Return old entries shared with any new hospital, with probe entries flagged as ``probed``.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): a match shares ``needed`` of the n
    old entries, so it shares at least one of any n - needed + 1 of them. Probing with the rarest
    n - needed + 1 misses no match and avoids a pair explosion on entries most hospitals share.
    Entries up to twice as frequent are also probed, since they add little cost and each one raises
    the number of hits a candidate pair must have.
    """
    entry_counts = fresh.groupBy(*_ENTRY_JOIN_KEY).agg(F.count("*").alias("holders"))
    with_counts = null_safe_join(old, entry_counts, _ENTRY_JOIN_KEY, "left").fillna(
        0, "holders"
    )
    min_overlap = F.greatest(F.ceil(F.col("group_size") / 2), F.lit(min_shared))
    max_prefix_frequency = value_at("holders", F.col("group_size") - min_overlap)
    cutoff = 2 * max_prefix_frequency.over(Window.partitionBy(_OLD_HOSPITAL_KEY))
    thresholds = (
        histogram(with_counts, _OLD_HOSPITAL_KEY, "holders")
        .withColumns({"needed": min_overlap, "cutoff": cutoff})
        .groupBy(
            *_OLD_HOSPITAL_KEY,
            F.col("group_size").alias("old_entries"),
            "needed",
            "cutoff",
        )
        .agg(F.expr("sum(if(holders > cutoff, frequency, 0)) AS unprobed"))
    )
    matched = null_safe_join(
        with_counts.filter("holders > 0"), thresholds, _OLD_HOSPITAL_KEY
    )
    return checkpoint(matched.withColumn("probed", F.col("holders") <= F.col("cutoff")))


def _candidates(probes: DataFrame, fresh: DataFrame) -> DataFrame:
    """Return pairs whose ``hits`` plus unprobed entries could reach the required overlap."""
    salts = probes.groupBy(*_ENTRY_JOIN_KEY).agg(
        F.least(F.ceil(F.sum("holders") / _PAIRS_PER_SALT), F.count("*")).alias("salts")
    )
    hash_salt = "pmod(xxhash64(old_name), salts)"
    all_salts = "explode(sequence(0, salts - 1))"
    salted = null_safe_join(probes, salts, _ENTRY_JOIN_KEY).withColumn(
        "salt", F.expr(hash_salt)
    )
    exploded = null_safe_join(fresh, salts, _ENTRY_JOIN_KEY).withColumn(
        "salt", F.expr(all_salts)
    )
    return (
        salted.join(exploded, [*_ENTRY_JOIN_KEY, "salt"])
        .groupBy(*_PAIR_KEY, "old_entries", "needed", "unprobed")
        .agg(F.count("*").alias("hits"))
        .filter("hits + unprobed >= needed")
    )
