"""Null-safe joins and skew-tolerant helpers for attaching group aggregates to rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitscope.operators.reuse import shared
from waitscope.schema import PERIOD_COLUMNS

# A few tens of megabytes for a DataFrame with a few label and metric columns.
BROADCAST_ROW_LIMIT = 200_000

_SALT_BUCKETS = 1024

# Maximum Bloom filter blocks, and 64-bit words per block: at most 8 MB regardless of input size.
_SIEVE_BLOCKS, _SIEVE_WORDS = 1 << 17, 8


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join.

    Period columns are never null and use plain equality, so filters on them can prune both sides.
    A null-safe join key gives each side its own shuffle, even directly after an aggregation, which
    adaptive query execution (AQE) needs in order to split skewed partitions.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} {'=' if key in PERIOD_COLUMNS else '<=>'} {right_key}"
        for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches.

    Only the possible matches need to be joined. Each key in ``build_df`` sets one bit of a
    broadcast bitmap, so there are no false negatives; false positives increase as the bitmap
    fills. Keys must have the same types on both sides. Null keys match each other.
    """
    key_hash = F.xxhash64(*keys)
    bit = F.pmod(key_hash, 64).cast("int")
    word = F.pmod(F.shiftright(key_hash, 6), _SIEVE_WORDS).cast("int")
    block = F.pmod(F.shiftright(key_hash, 32), _SIEVE_BLOCKS)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    words = (
        F.bit_or(F.when(word == n, mask).otherwise(0)) for n in range(_SIEVE_WORDS)
    )
    bitmap_df = build_df.groupBy(block.alias("_block")).agg(
        F.array(*words).alias("_words")
    )

    probed_df = rows.withColumn("_block", block).join(
        F.broadcast(bitmap_df), "_block", "left"
    )
    is_set = F.getbit(F.get("_words", word), bit).eqNullSafe(1)
    return probed_df.filter(is_set).select(rows.columns), probed_df.filter(
        ~is_set
    ).select(rows.columns)


def salted_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with unique keys, using salting to handle skew without AQE.

    The salt is a hash of ``spread_by``. The lookup is joined once per distinct key and salt in
    use, so only its hot keys are replicated. ``rows`` is read twice.
    """
    salted_df = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), _SALT_BUCKETS))
    salted_lookup_df = null_safe_join(
        salted_df.select(*keys, "_salt").distinct(), lookup_df, keys
    )
    return null_safe_join(salted_df, salted_lookup_df, [*keys, "_salt"], how).drop(
        "_salt"
    )


def with_group_aggregates(
    summary_df: DataFrame,
    keys: Sequence[str],
    *agg_exprs: Column,
    max_groups: int | None = None,
) -> DataFrame:
    """Add group-level aggregates to every row of an aggregated DataFrame.

    A window would send each entire group to one task, so the aggregates are combined map-side and
    joined back instead. They are broadcast if ``max_groups``, a guaranteed upper bound, is small.
    Otherwise AQE uses runtime statistics to either broadcast them or split skewed partitions.
    """
    shared_df = shared(summary_df, keys)
    return null_safe_join(
        shared_df,
        broadcast_if_small(shared_df.groupBy(*keys).agg(*agg_exprs), max_groups),
        keys,
    )


def with_global_aggregates(summary_df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Add global aggregates to every row of an aggregated DataFrame."""
    shared_df = shared(summary_df)
    global_aggs = shared_df.agg(F.struct(*agg_exprs)).scalar()
    return shared_df.withColumn("_overall", global_aggs).select(
        *summary_df.columns, "_overall.*"
    )


def broadcast_if_small(rows: DataFrame, max_rows: int | None) -> DataFrame:
    """Add a broadcast hint if the DataFrame is known to be small; otherwise it may be shuffled."""
    return (
        F.broadcast(rows)
        if max_rows is not None and max_rows <= BROADCAST_ROW_LIMIT
        else rows
    )
