"""Cluster hospitals into peer groups by procedure mix.

Hospital profiles and centroids are stored in long format, one row per procedure performed, to
support any number of procedures. K-means on short, feature-hashed profiles gives the initial
groups. Exact iterations on the rows then fill empty groups and reassign hospitals until convergence.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitscope.functions.measures import count_where, sum_or_zero
from waitscope.operators.checkpoints import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_as_parquet,
)
from waitscope.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    with_group_aggregates,
)
from waitscope.operators.selection import filter_not_null, filter_named_procedures
from waitscope.schema import HOSPITAL_KEY, PROCEDURE, YEAR
from waitscope.settings import DEFAULTS, Settings

_HASHED_LENGTH = 512
# Reassign only when another centroid is closer by more than floating-point error.
_DISTANCE_TOLERANCE = 1e-14


def hospital_peer_groups(
    fact: DataFrame,
    settings: Settings = DEFAULTS,
    groups: int = 5,
    settled_pct: int = 97,
) -> DataFrame:
    """Cluster hospitals into ``groups`` by k-means on their procedure shares in ``volume_year``.

    ``distance`` is the Euclidean distance from a hospital's shares to its group's centroid; larger
    means less similar to its peers. At least ``settled_pct`` percent of hospitals are assigned to
    their nearest centroid. Returns fewer groups only if there are fewer distinct profiles.
    """
    hospitals, shares = _build_profiles(fact, settings)
    assignments, groups = _initialize_groups(hospitals, shares, groups)
    size_exprs = [
        sum_or_zero(_value_if_in_group(group, F.col("hospitals")))
        for group in range(groups)
    ]
    while True:
        sizes = tuple(assignments.agg(*size_exprs).first())
        distances = checkpoint_as_parquet(_with_distances(assignments, shares, sizes))
        if 0 in sizes and any(sizes):
            new_group = F.when(
                F.col("profile") == _find_farthest_profile(distances), sizes.index(0)
            )
        else:
            new_group = F.when(F.col("gain") > _DISTANCE_TOLERANCE, F.col("nearest"))
            num_to_reassign = (
                distances.filter(new_group.isNotNull())
                .agg(sum_or_zero("hospitals"))
                .first()[0]
            )
            if 100 * num_to_reassign <= (100 - settled_pct) * sum(sizes):
                return null_safe_join(hospitals, distances, ["profile"]).select(
                    *HOSPITAL_KEY, "total_completed", "peer_group", "distance"
                )
        reassigned = distances.withColumn(
            "peer_group", F.coalesce(new_group, "peer_group")
        )
        assignments = reassigned.select(assignments.columns)


def _build_profiles(fact: DataFrame, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """Return hospitals with their 128-bit ``profile`` hash, and each profile's procedure shares."""
    volumes = (
        filter_not_null(filter_named_procedures(fact, settings), *HOSPITAL_KEY)
        .filter((F.col(YEAR) == settings.volume_year) & (F.col("completed") > 0))
        .groupBy(*HOSPITAL_KEY, PROCEDURE)
        .agg(F.sum("completed").alias("completed"))
    )
    with_totals = with_group_aggregates(
        volumes, HOSPITAL_KEY, F.sum("completed").alias("total_completed")
    )
    shares = checkpoint(
        with_totals.withColumn("share", F.col("completed") / F.col("total_completed"))
    )
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), PROCEDURE, "share")) for seed in (0, 1))
    hospitals = shares.groupBy(*HOSPITAL_KEY, "total_completed").agg(
        F.concat_ws(":", *hashes).alias("profile")
    )
    profile_shares = null_safe_join(shares, hospitals, HOSPITAL_KEY).select(
        "profile", PROCEDURE, "share"
    )
    return hospitals, checkpoint(profile_shares.distinct())


def _initialize_groups(
    hospitals: DataFrame, shares: DataFrame, groups: int
) -> tuple[DataFrame, int]:
    """Return each profile's hospital count and initial group, and the feasible number of groups."""
    hasher = FeatureHasher(
        numFeatures=_HASHED_LENGTH, inputCols=[PROCEDURE], outputCol="slot"
    )
    points, metrics = checkpoint_with_metrics(
        hasher.transform(shares)
        .groupBy("profile")
        .agg(Summarizer.sum(F.col("slot"), F.col("share")).alias("features"))
        .join(
            hospitals.groupBy("profile").agg(F.count("*").alias("hospitals")), "profile"
        ),
        profiles=F.count("*"),
    )
    if (groups := min(groups, metrics["profiles"])) < 2:
        return points.select("profile", "hospitals", F.lit(0).alias("peer_group")), 1
    k_means = KMeans(
        k=groups, weightCol="hospitals", predictionCol="peer_group", tol=1e-3, seed=0
    )
    return k_means.fit(points).transform(points).drop("features"), groups


def _with_distances(
    assignments: DataFrame, shares: DataFrame, sizes: tuple[int, ...]
) -> DataFrame:
    """Add ``distance`` to the assigned centroid, ``nearest`` group and reassignment ``gain``."""
    weighted_share = F.col("share") * F.col("hospitals")
    means = [
        sum_or_zero(_value_if_in_group(group, weighted_share)) / max(size, 1)
        for group, size in enumerate(sizes)
    ]
    centroid_cols = [F.col("means")[group] for group in range(len(sizes))]
    centroids, metrics = checkpoint_with_metrics(
        null_safe_join(shares, assignments, ["profile"])
        .groupBy(PROCEDURE)
        .agg(F.array(*means).alias("means")),
        procedures=F.count("*"),
        squares=F.array(*(sum_or_zero(mean * mean) for mean in centroid_cols)),
        widths=F.array(*(count_where(mean > 0) for mean in centroid_cols)),
    )

    def squared_distance(mean: Column, squared_norm: float, num_nonzero: int) -> Column:
        """Sum squared differences over the profile's procedures and any only the centroid has."""
        missing_terms = F.when(
            count_where(mean > 0) < num_nonzero, squared_norm - F.sum(mean * mean)
        )
        return F.sum(F.pow(F.col("share") - mean, 2)) + F.greatest(
            missing_terms, F.lit(0.0)
        )

    squared_distances = F.array(
        *map(squared_distance, centroid_cols, metrics["squares"], metrics["widths"])
    )
    return (
        null_safe_join(
            shares, broadcast_if_small(centroids, metrics["procedures"]), [PROCEDURE]
        )
        .groupBy("profile")
        .agg(squared_distances.alias("squares"))
        .join(assignments, "profile")
        .selectExpr(
            *assignments.columns,
            "sqrt(squares[peer_group]) AS distance",
            "int(array_position(squares, array_min(squares))) - 1 AS nearest",
            "squares[peer_group] - array_min(squares) AS gain",
        )
    )


def _find_farthest_profile(distances: DataFrame) -> str:
    """Return the profile farthest from its centroid, among groups with more than one profile."""
    farthest = F.max(F.struct("distance", "profile")).alias("furthest")
    groups = distances.groupBy("peer_group").agg(
        farthest, F.count("*").alias("profiles")
    )
    return groups.filter("profiles > 1").agg(F.max("furthest")["profile"]).first()[0]


def _value_if_in_group(group: int, value: Column) -> Column:
    return F.when(F.col("peer_group") == group, value)
