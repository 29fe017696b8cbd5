"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014).

Edges always point from the larger node (child) to the smaller (parent). Neither step increases the
edge count, and in practice each component converges to a star rooted at its smallest node in a
logarithmic number of iterations. A star's root is a hot key, so joins on parent are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitscope.operators.checkpoints import checkpoint_as_parquet
from waitscope.operators.joins import null_safe_join, salted_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` and its ``component``, given a two-column edge list."""
    directed_edges = edges.select(
        F.greatest(*edges.columns).alias("child"),
        F.least(*edges.columns).alias("parent"),
    ).filter("child > parent")
    while not _is_star_forest(
        directed_edges := checkpoint_as_parquet(directed_edges.distinct())
    ):
        directed_edges = _large_star(checkpoint_as_parquet(_small_star(directed_edges)))
    return directed_edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    is_unconverged = F.max("is_child") & (F.count("*") > 1)
    return (
        not endpoints.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .count()
    )


def _min_parents(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(F.col("child").alias(key_col)).agg(
        F.min(edges["parent"]).alias("lowest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each child and its other parents to the child's smallest parent."""
    return null_safe_join(edges, _min_parents(edges, "child"), ["child"]).selectExpr(
        "if(parent = lowest, child, parent) AS child", "lowest AS parent"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each child to its parent's smallest parent, if there is one."""
    joined = salted_lookup(
        edges, _min_parents(edges, "parent"), ["parent"], "child", "left"
    )
    return joined.select("child", F.coalesce("lowest", "parent").alias("parent"))
