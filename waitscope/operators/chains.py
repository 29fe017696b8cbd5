"""Resolve chains of linked rows to their terminal nodes by pointer doubling."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from waitscope.operators.checkpoints import checkpoint_as_parquet


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow each chain of ``node, target, payload`` edges to a target with no outgoing edge.

    Each node has one outgoing edge. Returns a row per node with the ``target`` and ``payload`` of
    its chain's last edge and the number of ``steps``; all three are null if it leads into a cycle.

    Each iteration joins unresolved chains to the chains starting at their targets, doubling their
    length, so n edges take about log2(n) iterations. If an iteration resolves nothing, only cyclic
    chains remain. Chains converging on one node create a skewed join key, which AQE splits.
    """
    unresolved = edges.selectExpr(
        "node", "target", "payload", "1L AS steps", "true AS open"
    )
    resolved = unresolved.limit(0)
    while True:
        observation = Observation()
        extended = _extend_chains(unresolved, unresolved.union(resolved)).observe(
            observation,
            F.expr("count_if(open) AS open"),
            F.expr("count_if(NOT open) AS closed"),
        )
        # A regular checkpoint would keep the join's size estimate, which squares every iteration.
        extended = checkpoint_as_parquet(extended)
        unresolved = extended.filter("open")
        resolved = resolved.union(extended.filter("NOT open"))
        if not (observation.get["open"] and observation.get["closed"]):
            cyclic_chains = unresolved.select("node")
            return resolved.drop("open").unionByName(
                cyclic_chains, allowMissingColumns=True
            )


def _extend_chains(chains: DataFrame, successors: DataFrame) -> DataFrame:
    """Extend each chain with the successor chain that starts at its target, if there is one."""
    return (
        chains.alias("near")
        .join(successors.alias("far"), F.expr("near.target = far.node"), "left")
        .selectExpr(
            "near.node",
            "coalesce(far.target, near.target) AS target",
            "if(far.node IS NULL, near.payload, far.payload) AS payload",
            "near.steps + coalesce(far.steps, 0) AS steps",
            "coalesce(far.open, false) AS open",
        )
    )
