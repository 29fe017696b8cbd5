"""Optimizer barriers that avoid recomputation without caching or triggering a job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def select_with_barrier(
    df: DataFrame, barrier_cols: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Select ``barrier_cols`` so they are evaluated once, together, at this point in the plan.

    A single-row generator blocks column pruning and predicate pushdown for these columns.
    ``passthrough_cols`` are optimized as usual.
    """
    return df.selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(barrier_cols)})))"
    )


def shared(summary_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a barrier so multiple branches of a plan can reuse an aggregate with a single scan.

    Exchange reuse requires identical subplans, and column pruning would make each branch differ.
    Filters on ``keys`` that apply to all branches are still pushed down to the scan.
    """
    return select_with_barrier(
        summary_df, [name for name in summary_df.columns if name not in keys], keys
    )
