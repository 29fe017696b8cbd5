"""Running totals and lead values over groups of any size.

An ordered window sorts each entire group in one task. Instead, groups are range-partitioned into
blocks of similar size, windows run within each block, and one summary row per block propagates
totals and first rows across block boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitscope.operators.checkpoints import checkpoint
from waitscope.operators.joins import null_safe_join


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    peek: Sequence[str] = (),
) -> DataFrame:
    """Add running totals and lead values within each group, sorted ascending by ``order_by``.

    Adds ``below``, the sum of ``amount`` over the preceding rows; ``group_size``, its sum over the
    whole group; and ``following``, a struct with the next row's ``order_by`` and ``peek`` columns,
    null on the last row.
    """
    # Range bounds are sampled, so checkpoint to give both branches the same partition IDs.
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    row_struct = F.struct(*order_by, *peek)

    cross_block_window = Window.partitionBy(*keys).orderBy("_block")
    block_summary_df = (
        partitioned_df.groupBy(*keys, "_block")
        .agg(F.sum(amount).alias("total"), F.min(row_struct).alias("head"))
        .select(
            *keys,
            "_block",
            (F.sum("total").over(cross_block_window) - F.col("total")).alias(
                "_before_block"
            ),
            F.lead("head").over(cross_block_window).alias("_after_block"),
            F.sum("total").over(Window.partitionBy(*keys)).alias("group_size"),
        )
    )

    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    running_total = F.sum(amount).over(
        block_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        null_safe_join(partitioned_df, block_summary_df, [*keys, "_block"])
        .withColumns(
            {
                "below": F.col("_before_block") + running_total - amount,
                "following": F.coalesce(
                    F.lead(row_struct).over(block_window), "_after_block"
                ),
            }
        )
        .drop("_block", "_before_block", "_after_block")
    )
