"""Scale shuffle partitions with input size, for jobs with roughly one group per fact row.

Small input splits bound the size of scan tasks. Each post-shuffle task still gets a fixed fraction
of all groups, so it grows with the input unless the shuffle partition count grows too.
"""

from pyspark.sql import DataFrame

from waitscope.operators.checkpoints import checkpoint_as_parquet
from waitscope.session import using_options

# With adaptive query execution, the second option overrides the first when set.
_SHUFFLE_PARTITION_OPTIONS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def run_with_scaled_shuffle_partitions(
    result_df: DataFrame, *input_dfs: DataFrame
) -> DataFrame:
    """Evaluate ``result_df`` with a shuffle partition per input split. Row order is not preserved.

    If the session already has enough shuffle partitions, the result stays lazy. Otherwise it is
    materialized to a work table now, because the partition setting is read at execution time.
    Unlike ``repartition``, this preserves map-side aggregation of hot keys.
    """
    spark = result_df.sparkSession
    num_splits = sum(df.rdd.getNumPartitions() for df in input_dfs)
    options_to_raise = [
        key
        for key in _SHUFFLE_PARTITION_OPTIONS
        if int(spark.conf.get(key) or num_splits) < num_splits
    ]
    if not options_to_raise:
        return result_df
    with using_options(spark, dict.fromkeys(options_to_raise, str(num_splits))):
        return checkpoint_as_parquet(result_df)
