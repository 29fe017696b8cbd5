"""Compute multiple aggregations in a single pass over the data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_levels(
    df: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, Sequence[str]],
    *agg_exprs: Column,
) -> DataFrame:
    """Aggregate by ``keys`` plus each grouping set in ``levels``, storing its name in ``level``.

    Labels outside a grouping set are null; use ``level`` to distinguish them from nulls in the data.
    """
    labels = list(dict.fromkeys(label for level in levels.values() for label in level))

    def build_grouping_key(name: str) -> Column:
        label_cols = (
            label if label in levels[name] else F.lit(None).alias(label)
            for label in labels
        )
        return F.struct(F.lit(name).alias("level"), *label_cols)

    exploded_df = df.withColumn(
        "_group", F.explode(F.array(*map(build_grouping_key, levels)))
    )
    group_cols = (F.col(f"_group.{name}").alias(name) for name in ("level", *labels))
    return exploded_df.groupBy(*keys, *group_cols).agg(*agg_exprs)


def aggregate_into_rows(
    df: DataFrame, row_specs: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute one row per spec in a single pass. Each spec maps column names to aggregates."""
    row_structs = [
        F.struct(*(expr.alias(name) for name, expr in spec.items()))
        for spec in row_specs
    ]
    return df.agg(F.array(*row_structs).alias("report")).select(F.inline("report"))
