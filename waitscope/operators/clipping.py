"""Sigma clipping: iteratively remove outliers from each group until convergence."""

import sys
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OUTLIERS_TYPE = "array<struct<value:double,sweep:int,group_size:bigint,mean:double,deviation:double>>"


def find_sigma_clip_outliers(
    df: DataFrame, keys: Sequence[str], value_col: str, threshold: float
) -> DataFrame:
    """Return each group's integer values removed by clipping at ``threshold`` standard deviations.

    Each outlier includes the iteration that removed it (``sweep``) and the ``group_size``, ``mean``
    and ``deviation`` at the start of that iteration. Each group is first aggregated to a histogram,
    bounded by the discrete value range. All iterations run on it, avoiding one Spark job each.
    """

    @F.pandas_udf(_OUTLIERS_TYPE)
    def clip(histograms: pd.Series) -> pd.Series:
        return histograms.map(lambda bins: list(_clip_histogram(bins, threshold)))

    return (
        df.filter(F.abs(value_col) <= sys.float_info.max)
        .groupBy(*keys, value_col)
        .count()
        .groupBy(*keys)
        .agg(F.collect_list(F.array(value_col, "count")).alias("bins"))
        .select(*keys, F.inline(clip("bins")))
        .withColumnRenamed("value", value_col)
    )


def _clip_histogram(bins: Iterable[Sequence[int]], threshold: float) -> Iterator[dict]:
    """Yield the outliers clipped from both tails of a histogram, using exact arithmetic."""
    remaining = deque(sorted((int(value), int(count)) for value, count in bins))
    size, total, sum_sq = (
        sum(count * value**p for value, count in remaining) for p in range(3)
    )
    threshold_squared = Fraction(str(threshold)) ** 2
    iteration = 0
    while size > 1:
        iteration += 1
        scaled_variance = size * sum_sq - total**2
        bound = threshold_squared * size * scaled_variance
        outliers = []
        for end, pop in ((0, remaining.popleft), (-1, remaining.pop)):
            while (
                remaining
                and (size * remaining[end][0] - total) ** 2 * (size - 1) > bound
            ):
                outliers.append(pop())
        if not outliers:
            return
        stddev = float((Decimal(scaled_variance) / (size * (size - 1))).sqrt())
        pre_clip_stats = {"group_size": size, "mean": total / size, "deviation": stddev}
        for value, count in outliers:
            yield {"value": float(value), "sweep": iteration, **pre_clip_stats}
            size = size - count
            total = total - count * value
            sum_sq = sum_sq - count * value**2
