"""Forecast the size of every wait list four quarters ahead."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waitscope.functions.measures import sum_or_zero
from waitscope.operators.selection import filter_not_null
from waitscope.schema import PERIOD, SERIES, YEAR
from waitscope.settings import DEFAULTS, Settings

_QUARTERS = (1, 2, 3, 4)
_THIS_YEAR = tuple(f"q{quarter}" for quarter in _QUARTERS)
_NEXT_YEAR = tuple(f"next_q{quarter}" for quarter in _QUARTERS)

# Ridge penalty shrinking the weights towards a simple mean; about ten years of data for one list.
_PRIOR_STRENGTH = 10.0


def forecast_backlog(
    fact: DataFrame, last_known_year: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast next year's quarterly backlog for every series with a complete ``last_known_year``.

    Individual series are too short and noisy to fit separately, so one pooled linear model is used.
    Each forecast quarter is a weighted sum of the last four observed, which captures smoothing,
    seasonality and trend. For evaluation, ``naive_waiting`` is the seasonal naive baseline, and
    later rows are used only for ``actual_waiting``.
    """
    weights = _fit_ridge_weights(fact.filter(F.col(YEAR) <= last_known_year), settings)
    recent = _pivot_with_next_year(
        fact.filter(F.col(YEAR).between(last_known_year, last_known_year + 1))
    )

    def forecast_quarter(index: int) -> Column:
        terms = (
            F.col(name) * float(w) for name, w in zip(_THIS_YEAR, weights[:, index])
        )
        return F.struct(
            F.lit((last_known_year + 1) * 10 + _QUARTERS[index]).alias(PERIOD),
            F.greatest(sum(terms), F.lit(0.0)).alias("forecast_waiting"),
            F.col(_THIS_YEAR[index]).alias("naive_waiting"),
            F.col(_NEXT_YEAR[index]).alias("actual_waiting"),
        )

    complete_series = filter_not_null(
        recent.filter(F.col(YEAR) == last_known_year), *_THIS_YEAR
    )
    return complete_series.select(
        *SERIES, F.inline(F.array(*map(forecast_quarter, range(len(_QUARTERS)))))
    )


def _pivot_with_next_year(fact: DataFrame) -> DataFrame:
    """Pivot to one row per series and year, with quarterly backlogs for that year and the next."""
    next_year_window = Window.partitionBy(*SERIES).orderBy(YEAR).rangeBetween(1, 1)
    return (
        filter_not_null(fact, *SERIES)
        .groupBy(*SERIES, YEAR)
        .agg(
            *(
                F.sum(
                    F.when(F.col("quarter_number") == quarter, F.col("waiting"))
                ).alias(name)
                for quarter, name in zip(_QUARTERS, _THIS_YEAR)
            )
        )
        .withColumns(
            {
                next_name: F.max(name).over(next_year_window)
                for name, next_name in zip(_THIS_YEAR, _NEXT_YEAR)
            }
        )
    )


def _fit_ridge_weights(history: DataFrame, settings: Settings) -> np.ndarray:
    """Fit ridge regression weights from observed quarters (rows) to forecast quarters (columns).

    Spark aggregates the normal equations in one pass. Variance grows with list size, so large
    lists are down-weighted. Disrupted years are excluded because they are one-off events.
    """
    columns = (*_THIS_YEAR, *_NEXT_YEAR)
    examples = (
        _pivot_with_next_year(
            history.filter(~F.col(YEAR).isin(*settings.disrupted_years))
        )
        .filter(" AND ".join(f"{name} >= 0" for name in columns))
        .withColumn("weight", F.expr(f"4 / (4D + {' + '.join(_THIS_YEAR)})"))
    )
    products = [
        sum_or_zero(F.expr(f"weight * {x} * {y}")) for x in _THIS_YEAR for y in columns
    ]
    size = len(_QUARTERS)
    gram, rhs = np.hsplit(
        np.reshape(examples.agg(*products).first(), (size, 2 * size)), 2
    )
    return np.linalg.solve(
        gram + _PRIOR_STRENGTH * np.eye(size), rhs + _PRIOR_STRENGTH / size
    )
