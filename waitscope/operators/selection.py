"""Common fact table filters used by the analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitscope.schema import PROCEDURE
from waitscope.settings import DEFAULTS, Settings


def is_named_procedure(settings: Settings = DEFAULTS) -> Column:
    """Match non-null procedures other than the residual group, which mixes unrelated surgeries."""
    return F.col(PROCEDURE) != settings.residual_procedure


def is_reportable(settings: Settings = DEFAULTS) -> Column:
    """Match rows with a named procedure and a published median wait."""
    return is_named_procedure(settings) & ~F.col("percentile_suppressed")


def filter_named_procedures(
    fact_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fact rows with a named procedure, for comparing procedure volumes."""
    return fact_df.filter(is_named_procedure(settings))


def filter_reportable_rows(
    fact_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the reportable fact rows, for comparing wait times."""
    return fact_df.filter(is_reportable(settings))


def filter_not_null(df: DataFrame, *col_names: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, supports predicate pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in col_names))
