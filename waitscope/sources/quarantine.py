"""Quarantine raw rows that fail type conversion, pending correction by the publisher."""

from pyspark.sql import DataFrame

from waitscope.errors import InvalidRowsError
from waitscope.folders import store
from waitscope.operators.cleaning import invalid_rows, row_rules
from waitscope.settings import DEFAULTS, Settings


def quarantine_invalid_rows(
    raw: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the release's invalid rows with their rejection reasons and return the stored rows.

    If ``settings.strict`` is set and any row is invalid, raise ``InvalidRowsError`` after writing,
    with one example of a bad value.
    """
    rejected_df = store(invalid_rows(raw, settings), folder)
    if settings.strict:
        sample_error = rejected_df.select(row_rules(settings).complaint).first()
        if sample_error is not None:
            raise InvalidRowsError(
                f"{sample_error[0]}; all invalid rows are in {folder}"
            )
    return rejected_df
