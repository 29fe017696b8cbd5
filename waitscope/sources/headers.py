"""Validate file headers against the nine required release columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitscope.schema import RELEASE_HEADERS


def header_check_columns(
    headers: Column, expected: Column | None = None
) -> list[Column]:
    """Build the ``missing_columns``, ``added_columns``, ``reordered`` and ``matches`` columns.

    Names are compared exactly against ``expected``, which defaults to the release headers. If
    ``headers`` is null, ``matches`` is false and the other columns are null.
    """
    expected = _release_headers() if expected is None else expected
    added = F.filter(headers, lambda name: ~F.array_contains(expected, name))
    # array_intersect preserves the order of its first argument.
    reordered = F.array_intersect(headers, expected) != F.array_intersect(
        expected, headers
    )
    return [
        _missing(headers, expected).alias("missing_columns"),
        F.array_join(added, ",").alias("added_columns"),
        reordered.alias("reordered"),
        headers.eqNullSafe(expected).alias("matches"),
    ]


def with_file_status(files: DataFrame) -> DataFrame:
    """Derive ``status`` and ``reason`` from ``damage`` and ``headers``; null for valid files."""
    unreadable = F.col("damage").isNotNull()
    missing = _missing(F.col("headers"), _release_headers())
    missing_reason = F.when(missing != "", F.concat(F.lit("missing "), missing))
    return files.withColumns(
        {
            "status": F.when(unreadable, "unreadable").when(
                missing != "", "bad_header"
            ),
            "reason": F.coalesce("damage", missing_reason),
        }
    )


def _missing(headers: Column, expected: Column) -> Column:
    return F.array_join(F.array_except(expected, headers), ",")


def _release_headers() -> Column:
    return F.lit(list(RELEASE_HEADERS))
