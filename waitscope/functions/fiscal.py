"""Fiscal calendar expressions. Years run from April to March, and Q1 is April to June.

A *period key* (20234) is sortable but not contiguous across years. A *quarter index* numbers
quarters consecutively, so differences and window frames use it instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_MONTH = 4

# Years have four digits, which bounds the size of any table with one row per year or quarter.
MAX_YEARS = 10_000
MAX_QUARTERS = 4 * MAX_YEARS


def period_key(year: Column, quarter_number: Column) -> Column:
    """Build a quarter's sortable period key, e.g. 20234 for 2023 Q4."""
    return year * 10 + quarter_number


def period_to_quarter_index(period: Column) -> Column:
    """Convert a period key to a quarter index."""
    return (F.floor(period / 10) * 4 + period % 10 - 1).cast("int")


def date_to_quarter_index(date: Column, first_month: int = FIRST_MONTH) -> Column:
    """Return the index of the fiscal quarter containing the date."""
    return F.floor((F.year(date) * 12 + F.month(date) - first_month) / 3).cast("int")


def year_of_index(index: Column) -> Column:
    """Return the calendar year in which the quarter's fiscal year starts."""
    return F.floor(index / 4).cast("int")


def quarter_of_index(index: Column) -> Column:
    """Return the quarter's number within its fiscal year, 1 to 4."""
    return F.pmod(index, 4) + 1


def period_of_index(index: Column) -> Column:
    """Convert a quarter index to a period key."""
    return period_key(year_of_index(index), quarter_of_index(index))


def fiscal_year_of_date(date: Column) -> Column:
    """Return the start year of the fiscal year containing the date."""
    return year_of_index(date_to_quarter_index(date))


def quarter_end_date(index: Column, first_month: int = FIRST_MONTH) -> Column:
    """Return the last day of the quarter."""
    year_start = F.make_date(year_of_index(index), F.lit(first_month), F.lit(1))
    return F.date_sub(F.add_months(year_start, quarter_of_index(index) * 3), 1)


def year_label(index: Column) -> Column:
    """Return the quarter's fiscal year label, such as ``2023/24``."""
    year = year_of_index(index)
    return F.when(
        index.isNotNull(), F.format_string("%04d/%02d", year, (year + 1) % 100)
    )


def quarter_label(index: Column) -> Column:
    """Return the quarter's label, ``Q1`` to ``Q4``."""
    return F.concat(F.lit("Q"), quarter_of_index(index).cast("string"))
