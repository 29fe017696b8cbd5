"""Parse numbers from a release's string columns.

A value is numeric if, after trimming, it is a finite ASCII decimal with an optional sign, fraction
and exponent. Values are validated before casting: Spark would parse ``5d`` and ``NaN`` as numbers,
and ``try_cast`` throws internally on each masked count, about a third of all counts. Common formats
and masks take fast paths, so only rare values are matched against the full regex.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from waitscope.functions.text import has_ends_within, strip_whitespace

_DECIMAL_PATTERN = (
    r"(?U)^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
_PLAIN_DECIMAL_PATTERN = r"^[0-9]{1,18}+\.?+[0-9]{0,18}+\z"


def is_numeric(text: Column) -> Column:
    """Check whether the text is a finite number; false for null."""
    return (
        text.isNotNull() & _is_decimal(text) & (F.abs(_as_double(text)) < float("inf"))
    )


def parse_number(text: Column) -> Column:
    """Parse the text as a double; null if it isn't numeric."""
    is_plain_decimal = text.rlike(_PLAIN_DECIMAL_PATTERN)
    return F.when(is_plain_decimal, text.cast("double")).when(
        is_numeric(text), _as_double(text)
    )


def parse_percentile(text: Column) -> Column:
    """Parse the text as days, rounded half to even to one decimal place; null if not numeric."""
    return F.rint(parse_number(text) * 10) / 10


def parse_count(text: Column) -> Column:
    """Parse the text as a long; null if it isn't an integer that fits in 64 bits."""
    fast_path = F.when(has_ends_within(text, "0", "9"), text.try_cast("long"))
    return F.coalesce(fast_path, F.when(_is_decimal(text), _as_long(text)))


def is_bad_count(text: Column) -> Column:
    """Check whether the text is a number that is fractional or overflows a long; false for null."""
    needs_validation = reduce(or_, map(text.contains, ".eE"), F.octet_length(text) > 18)
    return needs_validation & is_numeric(text) & _as_long(text).isNull()


def _is_decimal(text: Column) -> Column:
    return ~text.startswith("<") & text.rlike(_DECIMAL_PATTERN)


def _as_double(text: Column) -> Column:
    return strip_whitespace(text).try_cast("double")


def _as_long(text: Column) -> Column:
    """Cast numeric text to a long via a decimal, because a double has only 53 bits of precision.

    Magnitudes below 1 bypass the decimal cast, which can't handle very large negative exponents.
    """
    decimal_value = strip_whitespace(text).try_cast("decimal(38,19)")
    is_zero = ~text.rlike("^[^eE]*[1-9]")
    is_integer = (F.abs(_as_double(text)) >= 1) & (decimal_value % 1 == 0)
    return F.when(is_zero, 0).when(is_integer, decimal_value.try_cast("long"))
