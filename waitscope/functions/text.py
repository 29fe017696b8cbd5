"""Unicode-aware label trimming and comparison. Spark's ``trim`` only removes the ASCII space."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property, which ``(?U)\s`` matches too.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)


def has_ends_within(text: Column, low: str, high: str) -> Column:
    """Check that the first and last characters are in an ASCII range; far cheaper than a regex."""
    last_byte = F.substring(text.cast("binary"), -1, 1)
    last_byte_in_range = last_byte.between(F.lit(low.encode()), F.lit(high.encode()))
    return (text >= low) & (text < chr(ord(high) + 1)) & last_byte_in_range


def strip_whitespace(text: Column) -> Column:
    """Trim Unicode whitespace. The expression is compact but slow, so use it only where needed."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip(text: Column) -> Column:
    """Trim Unicode whitespace, with a fast path for text that has visible ASCII at both ends."""
    return F.when(has_ends_within(text, "!", "~"), text).otherwise(
        strip_whitespace(text)
    )


def equals_trimmed(text: Column, label: str) -> Column:
    """Check whether the trimmed text equals ``label``; false for null."""
    matches_after_trim = text.contains(label) & strip_whitespace(text).eqNullSafe(label)
    return text.eqNullSafe(label) | matches_after_trim


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or only whitespace; null for null."""
    return ~text.between("!", "~") & (strip_whitespace(text) == "")


def normalise_label(label: Column) -> Column:
    """Lowercase a label and collapse each run of whitespace to a single space."""
    return F.regexp_replace(F.lower(label), r"(?U)\s+", " ")
