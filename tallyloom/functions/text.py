"""Whitespace handling. Spark's built-in ``trim`` removes only plain spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tabs, line breaks, separators, non-breaking and other Unicode spaces. U+3000 is the highest such code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return strip(text) == ""
