"""Parse spreadsheet-formatted numbers such as ``"$1,234.50"``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.text import is_blank, strip

# Characters ignored when parsing a number: currency symbol, thousands separator and double quote.
IGNORED_MARKS = ("$", ",", '"')

# Spark's cast alone would accept '1.5d' or 'NaN', reject '1_000', and throw on every invalid value.
_DIGITS = r"\d++(?:_\d++)*+"
_NUMBER = (
    rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?\z"
)

# Fast path: this pattern covers nearly all numbers and matches in less than half the time.
_PLAIN_NUMBER = r"^-?\d+(?:\.\d+)?\z"


def without_marks(text: Column) -> Column:
    """Remove ``IGNORED_MARKS`` from the text. Null becomes an empty string."""
    cleaned = F.coalesce(text, F.lit(""))
    for char in IGNORED_MARKS:
        cleaned = F.replace(cleaned, F.lit(char))
    return cleaned


def read_number(bare: Column) -> Column:
    """Parse the output of ``without_marks`` as a double, returning 0 if blank and null if invalid."""
    return (
        F.when(bare.rlike(_PLAIN_NUMBER), bare.cast("double"))
        .when(
            strip(bare).rlike(_NUMBER),
            F.replace(strip(bare), F.lit("_")).cast("double"),
        )
        .when(is_blank(bare), 0.0)
    )


def finite(number: Column) -> Column:
    """Return the number, or null if it is infinite or NaN."""
    return F.when(F.abs(number) < math.inf, number)


def truncate_to_long(number: Column) -> Column:
    """Truncate the number toward zero, returning null on 64-bit overflow."""
    return F.when((number >= -(2.0**63)) & (number < 2.0**63), number.cast("long"))
