"""Parse dates in mixed formats by applying ``with_dashes``, then ``in_iso_order``, then ``read_date``.

Trying eight date formats in turn would cost an exception per failed attempt. Instead, each string is
validated once with a regex, rearranged into ISO order and cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.text import strip

# Supported formats in order of precedence. Y is a four-digit year and y is a two-digit year.
DATE_FORMATS = ("m-d-Y", "d-m-Y", "Y-m-d", "m/d/Y", "d/m/Y", "Y/m/d", "m-d-y", "d-m-y")

# Two-digit years at or above this value map to the 1900s.
CENTURY_PIVOT = 69

_PART_PATTERNS = {
    "m": r"(?:1[0-2]|0?[1-9])",
    "d": r"(?:[12]\d|3[01]|0?[1-9])",
    "Y": r"(?!0000)\d{4}",
    "y": r"\d\d",
}


def _matches_format(text: Column, *formats: str) -> Column:
    pattern = "".join(
        _PART_PATTERNS.get(symbol, symbol) for symbol in "|".join(formats)
    )
    return text.rlike(rf"^(?:{pattern})\z")


def clean_date_text(field: Column) -> Column:
    """Prepare a date field for parsing: trim whitespace, then remove double quotes."""
    return F.replace(strip(field), F.lit('"'))


def with_dashes(field: Column) -> Column:
    """Return the field's ``clean_date_text`` with dash separators, or null if it matches no supported format.

    Most fields need no trimming, so the raw value is tried first.
    """
    candidates = (
        F.when(_matches_format(text, *DATE_FORMATS), text)
        for text in (field, clean_date_text(field))
    )
    return F.replace(F.coalesce(*candidates), F.lit("/"), F.lit("-"))


def in_iso_order(dashed: Column) -> Column:
    """Reorder the output of ``with_dashes`` as year-month-day.

    A first part of 12 or less is treated as the month. No day-first fallback is needed: if the second part
    is not a valid day, it is not a valid month either.
    """
    first, first_two, last = (
        F.substring_index(dashed, "-", count) for count in (1, 2, -1)
    )
    dash = F.lit("-")
    starts_with_month = (F.length(first) == 1) | (first <= "12")
    swapped = F.concat(F.substring_index(first_two, "-", -1), dash, first)
    month_and_day = F.when(starts_with_month, first_two).otherwise(swapped)
    return F.when(F.length(first) == len("yyyy"), dashed).otherwise(
        F.concat(last, dash, month_and_day)
    )


def read_date(ordered: Column) -> Column:
    """Cast the output of ``in_iso_order`` to a date, or return null if it is not a valid calendar date.

    Days after the 28th are validated first, because even ``try_cast`` incurs the cost of an exception on failure.
    """
    has_four_digit_year = F.instr(ordered, "-") == len("yyyy-")
    century = (
        F.when(has_four_digit_year, "")
        .when(ordered >= str(CENTURY_PIVOT), "19")
        .otherwise("20")
    )
    month_start = F.concat(century, F.substring_index(ordered, "-", 2)).cast("date")
    day_suffix = F.substring(ordered, -2, 2)
    is_valid_day = (day_suffix <= "28") | (
        day_suffix.cast("int") <= F.day(F.last_day(month_start))
    )
    return F.when(is_valid_day, F.concat(century, ordered).cast("date"))


def is_year_last(text: Column) -> Column:
    """Check whether a parseable ``clean_date_text`` result starts with the day or month."""
    return text.rlike(r"^\d\d?\D")


def detect_date_format(text: Column) -> Column:
    """Return the first of ``DATE_FORMATS`` that matches a parseable ``clean_date_text`` result."""
    return F.coalesce(
        *(F.when(_matches_format(text, fmt), fmt) for fmt in DATE_FORMATS)
    )
