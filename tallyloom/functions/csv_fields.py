"""Split a CSV line into fields.

Splitting uses a regex because ``from_csv`` cannot distinguish missing fields from empty ones and handles
stray quotes differently. A quote opens a quoted field only as its first character, a doubled quote inside
is an escaped quote, an unclosed quote extends to the end of the line, and text after the closing quote
is appended to the field. Possessive quantifiers keep matching linear on very long lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'(?:"[^"]*"?)*+[^,]*'
_UNCLOSED_FIELD = r'(?:"[^"]*+")*+"[^"]*+'


def split_fields(line: Column) -> Column:
    """Split the line into an array of raw fields, preserving quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes from a ``split_fields`` element and unescape doubled quotes."""
    return F.when(
        field.startswith('"'), F.regexp_replace(field, r'(?s)^"|"("|.*)', "$1")
    ).otherwise(field)


def has_fields(line: Column, min_count: int) -> Column:
    """Check whether the line has at least ``min_count`` fields."""
    return line.rlike(f"^(?:{_FIELD},){{{min_count - 1}}}+")


def has_field_longer_than(line: Column, max_length: int) -> Column:
    """Check whether any field exceeds ``max_length`` characters after unquoting. Shorter lines are not parsed.

    A higher-order function over the fields would disable whole-stage codegen for the load. Instead, prefix
    each field with a pipe, remove the quoting and check the distance between pipes.
    """
    without_pipes = F.replace(line, F.lit("|"), F.lit(" "))
    pipe_delimited = F.regexp_replace(
        F.concat(F.lit(","), without_pipes), f",({_FIELD})", "|$1"
    )
    unquoted = F.regexp_replace(
        pipe_delimited, r'(\|)"|(\|[^|]*+)|"("|[^|]*+)', "$1$2$3"
    )
    return (F.octet_length(line) > max_length) & unquoted.rlike(
        rf"\|[^|]{{{max_length + 1}}}"
    )


def ends_in_open_quote(line: Column) -> Column:
    """Check whether the line's last field has an unclosed quote."""
    return line.rlike(rf"^(?:{_FIELD},)*+{_UNCLOSED_FIELD}\z")


def has_odd_quotes(line: Column) -> Column:
    """Check whether the line contains an odd number of double quotes."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1
