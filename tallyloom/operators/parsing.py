"""Parse text lines into records of 21 string fields. Lines are parsed independently, with no shuffle."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.csv_fields import has_field_longer_than, split_fields, unquote
from tallyloom.functions.rows import pushdown_barrier
from tallyloom.functions.text import is_blank, strip
from tallyloom.schemas import RECORD_FIELDS

# First-field values that identify a header line (case-insensitive).
HEADER_LABELS = ("row id", "row_id")

# Maximum field length accepted by a load, in characters.
MAX_FIELD_LENGTH = 131_072


def skip_header_lines(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file, regardless of its content."""
    return lines.filter("line_no != 1")


def get_raw_field(name: str) -> Column:
    """Return a field's raw text after ``split_lines``. Fields are matched by position, never by header name."""
    return F.get("fields", RECORD_FIELDS.index(name))


def get_field_text(name: str) -> Column:
    """Return a field's unquoted text after ``split_lines``."""
    return unquote(get_raw_field(name))


@cache
def _parse_line(text: str) -> tuple[Column, Column]:
    line, row_id = F.col(text), F.col("row_id")
    is_header_or_blank_id = strip(row_id).rlike(rf"^(?i:{'|'.join(HEADER_LABELS)})?\z")
    reject_reason = (
        F.when(line.isNull(), "missing")
        .when((F.size("fields") == 1) & is_blank(line), "blank")
        .when(has_field_longer_than(line, MAX_FIELD_LENGTH), "field_too_long")
        .when(F.size("fields") < len(RECORD_FIELDS), "short")
        .when(
            is_header_or_blank_id,
            F.when(is_blank(row_id), "no_row_id").otherwise("header"),
        )
    )
    return pushdown_barrier(split_fields(line)), pushdown_barrier(reject_reason)


def split_lines(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Add each line's ``fields``, ``row_id`` and rejection ``reason`` (null if it parses as a record)."""
    fields, reject_reason = _parse_line(text)
    return (
        lines.withColumn("fields", fields)
        .withColumn("row_id", get_field_text("row_id"))
        .withColumn("reason", reject_reason)
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse the numbered lines of uploaded files into records, dropping headers and malformed lines."""
    # Unquoting 21 fields one by one would generate a method too large for the JVM to compile.
    unquoted_fields = F.when(
        F.col("line_text").contains('"'), F.transform("fields", unquote)
    ).otherwise(F.col("fields"))
    return (
        split_lines(skip_header_lines(lines))
        .filter("reason IS NULL")
        .withColumn("texts", unquoted_fields)
        .select(
            "file_name",
            "line_no",
            *(
                F.get("texts", index).alias(name)
                for index, name in enumerate(RECORD_FIELDS)
            ),
        )
    )
