"""Cleaning and validation of raw text records into typed sales rows.

Records with an invalid required number are rejected, and invalid dates become null. Neither fails the job.
"""

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.dates import (
    clean_date_text,
    in_iso_order,
    read_date,
    with_dashes,
)
from tallyloom.functions.measures import margin
from tallyloom.functions.numbers import (
    finite,
    read_number,
    truncate_to_long,
    without_marks,
)
from tallyloom.functions.rows import pushdown_barrier
from tallyloom.functions.text import strip
from tallyloom.operators.parsing import (
    skip_header_lines,
    get_raw_field,
    get_field_text,
    split_lines,
)
from tallyloom.schemas import DATE_FIELDS, LABEL_FIELDS, RECORD_FIELDS, SALES_COLUMNS

# A record is rejected if any of these is missing or invalid. Listed in validation order.
_REQUIRED_NUMERIC_FIELDS = ("sales", "profit", "quantity")

# Cleaning uses chained projections because nesting the expressions would evaluate subexpressions repeatedly.
Projection = dict[str, Column]


def _build_projections(
    col_names: Iterable[str], *transforms: Callable[[Column], Column]
) -> list[Projection]:
    return [
        {name: transform(F.col(name)) for name in col_names} for transform in transforms
    ]


def _apply_projections(df: DataFrame, projections: Iterable[Projection]) -> DataFrame:
    for projection in projections:
        df = df.withColumns(projection)
    return df


def _null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


@cache
def _build_field_projection() -> Projection:
    """Build the projection that extracts the sales fields. Numeric fields stay raw, as cleaning strips their quotes."""
    return {
        **{name: get_field_text(name) for name in ("order_id", *DATE_FIELDS)},
        **{name: get_raw_field(name) for name in _REQUIRED_NUMERIC_FIELDS},
    }


@cache
def _build_cleaning_projections() -> list[Projection]:
    """Build the projections from string to typed columns. Cached because this takes hundreds of JVM calls."""
    sales, profit, quantity = map(F.col, _REQUIRED_NUMERIC_FIELDS)
    reject_reasons = (
        F.when(F.isnull(name), f"bad_{name}") for name in _REQUIRED_NUMERIC_FIELDS
    )
    return [
        *_build_projections(_REQUIRED_NUMERIC_FIELDS, without_marks, read_number),
        {
            "sales": finite(sales),
            "profit": finite(profit),
            "quantity": truncate_to_long(quantity),
        },
        {
            "reason": pushdown_barrier(F.coalesce("reason", *reject_reasons)),
            "row_id": F.coalesce("row_id", F.lit("")),
            "order_id": F.coalesce("order_id", F.lit("")),
            "profit_margin": margin(profit, sales),
            **{
                f"{name}_text": clean_date_text(_null_if_empty(F.col(name)))
                for name in DATE_FIELDS
            },
        },
        *_build_projections(DATE_FIELDS, with_dashes, in_iso_order, read_date),
    ]


def _validate_records(records: DataFrame) -> DataFrame:
    return _apply_projections(
        records, [{"reason": F.lit(None)}, *_build_cleaning_projections()]
    )


def check_lines(lines: DataFrame, text: str = "line_text") -> DataFrame:
    """Parse and clean every line without dropping any. Supports streaming DataFrames.

    Adds the eight typed sales columns, the rejection ``reason`` (null for valid lines), the split
    ``fields``, and ``order_date_text`` and ``ship_date_text`` (null for an empty field).
    """
    return _apply_projections(
        split_lines(lines, text),
        [_build_field_projection(), *_build_cleaning_projections()],
    )


def reject_stage() -> Column:
    """Return the ``stage`` at which a line was rejected: 'parse' or 'clean'."""
    return (
        F.when(F.col("reason").startswith("bad_"), "clean")
        .otherwise("parse")
        .alias("stage")
    )


def select_valid_sales(
    checked_lines: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Filter to valid lines and select ``extra_cols`` followed by the sales columns."""
    return checked_lines.filter("reason IS NULL").select(*extra_cols, *SALES_COLUMNS)


def clean_lines(lines: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Parse the numbered lines of uploaded files and return the valid sales rows."""
    return select_valid_sales(check_lines(skip_header_lines(lines)), *extra_cols)


def clean_payloads(messages: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Parse queue messages, one line per payload, and return the valid sales rows."""
    return select_valid_sales(check_lines(messages, "payload"), *extra_cols)


def clean_records(records: DataFrame) -> DataFrame:
    """Clean records that are already split into fields and return the valid sales rows."""
    return select_valid_sales(_validate_records(records))


def clean_all_fields(records: DataFrame) -> DataFrame:
    """Like ``clean_records``, but also return the trimmed labels and the discount (null if unparseable)."""
    # Processing each label column separately would generate a method too large for the JVM to compile.
    label_projection = {"labels": F.transform(F.array(*LABEL_FIELDS), strip)}
    return (
        _validate_records(
            _apply_projections(
                records,
                [
                    label_projection,
                    *_build_projections(
                        ["discount"], without_marks, read_number, finite
                    ),
                ],
            )
        )
        .filter("reason IS NULL")
        .withColumn("labels", F.transform("labels", _null_if_empty))
        .withColumns({name: F.get("labels", i) for i, name in enumerate(LABEL_FIELDS)})
        .select(*RECORD_FIELDS, "profit_margin")
    )


def conform_order_lines(order_lines: DataFrame) -> DataFrame:
    """Conform the order system's typed extract to the sales schema, filling null measures with 0."""
    return (
        order_lines.fillna({"order_id": "", "sales": 0.0, "quantity": 0, "profit": 0.0})
        .withColumn("profit_margin", margin(F.col("profit"), F.col("sales")))
        .select(*SALES_COLUMNS)
    )
