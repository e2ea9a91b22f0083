"""Tests that CSV, number and date parsing match Python's standard library. All input is synthetic."""

import csv
import math
from contextlib import suppress
from datetime import date, datetime
from itertools import product

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyloom.functions.dates import DATE_FORMATS
from tallyloom.operators.cleaning import check_lines, clean_all_fields, clean_records
from tallyloom.operators.parsing import MAX_FIELD_LENGTH, parse_records
from tests.building import (
    HEADER,
    make_csv_line,
    make_input_df,
    make_inferred_df,
    make_raw_record,
    upload,
)
from tests.comparing import assert_same_rows


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def assert_parsing_matches_csv_module(spark, lines: list[str]) -> None:
    parsed = {
        line_no: next(csv.reader([line]), []) for line_no, line in enumerate(lines, 2)
    }
    expected = [
        ("f", line_no, *fields[:21])
        for line_no, fields in parsed.items()
        if fields[20:] and fields[0].strip()
    ]
    assert_same_rows(
        parse_records(make_input_df(spark, "csv_lines", upload("f", [HEADER, *lines]))),
        expected,
    )


def test_parsing_matches_csv_module_for_quote_and_comma_combinations(spark):
    fragments = generate_all_strings('",a', 7)
    assert_parsing_matches_csv_module(
        spark,
        [text + ",x" * 19 for text in fragments]
        + ["x," * 19 + text for text in fragments],
    )


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(
            st.text('"a\\ ,\xa0\u2028\U0001f600', max_size=4), min_size=20, max_size=26
        ),
        min_size=30,
    )
)
def test_parsing_matches_csv_module_for_random_lines(spark, records):
    assert_parsing_matches_csv_module(spark, [",".join(fields) for fields in records])


def test_check_lines_assigns_first_matching_reject_reason(spark):
    max_length_field = "x" * MAX_FIELD_LENGTH
    cases = [
        (None, "missing"),
        (" \t\xa0", "blank"),
        (" " * (MAX_FIELD_LENGTH + 1), "blank"),
        (max_length_field + "x", "field_too_long"),
        (f"{make_csv_line()},{max_length_field}|", "field_too_long"),
        (make_csv_line(city=f'"{max_length_field}"x'), "field_too_long"),
        (make_csv_line(city=f'"{max_length_field}"', state=max_length_field), None),
        (make_csv_line(city='"' + '""' * MAX_FIELD_LENGTH + '"'), None),
        (make_csv_line(city="\U0001f600" * MAX_FIELD_LENGTH), None),
        ("row_id,order_id", "short"),
        (make_csv_line(city='"never closed'), "short"),
        (make_csv_line(row_id='" Row ID\t"'), "header"),
        (HEADER, "header"),
        (make_csv_line(row_id="\u3000", sales="n/a"), "no_row_id"),
        (make_csv_line(sales="(1)", profit="n/a"), "bad_sales"),
        (make_csv_line(profit="nan", quantity="inf"), "bad_profit"),
        (make_csv_line(quantity="1e30"), "bad_quantity"),
        (make_csv_line(order_date="soon", discount="20%", profit='"5'), None),
    ]
    checked_df = check_lines(
        make_inferred_df(
            spark, [{"case": i, "line_text": text} for i, (text, _) in enumerate(cases)]
        )
    )
    assert_same_rows(
        checked_df.select("case", "reason"),
        [(i, reason) for i, (_, reason) in enumerate(cases)],
    )


def parse_finite_float(text: str) -> float | None:
    with suppress(ValueError):
        number = float(text.translate(str.maketrans("", "", '$,"')).strip() or 0)
        return number if math.isfinite(number) else None
    return None


def test_number_parsing_matches_python_float(spark):
    texts = [
        *generate_all_strings("19.e-_$ ", 4),
        "1.5d",
        "1f",
        "0x10",
        "NaN",
        "-Infinity",
        "1e999",
        '"$1,234.5"',
        "\xa0+2E2\t",
    ]
    records_df = make_input_df(
        spark,
        "raw_records",
        [make_raw_record(row_id=text, sales=text, quantity=text) for text in texts],
    )
    numbers = {
        text: value for text in texts if (value := parse_finite_float(text)) is not None
    }
    expected = [
        (text, value, int(value))
        for text, value in numbers.items()
        if abs(value) < 2**63
    ]
    assert_same_rows(
        clean_records(records_df).select("row_id", "sales", "quantity"), expected
    )


def test_accepts_only_quantities_within_int64_range(spark):
    records = [
        make_raw_record(quantity=str(quantity))
        for quantity in (-(2**63) - 2048, -(2**63), 2**63 - 1024, 2**63)
    ]
    valid_df = clean_records(make_input_df(spark, "raw_records", records)).select(
        "quantity"
    )
    assert_same_rows(valid_df, [(-(2**63),), (2**63 - 1024,)])


def parse_reference_date(text: str) -> date | None:
    for date_format in DATE_FORMATS:
        with suppress(ValueError):
            return datetime.strptime(
                text, date_format[1].join(f"%{part}" for part in date_format[::2])
            ).date()
    return None


def test_date_parsing_uses_first_matching_format(spark):
    parts = (
        "0",
        "00",
        "2",
        "02",
        "12",
        "13",
        "29",
        "31",
        "68",
        "69",
        "123",
        "0000",
        "0017",
        "1900",
        "2024",
    )
    templates = ("{}-{}-{}", "{}/{}/{}", "{}-{}/{}")
    texts = [
        template.format(*combination)
        for template in templates
        for combination in product(parts, repeat=3)
    ]
    cleaned_df = clean_records(
        make_input_df(
            spark,
            "raw_records",
            [make_raw_record(row_id=text, order_date=text) for text in texts],
        )
    )
    assert_same_rows(
        cleaned_df.select("row_id", "order_date"),
        [(text, parse_reference_date(text)) for text in texts],
    )


def test_dates_are_trimmed_before_quotes_are_stripped(spark):
    cases = {
        '\xa0"1-2-2024"\t': date(2024, 1, 2),
        '" 1-2-2024"': None,
        "1-2-2024 10:00": None,
        "": None,
    }
    cleaned_df = clean_records(
        make_input_df(
            spark,
            "raw_records",
            [make_raw_record(row_id=text, ship_date=text) for text in cases],
        )
    )
    assert_same_rows(cleaned_df.select("row_id", "ship_date"), cases.items())


def test_clean_all_fields_keeps_text_columns_and_tolerates_invalid_discount(spark):
    dirty_record = make_raw_record(
        order_id=None,
        sales=None,
        discount="20%",
        city="\xa0New  Port ",
        state=" ",
        postal_code="00120",
    )
    cleaned_df = clean_all_fields(make_input_df(spark, "raw_records", [dirty_record]))
    columns = (
        "order_id",
        "sales",
        "profit_margin",
        "discount",
        "city",
        "state",
        "postal_code",
    )
    assert_same_rows(
        cleaned_df.select(*columns), [("", 0.0, 0.0, None, "New  Port", None, "00120")]
    )
