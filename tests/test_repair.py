"""Tests for data quality issues that span multiple lines of a file. All malformed files are synthetic."""

from datetime import date, timedelta

from tallyloom.operators.repair import (
    recover_multiline_records,
    repair_day_first,
    find_duplicate_files,
)
from tests.building import HEADER, NOON, make_csv_line, make_input_df, upload
from tests.comparing import assert_same_rows


def test_day_first_parsing_requires_strict_majority_of_loaded_dates_in_file(spark):
    def make_file(name: str, *extra_lines: str) -> list[dict]:
        return upload(
            name, [HEADER, make_csv_line(order_date="03/04/2024"), *extra_lines]
        )

    day_first = make_csv_line(ship_date="25-12-24")
    month_first = make_csv_line(order_date="12/25/2024")
    rejected = make_csv_line(ship_date="25-12-24", sales="n/a")
    lines = (
        make_file("majority", day_first)
        + make_file("tie", day_first, month_first)
        + make_file("rejected", rejected)
    )
    repaired_df = repair_day_first(make_input_df(spark, "csv_lines", lines)).filter(
        "line_no = 2"
    )
    assert_same_rows(
        repaired_df.select("file_name", "day_first", "order_date", "changed"),
        [
            ("majority", True, date(2024, 4, 3), True),
            ("tie", False, date(2024, 3, 4), False),
            ("rejected", False, date(2024, 3, 4), False),
        ],
    )


def test_recovers_only_consecutive_lines_forming_exactly_one_record(spark):
    head, middle, tail = make_csv_line(
        product_name='"oak\n""extra"", wide\ndesk"'
    ).split("\n")
    files = {
        "whole": [HEADER, head, middle, "", tail],
        "missing line": [HEADER, head, None, tail],
        "record between": [HEADER, head, make_csv_line(), tail],
        "too many fields": [HEADER, head, tail + ",extra"],
        "starts on the first line": [head, tail],
        "never closed": [HEADER, head, middle],
    }
    lines_df = make_input_df(
        spark,
        "csv_lines",
        [row for name, texts in files.items() for row in upload(name, texts)],
    )
    recovered_df = recover_multiline_records(lines_df).select(
        "file_name", "line_no", "line_count", "product_name", "sales"
    )
    assert_same_rows(
        recovered_df, [("whole", 2, 4, 'oak\n"extra", wide\n\ndesk', 100.0)]
    )


def test_duplicate_files_are_detected_by_line_sequence_only(spark):
    files = {
        "copy": ["a", "b", "c"],
        "renumbered": [None, "a", None, "b", "c"],
        "reordered": ["b", "a", "c"],
        "shorter": ["a", "b"],
        "two of one line": ["x", "x", "c"],
        "two of another": ["y", "y", "c"],
    }
    lines = upload("first", files["copy"], NOON - timedelta(1))
    lines += [row for name, texts in files.items() for row in upload(name, texts)]
    duplicates_df = find_duplicate_files(
        make_input_df(spark, "csv_lines", lines)
    ).filter("is_repeat")
    assert_same_rows(
        duplicates_df, [("copy", 3, "first", True), ("renumbered", 3, "first", True)]
    )
