"""Synthetic edge-case input tables with nulls, duplicates, ties, hot keys and malformed text."""

from datetime import UTC, date, datetime, timedelta
from random import Random

from tallyloom.schemas import LABEL_FIELDS
from tests.building import (
    HEADER,
    NOON,
    make_csv_line,
    make_message,
    make_order_line,
    make_raw_record,
    make_sale,
    upload,
)

# U+FF5E sorts before U+1F600 by code point, but after it in UTF-16.
_IDS = (
    "hot",
    "hot",
    "hot",
    "hot",
    "",
    " ",
    "hot ",
    "HOT",
    "007",
    "7",
    "\uff5e",
    "\U0001f600",
)
_LABELS = ("north", "north", "north", "south", "south", "NORTH", " north", "", None)
_NUMBER_TEXTS = (
    "12.5",
    "200",
    "200.01",
    "-3.9",
    "0",
    "",
    '"$1,234.50"',
    "\t7\xa0",
    "1_000",
    "2e2",
    ".5",
    "310.",
)
_BAD_NUMBER_TEXTS = ("(12.5)", "n/a", "nan", "inf", "1e999", "1.5d", "1__0", "20%")
_DATE_TEXTS = (
    *(
        "01-02-2023",
        "13-01-2023",
        "1/31/2024",
        "31/1/2024",
        "2024/2/29",
        "2023-11-05",
        "3-4-69",
        "25-12-68",
    ),
    *(
        ' "06-07-2022" ',
        "0017-01-05",
        "02-30-2023",
        "1/5/17",
        "0000-01-01",
        "2024-01-05 10:00",
        "",
        " ",
        "soon",
    ),
)
_MALFORMED_LINES = (
    *(
        "",
        " \t",
        '"',
        "1,2,3",
        None,
        HEADER,
        " Row ID " + HEADER.removeprefix("row_id"),
        make_csv_line().replace(",", ";"),
    ),
    *(
        make_csv_line() + ",extra",
        make_csv_line(product_name='"never closed'),
        make_csv_line(order_id='"A,""B"""tail"'),
    ),
)
_UPLOAD_TIMES = tuple(
    datetime(2024, month, 1, tzinfo=UTC) for month in (2, 7, 7, 11, 12, 12)
)


def _random_raw_fields(rng: Random) -> dict:
    number_texts = 6 * _NUMBER_TEXTS + _BAD_NUMBER_TEXTS
    return {
        "row_id": rng.choice([rng.choice(_IDS), str(rng.randrange(150))]),
        "order_id": rng.choice(_IDS),
        **{name: rng.choice(_DATE_TEXTS) for name in ("order_date", "ship_date")},
        **{
            name: rng.choice(number_texts)
            for name in ("sales", "quantity", "discount", "profit")
        },
    }


def _random_file_lines(rng: Random) -> list[str | None]:
    lines = [rng.choice([HEADER, "", "\ufeff" + HEADER, make_csv_line(), None])]
    for _ in range(70):
        product_name = rng.choice(
            [
                '"a, b"',
                "a\\b",
                '5" nail',
                "plain",
                '"two\nlines"',
                '"three\n\n""lines"""',
            ]
        )
        record_lines = make_csv_line(
            **_random_raw_fields(rng), product_name=product_name
        ).split("\n")
        lines += [rng.choice(_MALFORMED_LINES)] if rng.random() < 0.2 else record_lines
    return lines


def _random_csv_lines(rng: Random) -> list[dict]:
    files = {
        f"file {i}.csv": (_random_file_lines(rng), uploaded_at)
        for i, uploaded_at in enumerate(_UPLOAD_TIMES)
    }
    first_lines, first_uploaded_at = files["file 0.csv"]
    files |= {
        "again.csv": (first_lines, NOON),
        "a tie.csv": ([None, *first_lines], first_uploaded_at),
        "reversed.csv": (first_lines[::-1], NOON),
        "header only.csv": ([HEADER], NOON),
        "long.csv": (
            [
                HEADER,
                make_csv_line(city="x" * 131_072),
                make_csv_line(city="x" * 131_073),
            ],
            NOON,
        ),
    }
    return [
        row
        for name, (lines, uploaded_at) in files.items()
        for row in upload(name, lines, uploaded_at)
    ]


def _random_typed_fields(rng: Random) -> dict:
    order_date = date(2021, 10, 1) + timedelta(
        rng.choice([rng.randrange(500), rng.randrange(600, 1170)])
    )
    return {
        "row_id": rng.choice([rng.choice(_IDS), str(rng.randrange(300))]),
        "order_id": rng.choice([rng.choice(_IDS), f"order {rng.randrange(60)}"]),
        "order_date": rng.choice([None, *9 * [order_date]]),
        "ship_date": rng.choice(
            [
                None,
                date(1970, 1, 1),
                *5 * [order_date + timedelta(rng.randrange(-1, 9))],
            ]
        ),
        "sales": rng.choice(
            [0.0, 200.0, 250.0, *3 * [rng.randrange(-9_000, 60_000) / 100]]
        ),
        "quantity": rng.randrange(-2, 9),
        "profit": rng.choice([0.0, *4 * [rng.randrange(-5_000, 9_000) / 100]]),
    }


def _random_sale(rng: Random) -> dict:
    fields = _random_typed_fields(rng)
    return make_sale(
        **fields, profit_margin=fields["sales"] and fields["profit"] / fields["sales"]
    )


def _random_order_line(rng: Random) -> dict:
    labels = {name: rng.choice(_LABELS) for name in LABEL_FIELDS}
    labels |= {name: rng.choice(_IDS) for name in ("customer_id", "product_id")}
    return _inject_nulls(
        rng,
        make_order_line(
            **_random_typed_fields(rng), **labels, discount=rng.randrange(8) / 10
        ),
    )


def _inject_nulls(rng: Random, row: dict) -> dict:
    return {
        name: None if name != "row_id" and rng.random() < 0.05 else value
        for name, value in row.items()
    }


def _random_message(rng: Random, message_id: int) -> dict:
    published_at = NOON + timedelta(hours=rng.randrange(30))
    delay = rng.choice(
        [
            timedelta(0),
            timedelta(hours=-1),
            timedelta(hours=24),
            timedelta(hours=24, microseconds=1),
        ]
    )
    return make_message(
        message_id,
        (
            rng.choice(_MALFORMED_LINES)
            if rng.random() < 0.1
            else make_csv_line(**_random_raw_fields(rng))
        ),
        published_at=published_at,
        store_id=rng.choice([1, 1, 2, None]),
        sold_at=rng.choice([None, *4 * [published_at - delay]]),
    )


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every input table."""
    rng = Random(5)
    tables = {
        "raw_records": [
            _inject_nulls(
                rng,
                make_raw_record(**_random_raw_fields(rng), city=rng.choice(_LABELS)),
            )
            for _ in range(300)
        ],
        "sales_data": [_random_sale(rng) for _ in range(250)],
        "order_lines": [_random_order_line(rng) for _ in range(900)],
        "sale_messages": [
            _random_message(rng, message_id) for message_id in range(300)
        ],
    }
    with_duplicates = {
        name: rows + rng.choices(rows, k=40) for name, rows in tables.items()
    }
    return with_duplicates | {"csv_lines": _random_csv_lines(rng)}
