"""Tests for batch jobs on small synthetic inputs with manually calculated expected results."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, timedelta
from math import sqrt
from typing import NamedTuple

import pytest

from tallyloom.cli import BATCH_JOBS
from tests.building import (
    HEADER,
    NOON,
    make_csv_line,
    make_message,
    month,
    make_order_line,
    make_raw_record,
    make_sale,
    upload,
    write_tables,
)
from tests.comparing import assert_same_rows

JANUARY = month(48)
FEBRUARY = month(49)
MARCH = month(50)
DAY = date(2024, 1, 15)
LATER = NOON + timedelta(1)


class Case(NamedTuple):
    tables: dict[str, list[dict]]
    expected: list[tuple]
    # Filter and projection applied to the job output before comparison.
    where: str = "true"
    columns: str = "*"


def make_monthly_order_lines(values: list[float], **overrides) -> list[dict]:
    amounts = ({"sales": value, "quantity": int(value)} for value in values)
    return [
        make_order_line(order_date=month(i), **amount, **overrides)
        for i, amount in enumerate(amounts)
    ]


def make_daily_order_lines(values: list[float]) -> list[dict]:
    return [
        make_order_line(order_date=DAY + timedelta(i), sales=value)
        for i, value in enumerate(values)
    ]


SLASHED_DATES = ("1/2/2024", "2/2/2024", "13/2/2024", "2/30/2024")
DIRTY_FILES = [
    *upload(
        "a",
        [
            HEADER,
            make_csv_line(),
            make_csv_line(order_date="soon", sales=0.5),
            "",
            HEADER,
            make_csv_line(sales="n/a"),
        ],
    ),
    *upload("b", [None, "cut"], LATER),
]

CASES = {
    "ingest_file_audit": Case(
        {"csv_lines": DIRTY_FILES},
        [
            ("a", NOON, 6, 1, 2, 1, 2, 1, DAY, DAY, 100.5),
            ("b", LATER, 1, 0, 1, 0, 0, 0, None, None, 0.0),
        ],
    ),
    "ingest_reject_counts": Case(
        {"csv_lines": DIRTY_FILES},
        [
            ("parse", "blank", 1, 1),
            ("parse", "short", 1, 1),
            ("parse", "header", 1, 1),
            ("clean", "bad_sales", 1, 1),
        ],
    ),
    "date_format_profile": Case(
        {
            "csv_lines": upload(
                "a",
                [
                    HEADER,
                    *(
                        make_csv_line(order_date=day, ship_date=" ")
                        for day in SLASHED_DATES
                    ),
                ],
            )
        },
        [
            ("a", "order_date", "m/d/Y", 2, 1),
            ("a", "order_date", "d/m/Y", 1, 0),
            ("a", "order_date", "unreadable", 1, 0),
            ("a", "ship_date", "blank", 4, 0),
        ],
    ),
    "raw_field_profile": Case(
        {
            "raw_records": [
                make_raw_record(city=city, state=None)
                for city in ("b", "b", "a", "a", " 🙂🙂", "\t", None)
            ]
        },
        [
            ("city", 7, 1, 1, 1, 4, 3, "a", 2),
            ("state", 7, 7, 0, 0, 0, None, None, None),
        ],
        where="field_name IN ('city', 'state')",
    ),
    "multi_source_ingest": Case(
        {
            "csv_lines": upload(
                "a",
                [
                    HEADER,
                    *[make_csv_line()] * 2,
                    make_csv_line(sales=50),
                    make_csv_line(row_id=2, sales="?"),
                ],
            ),
            "order_lines": [
                make_order_line(sales=1.0),
                make_order_line(row_id="2", order_id=None, sales=None),
            ],
            "sale_messages": [
                make_message(1, make_csv_line(row_id=2)),
                make_message(2, make_csv_line(row_id=3)),
                make_message(3, None),
            ],
        },
        [
            ("csv_lines", "1", "A", 100.0, 0.25),
            ("csv_lines", "1", "A", 50.0, 0.5),
            ("order_lines", "2", "", 0.0, 0.0),
            ("sale_messages", "3", "A", 100.0, 0.25),
        ],
        columns="source_name row_id order_id sales profit_margin",
    ),
    "reconcile_files_with_table": Case(
        {
            "csv_lines": upload(
                "a",
                [HEADER, *(make_csv_line(row_id=row_id) for row_id in (1, 1, 2, 3))],
            ),
            "sales_data": [
                make_sale(),
                make_sale(row_id="2", sales=70.0),
                make_sale(row_id="03"),
            ],
        },
        [
            ("1", 2, 1, "same", 100.0),
            ("2", 1, 1, "different", 30.0),
            ("3", 1, 0, "only_files", 100.0),
            ("03", 0, 1, "only_table", -100.0),
        ],
    ),
    "sales_data_quality_checks": Case(
        {
            "sales_data": [
                *[make_sale(order_date=None)] * 3,
                make_sale(order_id=" ", sales=0.0, quantity=0),
                make_sale(
                    row_id="2", ship_date=date(1970, 1, 1), sales=-1.0, quantity=-1
                ),
            ]
        },
        [
            ("no_order_date", 3, 5, 0.6),
            ("no_ship_date", 0, 5, 0.0),
            ("ship_before_order", 1, 5, 0.2),
            ("blank_order_id", 1, 5, 0.2),
            ("zero_sales", 1, 5, 0.2),
            ("negative_sales", 1, 5, 0.2),
            ("quantity_not_positive", 2, 5, 0.4),
            ("exact_copy", 2, 5, 0.4),
            ("conflicting_row_id", 4, 5, 0.8),
        ],
    ),
    "sales_line_history": Case(
        {
            "csv_lines": [
                *upload(
                    "z",
                    [
                        HEADER,
                        *(make_csv_line(sales=sales) for sales in (1, 1, 2)),
                        make_csv_line(row_id="01"),
                    ],
                ),
                *upload(
                    "a",
                    [HEADER, make_csv_line(sales="$2.00"), make_csv_line(sales="n/a")],
                    LATER,
                ),
                *upload(
                    "b",
                    [HEADER, make_csv_line(sales=2), make_csv_line(sales=1)],
                    LATER + timedelta(1),
                ),
            ]
        },
        [
            ("1", 1.0, 1, "z", 2, NOON, NOON, False),
            ("1", 2.0, 2, "z", 4, NOON, LATER + timedelta(1), False),
            ("1", 1.0, 3, "b", 3, LATER + timedelta(1), None, True),
            ("01", 100.0, 1, "z", 5, NOON, None, True),
        ],
        columns="row_id sales version_no file_name line_no valid_from valid_to is_current",
    ),
    "sales_star_schema": Case(
        {
            "order_lines": [
                *(
                    make_order_line(customer_id="c", customer_name=name, segment=None)
                    for name in ("b", "a", "", "")
                ),
                make_order_line(customer_id="", city=""),
                make_order_line(customer_id=None, city=None),
            ]
        },
        [
            *[("c", "a", None, "some city")] * 4,
            (None, None, None, ""),
            (None, None, None, None),
        ],
        columns="customer_id customer_name segment city",
    ),
    "monthly_trend": Case(
        {
            "sales_data": [
                make_sale(),
                make_sale(sales=-0.125, quantity=-1),
                make_sale(order_date=MARCH),
                make_sale(order_date=None),
            ]
        },
        [(JANUARY, 99.88, 50.0, 1), (MARCH, 100.0, 25.0, 2)],
    ),
    "high_value_top_lines": Case(
        {
            "sales_data": [
                *(make_sale(sales=300.0 + i) for i in range(99)),
                *(make_sale(sales=250.0, order_id=order_id) for order_id in "aB"),
                *(make_sale(order_date=None, sales=sales) for sales in (200.0, 200.01)),
            ]
        },
        [(2024, 1, "A", 398.0), (2024, 100, "B", 250.0), (None, 1, "A", 200.01)],
        where="sales_rank NOT BETWEEN 2 AND 99 OR year IS NULL",
        columns="year sales_rank order_id sales",
    ),
    "sales_period_rollup": Case(
        {
            "sales_data": [
                make_sale(),
                make_sale(order_id="B"),
                make_sale(order_date=MARCH, profit_margin=1.0),
                make_sale(order_date=None),
            ]
        },
        [
            ("day", DAY, 200.0, 50.0, 4, 0.25, 2, 2),
            ("day", MARCH, 100.0, 25.0, 2, 1.0, 1, 1),
            ("month", JANUARY, 200.0, 50.0, 4, 0.25, 2, 2),
            ("month", MARCH, 100.0, 25.0, 2, 1.0, 1, 1),
            ("quarter", JANUARY, 300.0, 75.0, 6, 0.5, 2, 3),
            ("year", JANUARY, 300.0, 75.0, 6, 0.5, 2, 3),
            *(
                (grain, None, 100.0, 25.0, 2, 0.25, 1, 1)
                for grain in ("day", "month", "quarter", "year")
            ),
            ("all", None, 400.0, 100.0, 8, 0.4375, 2, 4),
        ],
    ),
    "kpi_cube": Case(
        {
            "order_lines": [
                make_order_line(region="n", category="x"),
                make_order_line(region="n", category="y", sales=50.0),
                make_order_line(
                    region=None, category="x", order_id=None, sales=None, quantity=None
                ),
            ]
        },
        [
            (9, None, "n", "x", None, 100.0, 25.0, 2, 0.25, 1, 1),
            (9, None, "n", "y", None, 50.0, 25.0, 2, 0.5, 1, 1),
            (9, None, None, "x", None, 0.0, 25.0, 0, 0.0, 0, 1),
            (11, None, "n", None, None, 150.0, 50.0, 4, 0.375, 1, 2),
            (11, None, None, None, None, 0.0, 25.0, 0, 0.0, 0, 1),
            (13, None, None, "x", None, 100.0, 50.0, 2, 0.125, 1, 2),
            (13, None, None, "y", None, 50.0, 25.0, 2, 0.5, 1, 1),
            (15, None, None, None, None, 150.0, 75.0, 4, 0.25, 1, 3),
            (7, 2024, None, None, None, 150.0, 75.0, 4, 0.25, 1, 3),
        ],
        where="rolled_up IN (7, 9, 11, 13, 15)",
    ),
    "sales_and_order_growth": Case(
        {
            "sales_data": [
                *(make_sale(order_date=month(i)) for i in (0, 12)),
                make_sale(order_date=month(12), order_id="", sales=50.0),
            ]
        },
        [
            (month(0), 100.0, 1, None, None, None, None),
            (month(1), 0.0, 0, -1.0, None, -1.0, None),
            *((month(i), 0.0, 0, None, None, None, None) for i in range(2, 12)),
            (month(12), 150.0, 2, None, 0.5, None, 1.0),
        ],
    ),
    "daily_running_totals": Case(
        {
            "sales_data": [
                make_sale(order_date=date(2023, 12, 5), sales=14.0),
                make_sale(order_date=JANUARY, sales=70.0),
            ]
        },
        [
            (date(2023, 12, 10), 0.0, None, None, 14.0, 25.0),
            (date(2023, 12, 11), 0.0, 2.0, None, 14.0, 25.0),
            (date(2023, 12, 12), 0.0, 0.0, None, 14.0, 25.0),
            (JANUARY, 70.0, 10.0, 3.0, 70.0, 25.0),
        ],
        where="day(order_date) IN (10, 11, 12, 1)",
    ),
    "shipping_delay_by_month": Case(
        {
            "sales_data": [
                *(
                    make_sale(ship_date=DAY + timedelta(days))
                    for days in (-1, 0, 1, 2, 9)
                ),
                make_sale(order_date=MARCH, ship_date=None),
            ]
        },
        [(JANUARY, 4, 0, 1, 3.0, 1, 9, 9), (MARCH, 0, 1, 0, None, None, None, None)],
    ),
    "daily_sales_alerts": Case(
        {
            "order_lines": [
                make_order_line(
                    region=region, order_date=DAY + timedelta(7 * week), sales=sales
                )
                for region, latest_sales in {
                    "up": 14.0,
                    "calm": 13.0,
                    "down": 6.0,
                }.items()
                for week, sales in enumerate([9.0, 11.0] * 4 + [latest_sales])
            ]
        },
        [
            ("up", DAY + timedelta(56), 14.0, 10.0, sqrt(8 / 7), "high"),
            ("down", DAY + timedelta(56), 6.0, 10.0, sqrt(8 / 7), "low"),
        ],
    ),
    "order_profitability": Case(
        {
            "sales_data": [
                make_sale(order_date=None),
                make_sale(profit=-25.0),
                make_sale(order_id="", order_date=None, sales=250.0),
            ]
        },
        [
            ("A", DAY, 2, 1, 200.0, 0.0, 4, 0.0, "Loss", False),
            ("", None, 1, 0, 250.0, 25.0, 2, 0.1, "Profitable", True),
        ],
    ),
    "high_value_revenue_share": Case(
        {
            "sales_data": [
                make_sale(sales=300.0),
                make_sale(sales=200.0),
                make_sale(sales=-260.0),
                make_sale(order_date=None, sales=0.0),
            ]
        },
        [(JANUARY, 3, 240.0, 1, 300.0, 25.0, 1.25), (None, 1, 0.0, 0, 0.0, 0.0, None)],
    ),
    "order_value_deciles": Case(
        {
            "sales_data": [
                make_sale(order_id=order_id, sales=sales)
                for order_id, sales in zip("AABC", (40.0, 20.0, 30.0, 10.0))
            ]
        },
        [
            (1, 1, 60.0, 60.0, 60.0, 50.0, 0.6),
            (4, 1, 30.0, 30.0, 30.0, 25.0, 0.9),
            (7, 1, 10.0, 10.0, 10.0, 25.0, 1.0),
        ],
    ),
    "low_margin_months": Case(
        {
            "order_lines": [
                make_order_line(category=None, profit=40.0),
                make_order_line(
                    category=None, order_date=MARCH, profit=20.0, discount=0.4
                ),
                make_order_line(
                    category=None, order_date=MARCH, profit=None, discount=None
                ),
            ]
        },
        [
            (None, JANUARY, 100.0, 40.0, 0.4, 0.2, False, 0.1, 0.0),
            (None, MARCH, 200.0, 20.0, 0.1, 0.2, True, 0.2, 0.5),
        ],
    ),
    "product_profit_ranking": Case(
        {
            "order_lines": [
                *(make_order_line(product_id=f"p{i:02}") for i in range(11)),
                *(
                    make_order_line(product_id="loser", product_name=name, profit=-1.0)
                    for name in ("y", "x", None, None)
                ),
                make_order_line(product_id="even", product_name=None, profit=None),
            ]
        },
        [
            ("Profitable", 10, "p09", "some product_name", 100.0, 25.0),
            ("Loss", 1, "loser", "x", 400.0, -4.0),
            ("Loss", 2, "even", None, 100.0, 0.0),
        ],
        where="profit_rank >= 10 OR profit_status = 'Loss'",
        columns="profit_status profit_rank product_id product_name total_sales total_profit",
    ),
    "discount_margin_regression": Case(
        {
            "order_lines": [
                *(
                    make_order_line(
                        sub_category="a",
                        discount=discount,
                        profit=0.0 if discount else 30.0,
                    )
                    for discount in (0.0, 0.2, 0.4)
                ),
                *(
                    make_order_line(sub_category="flat", discount=discount)
                    for discount in (0.0, 0.5)
                ),
                *(
                    make_order_line(sub_category="once", sales=sales)
                    for sales in (100.0, 0.0)
                ),
            ]
        },
        [
            ("a", 3, -0.75, 0.25, 0.75, 1 / 3),
            ("flat", 2, 0.0, 0.25, None, None),
            ("once", 1, None, None, None, None),
        ],
    ),
    "profit_change_bridge": Case(
        {
            "order_lines": [
                make_order_line(
                    category="c",
                    order_date=month(0),
                    quantity=10,
                    sales=100.0,
                    profit=20.0,
                ),
                make_order_line(
                    category="c",
                    order_date=month(12),
                    quantity=15,
                    sales=180.0,
                    profit=45.0,
                ),
                make_order_line(
                    category="c",
                    order_date=month(12),
                    product_id=None,
                    quantity=None,
                    profit=7.0,
                ),
                make_order_line(category="late"),
            ]
        },
        [
            ("c", 2021, 20.0, 52.0, 10.0, 30.0, -15.0, 7.0),
            ("c", 2022, 52.0, 0.0, 0.0, 0.0, 0.0, -52.0),
            *(("c", year, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0) for year in (2023, 2024)),
        ],
    ),
    "seasonal_demand_index": Case(
        {
            "order_lines": make_monthly_order_lines(
                [1.0, 3.0, *[0.0] * 10, 50.0, *[0.0] * 11, -1.0]
            )
        },
        [
            (1, 2, 51, 7.5),
            (2, 2, 3, 4.5),
            *((month_of_year, 2, 0, 0.0) for month_of_year in range(3, 13)),
        ],
        columns="month years_used total_quantity seasonal_index",
    ),
    "new_and_returning_customers": Case(
        {
            "order_lines": [
                make_order_line(customer_id="a"),
                *(
                    make_order_line(
                        customer_id="a", order_date=FEBRUARY, order_id=order_id
                    )
                    for order_id in ("B", "B", None)
                ),
                *(
                    make_order_line(customer_id=customer_id, order_date=FEBRUARY)
                    for customer_id in ("b", "c", "", None)
                ),
            ]
        },
        [
            (JANUARY, "new", 1, 1, 100.0),
            (FEBRUARY, "returning", 1, 1, 300.0),
            (FEBRUARY, "new", 2, 1, 200.0),
            (FEBRUARY, "unknown", 0, 1, 200.0),
        ],
    ),
    "region_category_series": Case(
        {
            "order_lines": [
                *(make_order_line(region="", sales=sales) for sales in (100.0, None)),
                make_order_line(region=None, order_date=MARCH),
            ]
        },
        [("", JANUARY, 1, 2, 100.0), ("", FEBRUARY, 2, 0, 0.0), ("", MARCH, 3, 0, 0.0)],
        columns="region month_start month_no line_count total_sales",
    ),
    "seasonal_decomposition": Case(
        {
            "order_lines": make_monthly_order_lines(
                [100.0 + i + 12 * (i % 12 == 6) for i in range(24)]
            )
        },
        [
            (month(5), 105.0, None, -1.0, None),
            (month(6), 118.0, 107.0, 11.0, 0.0),
            (month(17), 117.0, 118.0, -1.0, 0.0),
            (month(18), 130.0, None, 11.0, None),
        ],
        where="month(month_start) IN (6, 7)",
        columns="month_start total_sales trend seasonal remainder",
    ),
    "series_autocorrelation": Case(
        {
            "order_lines": make_monthly_order_lines(
                [1.0, 3.0, 1.0, 3.0], product_id="zigzag"
            )
            + make_monthly_order_lines([2.0] * 4, product_id="flat")
        },
        [("zigzag", 1, 4, -0.75), ("zigzag", 2, 4, 0.5), ("zigzag", 3, 4, -0.25)]
        + [("flat", lag, 4, None) for lag in (1, 2, 3)],
    ),
    "series_spike_cleaning": Case(
        {"order_lines": make_daily_order_lines([0.3, 0.2, 0.4, 0.81, -0.2])},
        [
            (0.81, 0.3, True, 0.3),
            *((sales, 0.3, False, sales) for sales in (0.3, 0.2, 0.4, -0.2)),
        ],
        columns="total_sales local_median is_outlier cleaned_sales",
    ),
    "series_step_changes": Case(
        {
            "order_lines": make_monthly_order_lines(
                [10.0] * 14 + [4.0] * 14, region="falls"
            )
            + make_monthly_order_lines([1.0] * 28, region="flat")
        },
        [
            ("falls", month(14), 120.0, 48.0, -72.0),
            ("flat", month(12), 12.0, 12.0, 0.0),
        ],
        columns="region change_month sales_before sales_after level_shift",
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Yield result futures for the selected cases. Query planning dominates small jobs, so they run in threads."""

    def run_job(name: str, data_dir: str) -> list:
        return (
            BATCH_JOBS[name](spark, data_dir)
            .filter(CASES[name].where)
            .select(CASES[name].columns.split())
            .collect()
        )

    selected_jobs = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **CASES[name].tables)
        for name in selected_jobs
    }
    with ThreadPoolExecutor(8) as pool:
        yield {
            name: pool.submit(run_job, name, data_dir)
            for name, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name].expected)
