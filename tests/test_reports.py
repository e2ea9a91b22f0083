"""Tests for the business rules of the report tables, using a dataset small enough to check by hand."""

from datetime import date

import pytest

from tallyloom.plans.reports import jobs
from tests.building import make_sale, write_tables
from tests.comparing import assert_same_rows


@pytest.fixture
def data_dir(tmp_path) -> str:
    sales = [
        make_sale(
            order_id="A",
            order_date=date(2024, 2, 1),
            sales=1000.0,
            profit=100.0,
            profit_margin=0.1,
        ),
        make_sale(
            order_id="a",
            order_date=date(2024, 2, 29),
            sales=200.0,
            profit=100.0,
            profit_margin=0.5,
        ),
        make_sale(
            order_id="A",
            order_date=date(2023, 12, 31),
            sales=200.01,
            profit=0.0,
            profit_margin=0.0,
        ),
        make_sale(
            order_id="", order_date=None, sales=0.125, profit=-0.125, profit_margin=-1.0
        ),
    ]
    return write_tables(tmp_path / "tables", sales_data=sales)


def test_monthly_sales_are_sorted_with_unweighted_mean_margin_and_half_up_rounding(
    spark, data_dir, warehouse
):
    jobs.monthly_sales(spark, data_dir, warehouse.root)
    rebuilt_df = jobs.monthly_sales(spark, data_dir, warehouse.root)
    assert rebuilt_df.collect() == [
        (None, None, 0.13, -0.13, 2, -1.0),
        (2023, 12, 200.01, 0.0, 2, 0.0),
        (2024, 2, 1200.0, 200.0, 4, 0.3),
    ]


def test_forecast_series_is_not_rounded(spark, data_dir):
    series = jobs.sales_forecast_data(spark, data_dir).collect()
    assert series == [
        (None, 0.125),
        (date(2023, 12, 1), 200.01),
        (date(2024, 2, 1), 1200.0),
    ]


def test_high_value_lines_strictly_exceed_threshold_and_are_sorted_descending(
    spark, data_dir
):
    assert [row.sales for row in jobs.high_value_orders(spark, data_dir).collect()] == [
        1000.0,
        200.01,
    ]
    assert jobs.high_value_orders(spark, data_dir, threshold=1000.0).isEmpty()


def test_zero_profit_counts_as_loss_and_order_can_have_both_statuses(spark, data_dir):
    counts_df = jobs.profit_loss_counts(spark, data_dir).select(
        "profit_status", "line_share", "order_count"
    )
    assert_same_rows(counts_df, [("Profitable", 0.5, 2), ("Loss", 0.5, 2)])


def test_date_range_can_span_years_or_contain_no_sales(spark, data_dir, warehouse):
    def collect_order_dates(start_date: date, end_date: date) -> list[date]:
        kpis_df = jobs.date_range_daily_kpis(
            spark, data_dir, warehouse.root, start_date, end_date
        )
        return sorted(row.order_date for row in kpis_df.collect())

    assert collect_order_dates(date(2023, 12, 31), date(2024, 2, 1)) == [
        date(2023, 12, 31),
        date(2024, 2, 1),
    ]
    assert collect_order_dates(date(1999, 1, 1), date(2023, 12, 31)) == [
        date(2023, 12, 31)
    ]
    assert collect_order_dates(date(2030, 1, 1), date(2030, 1, 2)) == []


def test_distinct_orders_are_counted_by_exact_order_id(spark, data_dir):
    assert jobs.kpi_summary(spark, data_dir).select(
        "total_orders", "total_lines"
    ).first() == (3, 4)
