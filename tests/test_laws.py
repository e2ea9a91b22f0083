"""Tests for invariants that must hold within and across job results for any input."""

from collections.abc import Callable
from functools import cache

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tallyloom.cli import BATCH_JOBS
from tallyloom.schemas import SALES_COLUMNS
from tests.building import month, make_order_line, make_sale, write_tables
from tests.comparing import assert_same_rows

SERIES_KEYS = ["region", "category"]


@pytest.fixture(scope="module")
def result(spark, small_dir) -> Callable[[str], pd.DataFrame]:
    """Return a cached function that loads a job result or input table by name as a pandas DataFrame."""

    @cache
    def load_result(name: str) -> pd.DataFrame:
        if name in BATCH_JOBS:
            return BATCH_JOBS[name](spark, small_dir).toPandas()
        return pd.read_parquet(f"{small_dir}/{name}.parquet")

    return load_result


@pytest.fixture
def with_changed_lines(spark, small_dir, tmp_path):
    """Return a function that runs a job before and after flat-mapping a transform over the order lines."""

    def run_job(name: str, transform: Callable[[dict], list[dict]]) -> tuple:
        lines = pq.read_table(f"{small_dir}/order_lines.parquet").to_pylist()
        transformed_dir = write_tables(
            tmp_path,
            order_lines=[new_line for line in lines for new_line in transform(line)],
        )
        return BATCH_JOBS[name](spark, small_dir), BATCH_JOBS[name](
            spark, transformed_dir
        )

    return run_job


def rows(pdf: pd.DataFrame) -> list[tuple]:
    return list(pdf.itertuples(index=False))


def test_file_audit_reconciles_with_reject_counts_and_date_profile(result):
    audit = result("ingest_file_audit").set_index("file_name")
    date_profile = result("date_format_profile")
    assert audit.eval(
        "skipped_lines + parse_rejects + clean_rejects + loaded_rows == total_lines"
    ).all()
    rejects_by_stage = (
        result("ingest_reject_counts").groupby("stage").line_count.sum().to_dict()
    )
    assert rejects_by_stage == {
        "parse": audit.parse_rejects.sum(),
        "clean": audit.clean_rejects.sum(),
    }
    parsed_counts = audit.clean_rejects + audit.loaded_rows
    for _, field_profile in date_profile.groupby("field_name"):
        assert (
            field_profile.groupby("file_name").value_count.sum().to_dict()
            == parsed_counts[parsed_counts > 0].to_dict()
        )


def test_field_profile_counts_do_not_exceed_total_rows(result):
    profile = result("raw_field_profile")
    assert (
        len(profile) == 21 and (profile.total_rows == len(result("raw_records"))).all()
    )
    assert profile.eval("null_count + blank_count + padded_count <= total_rows").all()
    assert profile.eval(
        "null_count + top_count + distinct_count - 1 <= total_rows"
    ).all()


def test_each_row_id_has_single_source(result):
    assert (
        result("multi_source_ingest").groupby("row_id").source_name.nunique().max() == 1
    )


@pytest.mark.parametrize(
    ("job", "count", "within", "table"),
    [
        ("reconcile_files_with_table", "table_rows", None, "sales_data"),
        ("sales_data_quality_checks", "total_rows", "check_name", "sales_data"),
        ("sales_period_rollup", "total_lines", "grain", "sales_data"),
        ("kpi_cube", "total_lines", "rolled_up", "order_lines"),
        ("order_profitability", "line_count", None, "sales_data"),
        ("order_value_deciles", "order_count", None, "order_profitability"),
        ("high_value_revenue_share", "high_value_lines", None, "high_value_orders"),
    ],
)
def test_counts_sum_to_source_row_count(result, job, count, within, table):
    totals = result(job).groupby(within or (lambda _: "all"))[count].sum()
    assert set(totals) == {len(result(table))}


def test_monthly_reports_are_consistent(result):
    measures = ["total_sales", "total_profit", "total_quantity"]
    trend = result("monthly_trend")
    periods = result("sales_period_rollup").query("grain == 'month'").dropna()
    assert rows(trend[measures]) == rows(result("monthly_sales").dropna()[measures])
    growth = result("sales_and_order_growth").query("total_orders > 0")
    assert_same_rows(
        rows(growth.iloc[:, :3]),
        rows(periods[["period_start", "total_sales", "total_orders"]]),
    )
    shipping = result("shipping_delay_by_month").eval(
        "lines = shipped_lines + no_ship_date_lines + early_lines"
    )
    assert_same_rows(
        rows(shipping[["month_start", "lines"]]),
        rows(periods[["period_start", "total_lines"]]),
    )


def test_final_ytd_sales_equal_yearly_total(result):
    daily_totals = result("daily_running_totals").sort_values("order_date")
    final_ytd = daily_totals.groupby(
        daily_totals.order_date.map(lambda day: day.year)
    ).ytd_sales.last()
    assert final_ytd.tolist() == result("yearly_sales").dropna().total_sales.tolist()


def test_rankings_are_consecutive_and_in_descending_order(result):
    for _, group in (
        result("high_value_top_lines")
        .sort_values("sales_rank")
        .groupby("year", dropna=False)
    ):
        assert (
            group.sales_rank.tolist() == list(range(1, len(group) + 1))
            and group.sales.is_monotonic_decreasing
        )
    products = result("product_profit_ranking").sort_values("profit_rank")
    for _, group in products.groupby(["year", "category", "profit_status"]):
        assert group.profit_rank.tolist() == list(range(1, 11))[: len(group)]
        assert group.total_profit.abs().is_monotonic_decreasing
    assert np.ptp(result("order_value_deciles").order_count) <= 1


def test_year_margin_matches_aggregated_monthly_totals(result):
    months = result("low_margin_months")
    for _, group in months.groupby(
        ["category", months.month_start.map(lambda day: day.year)], dropna=False
    ):
        if group.total_sales.sum():
            assert np.allclose(
                group.year_margin, group.total_profit.sum() / group.total_sales.sum()
            )


def test_each_known_customer_is_counted_as_new_once(result):
    customer_count = (
        result("order_lines")
        .dropna(subset="order_date")
        .query("customer_id != ''")
        .customer_id.nunique()
    )
    assert (
        result("new_and_returning_customers")
        .query("customer_kind == 'new'")
        .customer_count.sum()
        == customer_count
    )


def test_series_are_contiguous_to_same_end_month_and_seasonality_sums_to_zero(result):
    for _, series in (
        result("region_category_series").sort_values("month_no").groupby(SERIES_KEYS)
    ):
        assert series.month_start.tolist() == [
            month(month_no) for month_no in range(60 - len(series), 60)
        ]
    for _, series in (
        result("seasonal_decomposition").sort_values("month_start").groupby(SERIES_KEYS)
    ):
        assert np.allclose(series.seasonal.rolling(12).sum().dropna(), 0, atol=1e-5)


def test_duplicating_lines_changes_only_regression_line_counts(with_changed_lines):
    before_df, after_df = with_changed_lines(
        "discount_margin_regression", lambda line: [line, line]
    )
    assert_same_rows(
        after_df, before_df.withColumn("line_count", 2 * before_df.line_count)
    )


@pytest.mark.parametrize(
    ("job", "years"),
    [("seasonal_demand_index", [2022]), ("series_autocorrelation", range(2020, 2025))],
)
def test_seasonal_index_and_autocorrelation_are_scale_invariant(
    with_changed_lines, job, years
):
    def duplicate_in_selected_years(line: dict) -> list[dict]:
        return [line] * (
            2 if line["order_date"] and line["order_date"].year in years else 1
        )

    assert_same_rows(
        *(
            df.drop("total_quantity")
            for df in with_changed_lines(job, duplicate_in_selected_years)
        )
    )


def test_seasonal_indices_sum_to_twelve(result):
    assert np.allclose(
        result("seasonal_demand_index").groupby("sub_category").seasonal_index.sum(), 12
    )


def test_step_change_detection_ignores_yearly_seasonality(spark, tmp_path):
    noise, seasonality = np.random.default_rng(1).integers(0, 500, (2, 40))
    lines = [
        make_order_line(
            region=str(scale),
            order_date=month(i),
            sales=float(noise[i] + scale * seasonality[i % 12]),
        )
        for scale in (0, 9)
        for i in range(40)
    ]
    step_changes_df = BATCH_JOBS["series_step_changes"](
        spark, write_tables(tmp_path, order_lines=lines)
    )
    baseline_step, seasonal_step = step_changes_df.select(
        "change_month", "level_shift"
    ).collect()
    assert baseline_step == seasonal_step


def test_future_data_does_not_affect_past_alerts_or_spike_cleaning_outside_window(
    with_changed_lines,
):
    def zero_out_future_sales(line: dict) -> list[dict]:
        return [
            (
                line | {"sales": 0.0}
                if line["order_date"] and line["order_date"] >= month(48)
                else line
            )
        ]

    for job, cutoff in {
        "daily_sales_alerts": "2024-01-01",
        "series_spike_cleaning": "2023-12-18",
    }.items():
        before_df, after_df = (
            df.where(df.order_date < cutoff)
            for df in with_changed_lines(job, zero_out_future_sales)
        )
        assert not before_df.isEmpty()
        assert_same_rows(after_df, before_df)


def test_bridge_effects_sum_to_profit_change(result):
    bridge = result("profit_change_bridge")
    assert np.allclose(
        bridge.filter(like="effect").sum(axis=1),
        bridge.profit_after - bridge.profit_before,
        atol=1e-5,
    )


def test_current_history_versions_match_upserted_rows(result):
    current = result("sales_line_history").query("is_current")
    merged = result("upsert_sales_data")
    columns = list(SALES_COLUMNS)
    assert_same_rows(
        rows(current[columns]), rows(merged.query("merge_action != 'kept'")[columns])
    )


def test_quantity_overflow_does_not_fail_reports(spark, tmp_path):
    large_qty_sales = [
        make_sale(quantity=9 * 10**18, order_date=month(month_no))
        for month_no in (0, 0, 12, 12)
    ]
    data_dir = write_tables(
        tmp_path,
        sales_data=[
            *large_qty_sales,
            make_sale(quantity=-9 * 10**18, order_date=month(12)),
        ],
    )
    for job in ("monthly_sales", "yearly_sales", "monthly_trend"):
        assert [
            row.total_quantity for row in BATCH_JOBS[job](spark, data_dir).collect()
        ] == [None, 9 * 10**18]
    assert len(BATCH_JOBS["sales_period_rollup"](spark, data_dir).collect()) == 9
