"""Tests for the forecast jobs' out-of-sample accuracy and edge case handling."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tallyloom.forecasting.daily_sales import forecast_daily
from tallyloom.operators.series import PRODUCT_KEYS, REGION_CATEGORY_KEYS
from tallyloom.plans.daily_run import run_day
from tallyloom.plans.forecasts import jobs
from tests.awkward import build_edge_case_tables
from tests.building import (
    HEADER,
    make_csv_line,
    make_input_df,
    month,
    make_order_line,
    make_sale,
    write_csv,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql, run_concurrently


def totals(sql: str, data_dir: str) -> pd.Series:
    return pd.Series(dict(run_sql(sql, data_dir)[1]), dtype=float).sort_index()


def total_absolute_error(predicted, actual) -> float:
    return np.abs(predicted - actual).sum()


@pytest.fixture(scope="module")
def large_results(spark, large_dir) -> dict[str, pd.DataFrame]:
    job_names = (
        "forecast_backtest",
        "forecast_product_demand",
        "global_demand_model",
        "loss_line_classifier",
    )
    return dict(
        zip(
            job_names,
            run_concurrently(
                lambda name: getattr(jobs, name)(spark, large_dir).toPandas(),
                *job_names,
            ),
        )
    )


def test_stored_sales_model_forecasts_yearly_seasonality(spark, large_dir, warehouse):
    sql = "SELECT date_trunc('month', order_date) AS m, sum(sales) FROM sales_data WHERE m IS NOT NULL GROUP BY m"
    monthly_sales = totals(sql, large_dir).to_numpy()
    model = jobs.sales_forecast_model(spark, large_dir, warehouse.root).first()
    assert (model.observed_months, model.mean_sales) == pytest.approx(
        (len(monthly_sales), monthly_sales.mean())
    )
    assert model.residual_sd < 0.7 * monthly_sales.std(ddof=1)

    forecast_df = jobs.sales_forecast_results(
        spark.newSession(), "no input needed", warehouse.root, confidence_level=0.95
    )
    rows = forecast_df.orderBy("horizon_step").toPandas()
    assert (rows.forecast_value / monthly_sales[-12:-6]).between(0.6, 2).all()
    assert np.corrcoef(rows.forecast_value, monthly_sales[-12:-6])[0, 1] > 0.7
    assert np.allclose(
        rows.interval_upper - rows.forecast_value, 1.959964 * rows.standard_error
    )


def test_interpolates_gaps_and_drops_partial_last_month(spark, tmp_path, warehouse):
    sales = [
        make_sale(order_date=month(i), sales=100.0 + 10 * i) for i in (0, 1, 2, 5, 6, 7)
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        sales_data=[*sales, make_sale(order_date=month(8)), make_sale(order_date=None)],
    )
    model_df = jobs.sales_forecast_model(
        spark, data_dir, warehouse.root, "interpolate", drop_partial_last_month=True
    )
    assert model_df.first()[:5] == (month(0), month(7), 6, 8, 135.0)
    forecast_df = jobs.forecast_from_stored_model(spark, warehouse.root, horizon=2)
    assert_same_rows(
        forecast_df.select("forecast_month", "forecast_value"),
        [(month(8), 180.0), (month(9), 190.0)],
    )


@pytest.mark.parametrize("missing", [[30], [58], [1, 2, 3, 14, 26, 57]])
def test_forecasts_noiseless_series_with_missing_months(spark, tmp_path, missing):
    true_values = [1000.0 + 20 * i + 300 * (i % 12 in (2, 11)) for i in range(66)]
    sales = [
        make_sale(order_date=month(i), sales=true_values[i])
        for i in range(60)
        if i not in missing
    ]
    forecast_df = jobs.sales_forecast_results(
        spark, write_tables(tmp_path, sales_data=sales)
    ).orderBy("horizon_step")
    assert [row.forecast_value for row in forecast_df.collect()] == pytest.approx(
        true_values[60:]
    )


def test_outlier_date_does_not_affect_daily_run_forecast(
    spark, large_dir, tmp_path, warehouse
):
    warehouse.table("sales_data").replace(
        spark.read.parquet(f"{large_dir}/sales_data.parquet")
    )
    input_path = write_csv(
        tmp_path / "in" / "a.csv", HEADER, make_csv_line(order_date="1970-01-01")
    )
    run_day(spark, input_path, warehouse.root, "day")
    with_outlier_df = warehouse.table("sales_forecast_results").read()
    baseline_df = jobs.sales_forecast_results(spark, large_dir)
    assert warehouse.table("sales_forecast_model").read().first().span_months == 660
    assert_same_rows(
        with_outlier_df.selectExpr("int(forecast_value)"),
        baseline_df.selectExpr("int(forecast_value)"),
    )


def test_forecast_trend_returns_actuals_then_six_forecast_months(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        sales_data=[make_sale(order_date=day) for day in (month(0), month(2), None)],
    )
    rows = jobs.forecast_trend(spark, data_dir).collect()
    expected_history = [(month(i), "actual", 100.0) for i in (0, 2)]
    assert [row[:3] for row in rows] == expected_history + [
        (month(i), "forecast", None) for i in range(3, 9)
    ]


def test_regional_forecasts_beat_seasonal_naive_with_about_80_percent_coverage(
    large_results,
):
    backtest_results = large_results["forecast_backtest"]
    dense_series = backtest_results.groupby(["region", "category"]).filter(
        lambda series: (series.actual_sales > 1000).all()
    )
    assert len(dense_series) >= 10 * 18
    assert total_absolute_error(
        dense_series.forecast_value, dense_series.actual_sales
    ) < total_absolute_error(dense_series.baseline_sales, dense_series.actual_sales)
    assert 0.6 < dense_series.covered.mean() < 0.97


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (jobs.arima_order_search, REGION_CATEGORY_KEYS),
        (jobs.product_arima_order_search, PRODUCT_KEYS),
    ],
)
def test_order_search_selects_lowest_aicc_per_series(spark, awkward_dir, job, keys):
    by_series = job(spark, awkward_dir).toPandas().groupby(list(keys))
    assert len(by_series) > 5 and (by_series.size() == 12).all()
    for _, candidates in by_series:
        assert list(candidates[candidates.is_chosen].aicc) == [
            candidates[candidates.ruled_out_by.isna()].aicc.min()
        ]
        candidates = candidates[candidates.ruled_out_by != "too_few_months"]
        num_params = candidates.eval("p + q + seasonal_q + 1")
        num_months = candidates.series_months - candidates.d
        penalty = 2 * num_params + 2 * num_params * (num_params + 1) / (
            num_months - num_params - 1
        )
        assert np.allclose(candidates.aicc, penalty - 2 * candidates.log_likelihood)


def test_forecasts_weekly_pattern_exactly_and_omits_interval_for_short_series(spark):
    weekly_pattern = (10.0, 20.0, 30.0, 40.0, 50.0, 300.0, 5.0)
    last_day = date(2024, 6, 30)
    series_dates = [
        (str(num_days), last_day - timedelta(lag))
        for num_days in (1, 56, 59, 800)
        for lag in range(num_days)
    ]
    sales = [
        make_sale(order_id=name, order_date=day, sales=weekly_pattern[day.weekday()])
        for name, day in series_dates
    ]
    rows = forecast_daily(
        make_input_df(spark, "sales_data", sales), ["order_id"]
    ).collect()
    assert len(rows) == 4 * 28
    for row in rows:
        assert row.forecast_date == last_day + timedelta(row.horizon_step)
        if row.order_id == "1":
            assert (row.forecast_value, row.interval_lower) == (5.0, None)
        else:
            assert row.forecast_value == pytest.approx(
                weekly_pattern[row.forecast_date.weekday()]
            )
            assert row.interval_lower <= row.forecast_value <= row.interval_upper


def test_daily_forecasts_beat_prior_year_same_weekday_baseline(spark, large_dir):
    daily_sales = totals(
        "SELECT order_date, sum(sales) FROM sales_data WHERE order_date IS NOT NULL GROUP BY ALL",
        large_dir,
    )
    train_df = spark.read.parquet(f"{large_dir}/sales_data.parquet").where(
        "order_date < '2024-01-01'"
    )
    forecasts = forecast_daily(train_df, horizon=84).toPandas()
    actual, prior_year = (
        daily_sales.reindex(
            forecasts.forecast_date - timedelta(lag), fill_value=0
        ).values
        for lag in (0, 364)
    )
    assert total_absolute_error(
        forecasts.forecast_value, actual
    ) < total_absolute_error(prior_year, actual)
    assert (
        0.6
        < (
            (forecasts.interval_lower <= actual) & (actual <= forecasts.interval_upper)
        ).mean()
        < 0.97
    )


def test_product_forecasts_track_prior_year_demand(large_results, large_dir):
    sql = "SELECT product_id, sum(quantity) FROM order_lines WHERE order_date BETWEEN '2024-01-01' AND '2024-06-30'"
    forecasts = (
        large_results["forecast_product_demand"]
        .groupby("product_id")
        .forecast_value.sum()
    )
    prior_year = (
        totals(f"{sql} AND product_id IS NOT NULL GROUP BY ALL", large_dir)
        .reindex(forecasts.index)
        .fillna(0)
    )
    assert 0.7 < forecasts.sum() / prior_year.sum() < 1.6
    assert forecasts.corr(prior_year) > 0.88


def test_demand_forecast_handles_new_intermittent_discontinued_and_returned_products(
    spark, tmp_path
):
    active_months = {
        "steady": range(36),
        "new": [35],
        "rare": [3, 30],
        "discontinued": range(18),
    }
    lines = [
        make_order_line(product_id=name, order_date=month(i), quantity=20)
        for name in active_months
        for i in active_months[name]
    ]
    return_line = make_order_line(
        product_id="returned", category=None, order_date=month(9), quantity=-1
    )
    lines += [return_line, return_line | {"quantity": None}]
    rows = jobs.forecast_product_demand(
        spark, write_tables(tmp_path, order_lines=lines)
    ).toPandas()
    assert len(rows) == 5 * 6 and (rows.interval_lower >= 0).all()
    assert rows.forecast_value.between(rows.interval_lower, rows.interval_upper).all()
    means = rows.groupby("product_id").forecast_value.mean()
    assert (
        means["returned"] == 0
        and means["discontinued"] < 0.1 < means["rare"] < means["steady"]
    )


def test_global_demand_model_beats_naive_baseline(large_results):
    rows = large_results["global_demand_model"]
    assert total_absolute_error(
        rows.predicted_quantity, rows.actual_quantity
    ) < total_absolute_error(rows.baseline_quantity, rows.actual_quantity)


def test_global_demand_model_has_no_target_leakage(spark, awkward_dir, tmp_path):
    cutoff_date = date(2024, 11, 1)
    lines = [
        (
            line | {"quantity": 500}
            if (line["order_date"] or date.min) >= cutoff_date
            else line
        )
        for line in build_edge_case_tables()["order_lines"]
    ]

    def collect_predictions(data_dir: str) -> list:
        rows = (
            jobs.global_demand_model(spark, data_dir).drop("actual_quantity").collect()
        )
        assert rows and all(row.predicted_quantity >= 0 for row in rows)
        return [row for row in rows if row.month_start <= cutoff_date]

    assert_same_rows(
        *run_concurrently(
            collect_predictions, awkward_dir, write_tables(tmp_path, order_lines=lines)
        )
    )


def test_loss_classifier_has_high_holdout_auc(large_results):
    scored = (
        large_results["loss_line_classifier"]
        .dropna(subset="is_loss")
        .astype({"is_loss": bool})
    )
    num_positives = scored.is_loss.sum()
    num_negatives = (~scored.is_loss).sum()
    roc_auc = (
        scored.loss_probability.rank()[scored.is_loss].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert roc_auc > 0.89


def test_loss_classifier_scores_all_holdout_lines_without_target_leakage(
    spark, awkward_dir, tmp_path
):
    def is_holdout(line: dict) -> bool:
        return line["profit"] is None or (line["order_date"] or date.max).year >= 2024

    lines = [
        line | {"profit": None} if is_holdout(line) else line
        for line in build_edge_case_tables()["order_lines"]
    ]
    scored, scored_without_profit = run_concurrently(
        lambda data_dir: jobs.loss_line_classifier(spark, data_dir)
        .drop("is_loss")
        .collect(),
        awkward_dir,
        write_tables(tmp_path, order_lines=lines),
    )
    assert len(scored) == sum(map(is_holdout, lines)) and all(
        0 <= row.loss_probability <= 1 for row in scored
    )
    assert_same_rows(scored, scored_without_profit)


def test_returns_no_forecasts_when_all_order_dates_are_null(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        sales_data=[make_sale(order_date=None)],
        order_lines=[make_order_line(order_date=None)],
    )
    row_counts = run_concurrently(
        lambda job: len(job(spark, data_dir).collect()),
        jobs.forecast_trend,
        jobs.forecast_daily_sales,
        jobs.forecast_by_region_category,
        jobs.forecast_accuracy,
        jobs.forecast_reconciled,
        jobs.forecast_product_demand,
        jobs.product_arima_fit,
        jobs.global_demand_model,
    )
    assert not any(row_counts)
    assert jobs.loss_line_classifier(
        spark, data_dir
    ).first().loss_probability == pytest.approx(0.5)
