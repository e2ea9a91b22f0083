"""Tests for forecast decomposition on synthetic series with a known spike or level shift, and on typical sales data."""

import numpy as np

from tallyloom.forecasting.explanation import COMPONENTS, forecast_with_components
from tallyloom.plans.forecasts.jobs import forecast_explained
from tests.test_arima import NOISELESS_SERIES, SERIES, make_series_df

PLAIN = NOISELESS_SERIES["line plus pattern"][:54] + 500
MONTHS = np.arange(54)
EVENTS = {
    **{
        f"spike {index} {size}": ("spike", size * (MONTHS == index))
        for index in (0, 20, 47)
        for size in (-550, 2000)
    },
    **{
        f"step {index} {size}": ("level_shift", size * (MONTHS >= index))
        for index in (12, 25, 36)
        for size in (-550, 900)
    },
}


def assert_components_sum_to_total(rows) -> None:
    assert np.allclose(
        rows[[*COMPONENTS, "remainder"]].sum(axis=1),
        rows.total_sales.fillna(rows.forecast_value),
        atol=1e-4,
    )
    forecasts = rows[rows.kind == "forecast"]
    assert (
        len(forecasts) == 6
        and (forecasts.spike == 0).all()
        and (forecasts.level_shift == rows.level_shift.iloc[-7]).all()
    )
    assert forecasts.forecast_value.between(
        forecasts.interval_lower, forecasts.interval_upper
    ).all()
    assert rows.forecast_value.count() == 6 and forecasts.total_sales.isna().all()


def test_decomposes_all_series_and_extrapolates_level_shifts_but_not_spikes(spark):
    series = {
        name: (PLAIN + effect)[:48] for name, (_, effect) in EVENTS.items()
    } | SERIES
    decomposed = (
        forecast_with_components(make_series_df(spark, series), ["name"])
        .toPandas()
        .sort_values("month_start")
    )
    assert decomposed.name.nunique() == len(series)
    for name, rows in decomposed.groupby("name"):
        assert_components_sum_to_total(rows)
        if name in EVENTS:
            component, effect = EVENTS[name]
            assert np.allclose(rows[component], effect) and np.allclose(
                rows.forecast_value[48:], (PLAIN + effect)[48:]
            )


def test_dense_series_have_small_residuals_and_forecasts_near_prior_year(
    spark, large_dir
):
    decomposed = (
        forecast_explained(spark, large_dir).toPandas().sort_values("month_start")
    )
    by_series = decomposed.groupby(["region", "category"])
    decomposed["year_before"] = by_series.total_sales.shift(12)
    dense_series = decomposed[
        by_series.total_sales.transform(lambda sales: (sales > 0).sum()) == 60
    ]
    actuals = dense_series[dense_series.kind == "actual"]
    forecasts = dense_series[dense_series.kind == "forecast"]
    assert len(forecasts) >= 60
    assert (
        actuals.remainder.abs() + actuals.spike.abs()
    ).sum() <= 0.3 * actuals.total_sales.sum()
    assert (
        forecasts.forecast_value - forecasts.year_before
    ).abs().sum() <= 0.3 * forecasts.year_before.sum()
