"""Tests for auto-ARIMA on synthetic series with known future values or coefficients."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tallyloom.forecasting.arima import (
    fit_airline,
    fit_candidates,
    fit_models,
    forecast,
)
from tallyloom.forecasting.backtest import summarize_accuracy, backtest
from tallyloom.forecasting.trend_and_season import with_trend_and_season
from tallyloom.sources.scratch import materialize
from tests.building import make_inferred_df, month
from tests.comparing import assert_same_rows

SEASONAL_PATTERN = np.array([-30, -40, -10, 0, 5, 10, -5, 0, 15, 10, 60, 90.0])
MONTHS = np.arange(78)
NOISELESS_SERIES = {
    "constant": 500 + 0.0 * MONTHS,
    "line": 500 + 7.0 * MONTHS,
    "pattern": 500 + SEASONAL_PATTERN[MONTHS % 12],
    "line plus pattern": 100 + 20 * MONTHS + SEASONAL_PATTERN[MONTHS % 12],
    "falling line plus pattern": 900 - 10 * MONTHS + SEASONAL_PATTERN[MONTHS % 12],
}


def simulate_series(
    num_months: int, ar: float = 0, ma: float = 0, seed: int = 1
) -> np.ndarray:
    noise = np.random.default_rng(seed).normal(0, 10, num_months)
    values = np.zeros(num_months)
    for t in range(1, num_months):
        values[t] = ar * values[t - 1] + noise[t] + ma * noise[t - 1]
    return 1000 + values


SERIES = {
    **{name: values[:60] for name, values in NOISELESS_SERIES.items()},
    **{
        f"{num_months} months": simulate_series(num_months)
        for num_months in (1, 2, 5, 6, 13, 24, 25)
    },
    "zeros": np.zeros(40),
    "one sale": np.eye(30)[0],
    "a stray sale long ago": np.concatenate(
        [[50.0], np.zeros(3000), simulate_series(30)]
    ),
    "returns": -simulate_series(30),
    "autoregressive": simulate_series(360, ar=0.5),
    "moving average": simulate_series(360, ma=0.7),
    "random walk": simulate_series(360, ar=1),
}


def make_series_df(spark, series: dict):
    rows = [
        {"name": name, "month_start": month(i), "total_sales": float(value)}
        for name, values in series.items()
        for i, value in enumerate(values)
    ]
    return make_inferred_df(spark, rows[::-1])


@pytest.fixture(scope="module")
def candidates(spark):
    return materialize(fit_candidates(make_series_df(spark, SERIES), ["name"]))


@pytest.fixture(scope="module")
def forecasts(candidates) -> dict[str, list]:
    rows_by_name = defaultdict(list)
    for row in (
        forecast(candidates.where("aicc_rank = 1"), ["name"], horizon=18)
        .orderBy("horizon_step")
        .collect()
    ):
        rows_by_name[row.name].append(row)
    return rows_by_name


@pytest.mark.parametrize("name", NOISELESS_SERIES)
def test_forecasts_noiseless_series_exactly(forecasts, name):
    assert [row.forecast_value for row in forecasts[name]] == pytest.approx(
        NOISELESS_SERIES[name][60:], rel=1e-6
    )


@pytest.mark.parametrize("name", SERIES)
def test_forecasts_are_finite_with_non_decreasing_interval_widths(forecasts, name):
    rows = forecasts[name]
    num_months = len(SERIES[name])
    assert [row.forecast_month for row in rows] == [
        month(num_months + step) for step in range(18)
    ]
    assert np.isfinite([row.forecast_value for row in rows]).all()
    if num_months >= 6:
        assert all(
            row.interval_lower <= row.forecast_value <= row.interval_upper
            for row in rows
        )
        assert all(
            0 <= previous.standard_error <= current.standard_error
            for previous, current in pairwise(rows)
        )


@pytest.mark.parametrize(
    ("ar", "ma", "orders"),
    [(0.5, 0, (1, 0, 0)), (0, 0.7, (0, 0, 1)), (1, 0, (0, 1, 0))],
)
def test_recovers_orders_for_most_samples_and_coefficients_on_average(
    spark, ar, ma, orders
):
    samples = {str(seed): simulate_series(240, ar, ma, seed) for seed in range(60)}
    models = fit_models(make_series_df(spark, samples), ["name"]).toPandas()
    matches = models[(models[["p", "d", "q"]] == orders).all(axis=1)]
    assert len(matches) > len(samples) / 2
    assert ((matches.ar1 + matches.d).mean(), matches.ma1.mean()) == pytest.approx(
        (ar, ma), abs=0.05
    )
    assert matches.residual_sd.mean() == pytest.approx(10, rel=0.05)


def test_candidate_log_likelihood_matches_grid_search(spark, candidates):
    decomposed_df = with_trend_and_season(
        make_series_df(spark, {"": SERIES["autoregressive"]}), ["name"], "total_sales"
    )
    deviations = [0, 0, *decomposed_df.orderBy("month_start").toPandas().deviation]
    for model in candidates.where(
        "name = 'autoregressive' AND seasonal_q = 0"
    ).collect():
        is_fitted = (model.p > 0, model.p > 1, model.q > 0, model.q > 1)
        ar1, ar2, ma1, ma2 = np.meshgrid(
            *(np.linspace(-0.5, 0.5, 101) if is_free else 0 for is_free in is_fitted)
        )
        errors = [0 * ar1, 0 * ar1]
        for lag2, lag1, current in zip(deviations, deviations[1:], deviations[2:]):
            errors.append(
                current - ar1 * lag1 - ar2 * lag2 - ma1 * errors[-1] - ma2 * errors[-2]
            )
        variance = np.square(errors[2:]).mean(axis=0).min()
        assert model.log_likelihood == pytest.approx(
            -360 / 2 * np.log(2 * np.pi * np.e * variance), abs=0.02
        )


def test_candidate_forecasts_match_reference_arima_recursion(candidates):
    models_df = candidates.where("name IN ('moving average', 'random walk')")
    forecast_df = forecast(models_df, ["name", "model_form", "horizon_step"])
    forecast_values = {row[:3]: row.forecast_value for row in forecast_df.collect()}
    for model in models_df.collect():
        deviations = model.recent_deviations[::-1]
        errors = model.recent_errors[::-1]
        for step in range(1, 7):
            history = np.diff(deviations, model.d)
            predicted = (
                model.ar1 * history[-1]
                + model.ar2 * history[-2]
                + model.ma1 * errors[-1]
                + model.ma2 * errors[-2]
            )
            predicted += model.seasonal_ma * (
                errors[-12] + model.ma1 * errors[-13] + model.ma2 * errors[-14]
            )
            deviations.append(predicted + model.d * deviations[-1])
            errors.append(0)
            level = model.last_trend + model.slope * step + deviations[-1]
            expected = level * model.recent_factors[-step] + model.recent_offsets[-step]
            assert forecast_values[model.name, model.model_form, step] == pytest.approx(
                expected
            )


def test_selects_seasonal_ma_and_higher_order_ar_terms_when_present(spark):
    noise = np.random.default_rng(1).normal(0, 10, 400)
    ar3_values = noise.copy()
    for t in range(3, len(noise)):
        ar3_values[t] -= 0.6 * ar3_values[t - 3]
    series_df = make_series_df(
        spark,
        {"seasonal": 1000 + noise[12:] + 0.7 * noise[:-12], "third": 1000 + ar3_values},
    )
    seasonal_model, ar3_model = (
        fit_models(series_df, ["name"], max_order=3).orderBy("name").collect()
    )
    assert (
        seasonal_model.seasonal_ma == pytest.approx(0.7, abs=0.1)
        and "(0,0,1)[12]" in seasonal_model.model_form
    )
    assert (ar3_model.p, ar3_model.q, ar3_model.ar3) == (
        3,
        0,
        pytest.approx(-0.6, abs=0.1),
    )


def test_all_candidates_are_listed_and_converge_unless_history_is_too_short(candidates):
    assert {row["count"] for row in candidates.groupBy("name").count().collect()} == {
        12
    }
    assert all(
        row.converged or row.ruled_out_by == "too_few_months"
        for row in candidates.collect()
    )
    fitted_df = candidates.where(
        "name = '6 months' AND log_likelihood IS NOT NULL"
    ).select("p", "q", "seasonal_q")
    assert_same_rows(fitted_df, [(0, 0, 0), (1, 0, 0), (0, 1, 0)])


def test_residual_sd_is_in_original_units(spark):
    values = (simulate_series(60, ar=0.7) + 30 * MONTHS[:60]) * (
        1 + SEASONAL_PATTERN[MONTHS[:60] % 12] / 100
    )
    series_df = make_series_df(spark, {"": values})
    model = (
        fit_candidates(series_df, ["name"])
        .where("p = 1 AND q = 0 AND seasonal_q = 0")
        .first()
    )
    decomposed = (
        with_trend_and_season(series_df, ["name"], "total_sales")
        .orderBy("month_start")
        .toPandas()
    )
    lag1 = decomposed.deviation.shift(fill_value=0)
    predicted = (
        lag1 + model.ar1 * decomposed.deviation.diff().shift().fillna(0)
        if model.d
        else model.ar1 * lag1
    )
    errors = (values - (decomposed.trend + predicted) * decomposed.season_factor)[
        model.d :
    ]
    assert "multiplicative" in model.model_form
    assert model.residual_sd == pytest.approx(
        np.sqrt((errors**2).sum() / (60 - model.shape_parameters - 1))
    )


def test_model_fit_is_independent_of_other_series(spark, candidates):
    single_model_df = fit_models(
        make_series_df(spark, {"returns": SERIES["returns"]}), ["name"]
    )
    assert_same_rows(
        forecast(single_model_df),
        forecast(candidates.where("name = 'returns' AND aicc_rank = 1")),
    )


@pytest.mark.parametrize("settings", [{"horizon": 0}, {"confidence_level": 1.0}])
def test_rejects_invalid_forecast_settings(candidates, settings):
    with pytest.raises(ValueError):
        forecast(candidates, **settings)


def airline_model_residuals(values: np.ndarray, ma, seasonal_ma) -> np.ndarray:
    errors = 13 * [0 * ma]
    for diff in np.diff(values[12:] - values[:-12]):
        errors.append(
            diff
            - ma * errors[-1]
            - seasonal_ma * errors[-12]
            - ma * seasonal_ma * errors[-13]
        )
    return np.array(errors)


def test_airline_model_fits_as_well_as_grid_search(spark):
    rng = np.random.default_rng(3)
    series = {
        str(i): rng.poisson(10 ** rng.uniform(-1.5, 2), rng.integers(26, 70))
        for i in range(150)
    }
    series |= {"too short": np.ones(25), "exact": NOISELESS_SERIES["line plus pattern"]}
    fits = {
        row.name: row
        for row in fit_airline(
            make_series_df(spark, series), ["name"], "total_sales"
        ).collect()
    }
    assert fits.keys() == series.keys() - {"too short"}
    assert (fits["exact"].ma, fits["exact"].seasonal_ma) == (0, 0)
    grid = np.meshgrid(*2 * [np.linspace(-0.99, 0.99, 100)])
    for name, fit in fits.items():
        errors = airline_model_residuals(
            np.append(series[name], fit.next_value), fit.ma, fit.seasonal_ma
        )
        assert errors[-1] == pytest.approx(
            0, abs=1e-6
        ) and fit.squared_error == pytest.approx((errors**2).sum())
        assert (
            fit.squared_error
            <= 1.01
            * (airline_model_residuals(series[name], *grid) ** 2).sum(axis=0).min()
        )


def test_backtest_does_not_leak_future_data(spark):
    original = simulate_series(40)
    shifted = np.append(original[:34], original[34:] + 500)
    backtest_df = materialize(
        backtest(
            make_series_df(spark, {"calm": original, "shocked": shifted}), ["name"]
        )
    )
    assert {row.origin_month for row in backtest_df.collect()} == {month(27), month(33)}
    forecast_columns = ("forecast_month", "forecast_value", "interval_upper")
    assert_same_rows(
        *(
            backtest_df.where(f"name = '{name}'").select(*forecast_columns)
            for name in ("calm", "shocked")
        )
    )

    rows = backtest_df.where("name = 'shocked'").toPandas()
    summary_df = summarize_accuracy(backtest_df, ["name"]).where("name = 'shocked'")
    error = rows.forecast_value - rows.actual_sales
    baseline_error = shifted[16:28] - shifted[28:]
    expected = (
        12,
        error.abs().mean(),
        np.abs(baseline_error).mean(),
        error.mean(),
        rows.covered.mean(),
    )
    assert summary_df.first()[1:6] == pytest.approx(expected)
