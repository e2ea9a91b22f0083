"""Automatic ARIMA for many monthly series at once.

A model is a trend and a yearly season with ARIMA(p,d,q) deviations from them. As in Hyndman and
Khandakar (J. Stat. Software 27(3), 2008), a KPSS test sets d, and the p, q and seasonal term with the lowest
AICc win. Every candidate of every series is a row of its own, and a model is a row of plain numbers from
which built-in functions compute the forecast. Series come from ``operators.series.monthly_series``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.forecasting.intervals import (
    CONFIDENCE_LEVEL,
    HORIZON_MONTHS,
    horizon_steps,
    z_score,
)
from tallyloom.forecasting.least_squares import (
    SEASONAL_PERIOD,
    fit_arma,
    coefficient_names,
)
from tallyloom.forecasting.trend_and_season import with_trend_and_season
from tallyloom.functions.arrays import collect_in_order, dot
from tallyloom.functions.numbers import finite
from tallyloom.operators.series import monthly_window

# Every p and q that add up to no more than this is tried, with and without a seasonal moving average.
MAX_ORDER = 2

# A candidate is fitted if the series has so many months for each coefficient, and for a seasonal one.
MIN_MONTHS_PER_COEFFICIENT = 6
SEASONAL_MIN_MONTHS = 3 * SEASONAL_PERIOD

# What a model row keeps, beside its coefficients, to continue its series. Arrays run newest first.
STATE_COLUMNS = (
    "shape_parameters",
    "adjusted_sd",
    "last_month",
    "last_trend",
    "recent_factors",
    "recent_offsets",
    "recent_deviations",
    "recent_errors",
    "on_deviations",
    "on_errors",
    "weighted_months",
)

# The 1% critical value of the KPSS test for stationarity around a trend.
_KPSS_CRITICAL_VALUE = 0.216

_AIRLINE_MIN_MONTHS = 2 * SEASONAL_PERIOD + 2


def _collect_latest(value: str, count: int) -> Column:
    """The aggregate array of a series' last ``count`` values, newest first."""
    return F.slice(F.reverse(collect_in_order(value, "month_start")), 1, count)


def _collect_stationary_series(
    series: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Each series' trend and season, the order ``d``, and the ``stationary`` deviations that remain."""
    in_order = monthly_window(keys)
    deviation = F.col("deviation")
    months = F.count("deviation")
    before = [
        F.coalesce(F.lag(deviation, lag).over(in_order), F.lit(0.0)) for lag in (1, 2)
    ]
    # Bartlett's estimate of the long-run variance, from two lags.
    neighbours = (4 * before[0] + 2 * before[1]) / 3
    wanders = F.expr("sum(drifted * drifted)") > _KPSS_CRITICAL_VALUE * months * F.sum(
        "long_run_variance"
    )
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    missing = F.lit(float("nan"))
    has_factors = F.expr("any(season_factor != 1)")
    has_offsets = F.expr("any(season_offset != 0)")
    return (
        with_trend_and_season(series, keys, value)
        .withColumns(
            {
                "level": F.coalesce(deviation, missing),
                "change": F.coalesce(
                    deviation - F.last(deviation, ignorenulls=True).over(earlier),
                    missing,
                ),
                "last_seen": F.coalesce(
                    F.last(deviation, ignorenulls=True).over(in_order), F.lit(0.0)
                ),
                "drifted": F.when(
                    deviation.isNotNull(), F.sum(deviation).over(in_order)
                ),
                "long_run_variance": deviation * (deviation + neighbours),
            }
        )
        .groupBy(*keys)
        .agg(
            F.count("*").cast("int").alias("series_months"),
            months.alias("weighted_months"),
            F.max("month_start").alias("last_month"),
            F.avg(F.pow(value, 2)).alias("mean_square"),
            F.max("shape_parameters").alias("shape_parameters"),
            F.max("slope").alias("slope"),
            F.max_by("trend", "month_start").alias("last_trend"),
            F.when(has_factors, "multiplicative")
            .when(has_offsets, "additive")
            .alias("season"),
            F.reverse(collect_in_order("season_factor", "month_start")).alias(
                "factors"
            ),
            _collect_latest("season_offset", SEASONAL_PERIOD).alias("recent_offsets"),
            _collect_latest("last_seen", SEASONAL_PERIOD).alias("recent_deviations"),
            ((months >= SEASONAL_PERIOD) & wanders).cast("int").alias("d"),
            collect_in_order("level", "month_start").alias("deviations"),
            collect_in_order("change", "month_start").alias("changes"),
        )
        .filter("weighted_months > 0")
        .selectExpr(
            "*",
            "IF(d = 1, changes, deviations) AS stationary",
            "weighted_months - d AS fitted_months",
        )
    )


def _with_fit_metrics(fits: DataFrame) -> DataFrame:
    """Add each fit's ``residual_sd``, Gaussian ``log_likelihood``, ``aicc`` and readable ``model_form``.

    ``residual_sd`` is in the units of the series, and ``adjusted_sd`` in those of a month whose season factor is 1.
    """
    # An exact fit would have an infinite likelihood; the floor lets the plainest exact fit win.
    log_likelihood = "-fitted_months / 2 * (ln(2 * pi() * greatest(variance, 1e-18 * mean_square, 1e-300)) + 1)"
    in_units = F.zip_with("errors", "factors", lambda error, factor: error * factor)

    def deviation_from(squares: Column | str) -> Column:
        return finite(
            F.sqrt(
                F.try_divide(
                    squares, F.expr("weighted_months - shape_parameters - terms")
                )
            )
        )

    return (
        fits.withColumn("variance", F.expr("squared_error / fitted_months"))
        .withColumns(
            {
                "residual_sd": deviation_from(dot(in_units, in_units)),
                "adjusted_sd": deviation_from("squared_error"),
                "log_likelihood": finite(F.expr(log_likelihood)),
            }
        )
        .selectExpr(
            "*",
            "2 * (terms + 1) * try_divide(fitted_months, greatest(fitted_months - terms - 2, 0)) AS penalty",
            "penalty - 2 * log_likelihood AS aicc",
            "format_string('ARIMA(%d,%d,%d)%s', p, d, q, repeat('(0,0,1)[12]', seasonal_q)) AS orders",
            "concat_ws(' + ', orders, IF(slope != 0, 'trend', NULL), season || ' season') AS model_form",
        )
    )


def _with_state(fits: DataFrame, order: int) -> DataFrame:
    """Add the recent past, and the weights by which each month follows from it."""

    def term(kind: str, lag: int, at_lag_0: int) -> str:
        return (
            f"{kind}{lag}" if 0 < lag <= order else f"({at_lag_0 if lag == 0 else 0}D)"
        )

    on_deviations = (
        f"{term('ar', lag, -1)} - d * {term('ar', lag - 1, -1)}"
        for lag in range(1, order + 2)
    )
    lags = range(1, SEASONAL_PERIOD + order + 1)
    on_errors = (
        f"{term('ma', lag, 1)} + seasonal_ma * {term('ma', lag - SEASONAL_PERIOD, 1)}"
        for lag in lags
    )
    return fits.selectExpr(
        "*",
        f"array({', '.join(on_deviations)}) AS on_deviations",
        f"array({', '.join(on_errors)}) AS on_errors",
        f"slice(errors, 1, {len(lags)}) AS recent_errors",
        f"slice(factors, 1, {SEASONAL_PERIOD}) AS recent_factors",
    )


def fit_candidates(
    series: DataFrame,
    keys: Sequence[str],
    value: str = "total_sales",
    max_order: int = MAX_ORDER,
) -> DataFrame:
    """Every candidate model of every series, with coefficients, likelihood, AICc and ``aicc_rank``.

    One that is ``ruled_out_by`` 'too_few_months' is not fitted. 'season_echo' rules out a negative seasonal term,
    which taking out the yearly pattern leaves in any series. ARIMA(0,d,0) is never ruled out and wins wherever the
    others cannot be scored, so no series is too short or too odd to get a model. Null values have no weight.
    """
    if not 1 <= max_order < SEASONAL_PERIOD:
        raise ValueError(
            f"max_order must be from 1 to {SEASONAL_PERIOD - 1}, not {max_order}"
        )
    lags = range(1, max_order + 1)
    is_long_enough = F.col("fitted_months") >= F.col("months_needed")
    wanted = [
        *(F.col(order) >= lag for order in "pq" for lag in lags),
        F.col("seasonal_q") > 0,
    ]
    is_echo = F.expr("seasonal_ma < 0 AND season IS NOT NULL")
    fits = (
        _collect_stationary_series(series, keys, value)
        .withColumn("p", F.explode(F.sequence(F.lit(0), F.lit(max_order))))
        .withColumn("q", F.explode(F.sequence(F.lit(0), max_order - F.col("p"))))
        .withColumn("seasonal_q", F.explode(F.lit([0, 1])))
        .selectExpr(
            "*",
            "p + q + seasonal_q AS terms",
            f"greatest({MIN_MONTHS_PER_COEFFICIENT} * terms, {SEASONAL_MIN_MONTHS} * seasonal_q) AS months_needed",
        )
        .withColumn(
            "fit",
            fit_arma(F.col("stationary"), [is_long_enough & term for term in wanted]),
        )
        .select("*", "fit.*")
        .withColumn(
            "ruled_out_by",
            F.when(~is_long_enough, "too_few_months").when(is_echo, "season_echo"),
        )
    )
    figures = (
        *coefficient_names(max_order),
        "residual_sd",
        "log_likelihood",
        "aicc",
        "converged",
    )
    preference = (
        F.isnotnull("ruled_out_by"),
        F.asc_nulls_last("aicc"),
        F.expr("p + q + seasonal_q"),
        "seasonal_q",
        "q",
    )
    return (
        _with_state(_with_fit_metrics(fits), max_order)
        .select(
            *keys,
            *("series_months", "model_form", "p", "d", "q", "seasonal_q", "slope"),
            *(F.when(is_long_enough, F.col(name)).alias(name) for name in figures),
            "ruled_out_by",
            *STATE_COLUMNS,
        )
        .withColumn(
            "aicc_rank",
            F.row_number().over(Window.partitionBy(*keys).orderBy(*preference)),
        )
    )


def search_orders(
    series: DataFrame,
    keys: Sequence[str],
    value: str = "total_sales",
    max_order: int = MAX_ORDER,
) -> DataFrame:
    """A report of every series' candidates and of which one ``is_chosen``."""
    candidates = fit_candidates(series, keys, value, max_order)
    return candidates.drop(*STATE_COLUMNS).selectExpr("*", "aicc_rank = 1 AS is_chosen")


def fit_models(
    series: DataFrame,
    keys: Sequence[str],
    value: str = "total_sales",
    max_order: int = MAX_ORDER,
) -> DataFrame:
    """The best candidate of each series: one row that holds all that ``forecast`` needs."""
    return (
        fit_candidates(series, keys, value, max_order)
        .filter("aicc_rank = 1")
        .drop("aicc_rank", "ruled_out_by")
    )


def _forecast_deviations(deviations: Column, errors: Column, steps: Column) -> Column:
    """The deviations that follow the given ones and their errors if no new error occurs, oldest first."""

    def prepend_next(path: Column, step: Column) -> Column:
        following = dot(F.col("on_deviations"), path) + dot(
            F.slice("on_errors", step, 2 * SEASONAL_PERIOD), errors
        )
        return F.concat(F.array(following), path)

    return F.reverse(
        F.slice(F.aggregate(steps, deviations, prepend_next), 1, F.size(steps))
    )


def _seasonal_effect(recent: str, step: Column, neutral: float) -> Column:
    """The seasonal effect of a future month: that of the same calendar month in the series' last year."""
    return F.coalesce(
        F.get(recent, F.pmod(-step, F.lit(SEASONAL_PERIOD))), F.lit(neutral)
    )


def _standard_error(step: Column) -> Column:
    """The echoes of the errors up to a step and the doubt about trend and season, in sales units."""
    echoes = F.slice("echoes", 1, step)
    spread = F.sqrt(dot(echoes, echoes) + F.expr("shape_parameters / weighted_months"))
    return _seasonal_effect("recent_factors", step, 1.0) * F.col("adjusted_sd") * spread


def forecast(
    models: DataFrame,
    keep: Sequence[str] = (),
    horizon: int = HORIZON_MONTHS,
    confidence_level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """``horizon`` months after each model's last, with prediction intervals and the columns in ``keep``.

    The standard error allows for the estimated trend and season. It never falls as the step grows,
    also where a quiet month of a multiplicative season follows a busy one.
    """
    steps = horizon_steps(horizon)
    step = F.col("horizon_step")
    one_error = F.array(F.lit(1.0))
    level = F.expr(
        "last_trend + slope * horizon_step + element_at(ahead, horizon_step)"
    )
    value = level * _seasonal_effect("recent_factors", step, 1.0) + _seasonal_effect(
        "recent_offsets", step, 0.0
    )
    error = F.array_max(F.slice("errors", 1, step))
    reach = z_score(confidence_level) * error
    return (
        models.withColumn(
            "ahead",
            _forecast_deviations(
                F.col("recent_deviations"), F.col("recent_errors"), steps
            ),
        )
        # How much of one error is still felt in each later month.
        .withColumn(
            "echoes",
            F.concat(one_error, _forecast_deviations(one_error, one_error, steps)),
        )
        .withColumn("errors", F.transform(steps, _standard_error))
        .withColumn("horizon_step", F.explode(steps))
        .select(
            *keep,
            F.add_months("last_month", step).alias("forecast_month"),
            step,
            value.alias("forecast_value"),
            error.alias("standard_error"),
            F.lit(float(confidence_level)).alias("confidence_level"),
            (value - reach).alias("interval_lower"),
            (value + reach).alias("interval_upper"),
        )
    )


def fit_airline(series: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """ARIMA(0,1,1)(0,1,1)[12] for every series of 26 months or more, with its one-step ``next_value``."""
    before = {
        lag: F.lag("y", lag).over(monthly_window(keys))
        for lag in (1, SEASONAL_PERIOD, SEASONAL_PERIOD + 1)
    }
    free_terms = [F.lit(term != "ar1") for term in coefficient_names(1)]
    from_values = F.expr("recent[0] + recent[11] - recent[12]")
    from_errors = F.expr(
        "ma1 * errors[0] + seasonal_ma * (errors[11] + ma1 * errors[12])"
    )
    return (
        series.withColumn("y", F.col(value).cast("double"))
        .withColumn(
            "differenced",
            F.col("y")
            - before[1]
            - before[SEASONAL_PERIOD]
            + before[SEASONAL_PERIOD + 1],
        )
        .groupBy(*keys)
        .agg(
            F.count("*").cast("int").alias("series_months"),
            _collect_latest("y", SEASONAL_PERIOD + 1).alias("recent"),
            collect_in_order("differenced", "month_start").alias("stationary"),
        )
        .filter(F.col("series_months") >= _AIRLINE_MIN_MONTHS)
        .withColumn(
            "fit", fit_arma(F.col("stationary"), free_terms, scan_moving_averages=True)
        )
        .select("*", "fit.*")
        .withColumns({"ma": F.col("ma1"), "next_value": from_values + from_errors})
        .select(
            *keys, "series_months", "ma", "seasonal_ma", "squared_error", "next_value"
        )
    )
