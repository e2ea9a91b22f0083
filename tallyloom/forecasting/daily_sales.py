"""Forecast daily sales as local trend * weekday factor * month factor, using window functions.

Historical and future days are rows of the same series. ``step`` is the offset in days from the last order
date, and ``sales`` is null for future dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.forecasting.intervals import (
    CONFIDENCE_LEVEL,
    horizon_steps,
    tail_probabilities,
)
from tallyloom.functions.measures import money_sum
from tallyloom.operators.series import daily_series

HORIZON_DAYS = 28

# Minimum days of history required for each model component.
_WEEKLY_SEASONALITY_MIN_DAYS = 14
_INTERVAL_MIN_DAYS = 28
_YEARLY_SEASONALITY_MIN_DAYS = 730

# Half-life of the trend weights in days, with and without yearly seasonality respectively.
_LONG_HALF_LIFE = 270
_SHORT_HALF_LIFE = 28

_DAYS_IN_52_WEEKS = 364


def _estimate_or_default(min_days: int, estimate: Column, default: float) -> Column:
    return F.coalesce(F.when(F.col("history") >= min_days, estimate), F.lit(default))


def _build_date_spine(sales: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    window = Window.partitionBy(*keys)
    no_offset = F.array(F.lit(0))
    offsets = F.when(
        F.expr("order_date = last_day"), F.concat(no_offset, horizon_steps(horizon))
    ).otherwise(no_offset)
    return (
        daily_series(sales, keys, sales=money_sum("sales"))
        .withColumns(
            {
                "last_day": F.max("order_date").over(window),
                "history": F.count("*").over(window),
            }
        )
        .withColumn("ahead", F.explode(offsets))
        .selectExpr(
            *keys,
            "history",
            "order_date + ahead AS day",
            "datediff(order_date, last_day) + ahead AS step",
            "IF(ahead = 0, sales, NULL) AS sales",
        )
    )


def _with_seasonal_factors(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``factor``, the combined weekday and calendar month multiplier relative to an average day."""
    window = Window.partitionBy(*keys)
    by_weekday = Window.partitionBy(*keys, F.weekday("day"))
    by_month = Window.partitionBy(*keys, F.month("day"))
    half_year = _DAYS_IN_52_WEEKS // 2
    centered_window = window.orderBy("day").rowsBetween(-half_year, half_year - 1)
    sales = F.expr("IF(sales < 0, 0D, sales)")
    weekday_factor = F.try_divide(
        F.avg(sales).over(by_weekday), F.avg(sales).over(window)
    )
    moving_avg = F.when(
        F.count(sales).over(centered_window) == _DAYS_IN_52_WEEKS,
        F.avg(sales).over(centered_window),
    )
    month_factor = F.try_divide(
        F.sum(F.when(F.isnotnull("ordinary"), sales)).over(by_month),
        F.expr("sum(ordinary * weekday_factor)").over(by_month),
    )
    return (
        series.withColumn(
            "weekday_factor",
            _estimate_or_default(_WEEKLY_SEASONALITY_MIN_DAYS, weekday_factor, 1.0),
        )
        .withColumn("ordinary", moving_avg)
        .withColumn(
            "factor",
            F.col("weekday_factor")
            * _estimate_or_default(_YEARLY_SEASONALITY_MIN_DAYS, month_factor, 1.0),
        )
    )


def _with_fitted_values(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``fit``, the seasonal factor times an exponentially weighted linear trend of seasonally adjusted sales."""
    window = Window.partitionBy(*keys)
    step = F.col("step")
    weight = F.col("weight")
    half_life = F.when(
        F.col("history") >= _YEARLY_SEASONALITY_MIN_DAYS, _LONG_HALF_LIFE
    ).otherwise(_SHORT_HALF_LIFE)
    total_weight = F.sum(weight * F.col("factor")).over(window)
    terms = {
        "mean": "sales",
        "centre": "factor * step",
        "square": "factor * step * step",
        "product": "sales * step",
    }
    weighted_sums = {
        name: F.sum(weight * F.expr(term)).over(window) for name, term in terms.items()
    }
    moments = {
        name: F.try_divide(weighted_sum, total_weight)
        for name, weighted_sum in weighted_sums.items()
    }
    slope = F.expr("try_divide(product - centre * mean, square - centre * centre)")
    return (
        series.withColumn("weight", F.when(step <= 0, F.pow(2, step / half_life)))
        .withColumns(moments)
        .withColumn(
            "slope", _estimate_or_default(_YEARLY_SEASONALITY_MIN_DAYS, slope, 0.0)
        )
        .withColumn(
            "fit", F.expr("coalesce(factor * (mean + slope * (step - centre)), 0D)")
        )
    )


def forecast_daily(
    sales: DataFrame,
    keys: Sequence[str] = (),
    horizon: int = HORIZON_DAYS,
    confidence_level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Forecast sales for each of the ``horizon`` days after the last order, in total or grouped by ``keys``.

    Promotions and closures skew the errors, so the prediction interval uses empirical quantiles of the
    last year's errors, which are assumed to scale with the square root of expected sales.
    """
    recent_error = F.when(
        F.col("step") > -_DAYS_IN_52_WEEKS,
        F.expr("try_divide(sales - fit, sqrt(abs(fit)))"),
    )
    error_quantiles = F.percentile(
        recent_error, tail_probabilities(confidence_level)
    ).over(Window.partitionBy(*keys))
    has_interval = F.col("history") >= _INTERVAL_MIN_DAYS
    fitted = _with_fitted_values(
        _with_seasonal_factors(_build_date_spine(sales, keys, horizon), keys), keys
    )
    return (
        fitted.withColumn("reach", error_quantiles)
        .filter("step > 0")
        .select(
            *keys,
            F.col("day").alias("forecast_date"),
            F.col("step").alias("horizon_step"),
            F.col("fit").alias("forecast_value"),
            F.when(
                has_interval, F.expr("fit + least(reach[0], 0D) * sqrt(abs(fit))")
            ).alias("interval_lower"),
            F.when(
                has_interval, F.expr("fit + greatest(reach[1], 0D) * sqrt(abs(fit))")
            ).alias("interval_upper"),
        )
    )
