"""Rolling-origin backtesting of monthly forecasts against historical sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.forecasting.arima import fit_models, forecast
from tallyloom.forecasting.intervals import HORIZON_MONTHS
from tallyloom.operators.series import monthly_window


def backtest(
    series: DataFrame,
    keys: Sequence[str],
    months_back: Sequence[int] = (6, 12, 18),
    horizon: int = HORIZON_MONTHS,
    min_months: int = 24,
) -> DataFrame:
    """Forecast from past origin months and join the results to actual sales and a prior-year baseline.

    Each (series, origin) pair is treated as a separate series, so all models are trained in one pass.
    """
    origins = F.array(*(F.add_months("last_month", -months) for months in months_back))
    fold_keys = (*keys, "origin_month")
    training_series = (
        series.withColumn(
            "last_month", F.max("month_start").over(Window.partitionBy(*keys))
        )
        .withColumn("origin_month", F.explode(origins))
        .filter("month_start <= origin_month")
        .select(*fold_keys, "month_start", "total_sales")
    )
    models = fit_models(training_series, fold_keys).filter(
        F.col("series_months") >= min_months
    )
    actuals = series.select(
        *keys,
        F.col("month_start").alias("forecast_month"),
        F.col("total_sales").alias("actual_sales"),
        F.lag("total_sales", 12).over(monthly_window(keys)).alias("baseline_sales"),
    )
    return (
        forecast(models, fold_keys, horizon)
        .join(actuals, [*keys, "forecast_month"])
        .select(
            *fold_keys,
            "horizon_step",
            "forecast_month",
            "actual_sales",
            "baseline_sales",
            "forecast_value",
            "interval_lower",
            "interval_upper",
            F.expr("actual_sales BETWEEN interval_lower AND interval_upper AS covered"),
        )
    )


def summarize_accuracy(backtest_results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``backtest`` results per series into model and baseline MAE, bias and interval coverage."""
    error = F.col("forecast_value") - F.col("actual_sales")
    baseline_error = F.col("baseline_sales") - F.col("actual_sales")
    return (
        backtest_results.groupBy(*keys)
        .agg(
            F.count("*").alias("forecast_count"),
            F.avg(F.abs(error)).alias("mean_absolute_error"),
            F.avg(F.abs(baseline_error)).alias("baseline_absolute_error"),
            F.avg(error).alias("bias"),
            F.avg(F.col("covered").cast("int")).alias("coverage"),
        )
        .withColumn(
            "beats_baseline", F.expr("mean_absolute_error < baseline_absolute_error")
        )
    )
