"""Forecast total monthly sales: fit the model stored by the daily run and build its chart data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.forecasting.arima import MAX_ORDER, fit_models
from tallyloom.functions.measures import round_money, money_sum
from tallyloom.operators.series import monthly_series

GAP_FILL_METHODS = ("skip", "zero", "interpolate")

# An isolated month is an outlier if it is more than this many median absolute deviations from the trend.
OUTLIER_THRESHOLD = 3


def _mask_gaps_and_outliers(series: DataFrame) -> DataFrame:
    """Set sales to null for empty months and isolated outliers, such as those caused by a mistyped date.

    The trend slope comes from the median year-over-year change, which is robust to a few outliers.
    """
    global_window = Window.partitionBy()
    month_window = Window.orderBy("month_start")
    sales = F.col("sales")
    slope = F.coalesce(F.median("rise").over(global_window), F.lit(0.0))
    is_isolated = 2 * F.col("company") < F.median(
        F.when(sales.isNotNull(), F.col("company"))
    ).over(global_window)
    is_outlier = F.col("miss") > OUTLIER_THRESHOLD * F.median("miss").over(
        global_window
    )
    return (
        series.withColumn(
            "sales", F.when(F.col("observations") > 0, F.col("total_sales"))
        )
        .withColumns(
            {
                "rise": (sales - F.lag(sales, 12).over(month_window)) / 12,
                "company": F.count(sales).over(month_window.rowsBetween(-6, 6)),
            }
        )
        .withColumn(
            "level",
            sales - slope * F.expr("12 * year(month_start) + month(month_start)"),
        )
        .withColumn(
            "miss", F.abs(F.col("level") - F.median("level").over(global_window))
        )
        .select(
            "month_start",
            F.when(~(is_isolated & is_outlier), sales).alias("total_sales"),
        )
    )


def _interpolate_gaps(series: DataFrame) -> DataFrame:
    """Fill empty months by linear interpolation between the nearest observed months."""
    is_observed = F.col("observations") > 0
    last_known = F.last(
        F.when(is_observed, F.struct("month_start", "total_sales")), ignorenulls=True
    )
    elapsed = F.months_between("month_start", "before.month_start")
    gap = F.months_between("after.month_start", "before.month_start")
    interpolated = (
        F.col("before.total_sales")
        + F.expr("after.total_sales - before.total_sales") * elapsed / gap
    )
    return (
        series.withColumn("before", last_known.over(Window.orderBy("month_start")))
        .withColumn("after", last_known.over(Window.orderBy(F.desc("month_start"))))
        .select(
            "month_start",
            F.when(is_observed, F.col("total_sales"))
            .otherwise(interpolated)
            .alias("total_sales"),
        )
    )


def filter_complete_months(monthly: DataFrame, sales: DataFrame) -> DataFrame:
    """Filter a ``reports.sales_forecast_data`` table to months that end on or before the latest order date."""
    first_incomplete_month = sales.select(
        F.trunc(F.date_add(F.max("order_date"), 1), "month")
    ).scalar()
    return monthly.filter(F.col("month") < first_incomplete_month)


def fit_sales_model(
    monthly: DataFrame, fill_gaps: str = "skip", max_order: int = MAX_ORDER
) -> DataFrame:
    """Fit a model to a ``reports.sales_forecast_data`` table. Return one row, or none if there is no non-null month.

    Missing months keep their position in the series. By default they are excluded from the fit, as are isolated
    outliers. ``fill_gaps='zero'`` treats missing months as zero sales, and 'interpolate' fills them linearly.
    """
    if fill_gaps not in GAP_FILL_METHODS:
        raise ValueError(
            f"fill_gaps must be one of {GAP_FILL_METHODS}, not {fill_gaps!r}"
        )
    dated = monthly.filter("month IS NOT NULL").withColumnRenamed("month", "order_date")
    # Round to cents so floating-point summation order cannot affect the fit.
    series = monthly_series(
        dated, (), total_sales=money_sum("total_sales"), observations=F.count("*")
    )
    if fill_gaps != "zero":
        series = (
            _interpolate_gaps(series)
            if fill_gaps == "interpolate"
            else _mask_gaps_and_outliers(series)
        )
    coverage = F.struct(
        F.min("order_date").alias("first_month"),
        F.count("*").alias("observed_months"),
        F.avg("total_sales").alias("mean_sales"),
    )
    return (
        fit_models(series, keys=(), max_order=max_order)
        .withColumns(
            {
                "coverage": dated.select(coverage).scalar(),
                "span_months": F.col("series_months").cast("long"),
            }
        )
        .select("*", "coverage.*")
        .drop("coverage")
    )


def forecast_trend(monthly: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union the non-null months of a ``reports.sales_forecast_data`` table with the forecast months that follow."""
    actual_rows = monthly.filter("month IS NOT NULL").select(
        F.col("month").alias("month_start"),
        F.lit("actual").alias("kind"),
        round_money("total_sales").alias("actual_sales"),
    )
    forecast_rows = forecasts.selectExpr(
        "forecast_month AS month_start",
        "'forecast' AS kind",
        "forecast_value",
        "interval_lower",
        "interval_upper",
    )
    return actual_rows.unionByName(forecast_rows, allowMissingColumns=True)
