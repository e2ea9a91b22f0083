"""Business monitoring metrics: growth rates, running totals, shipping delays and daily sales anomalies.

All windows run over daily or monthly aggregates, never over individual order lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.measures import round_money, money_sum, share, sum_if
from tallyloom.functions.periods import order_month_start
from tallyloom.operators.series import daily_series, monthly_series


def _growth_rate(value_col: str, lag_months: int) -> Column:
    previous = F.lag(value_col, lag_months).over(Window.orderBy("month_start"))
    return share(F.col(value_col) - previous, previous)


def sales_and_order_growth(sales: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth in sales and order count."""
    series = monthly_series(
        sales,
        (),
        total_sales=money_sum("sales"),
        total_orders=F.count_distinct("order_id"),
    )
    return series.withColumns(
        {
            "sales_growth_month": _growth_rate("total_sales", 1),
            "sales_growth_year": _growth_rate("total_sales", 12),
            "orders_growth_month": _growth_rate("total_orders", 1),
            "orders_growth_year": _growth_rate("total_orders", 12),
        }
    )


def _moving_average(value_col: str, days: int) -> Column:
    trailing_window = Window.orderBy("order_date").rowsBetween(1 - days, 0)
    return F.when(
        F.count("*").over(trailing_window) == days,
        F.avg(value_col).over(trailing_window),
    )


def daily_running_totals(sales: DataFrame) -> DataFrame:
    """Compute sales per calendar day, 7- and 28-day moving averages, and year-to-date sales and profit."""
    ytd_window = Window.partitionBy(F.year("order_date")).orderBy("order_date")
    daily_totals = daily_series(
        sales,
        (),
        total_sales=money_sum("sales"),
        sales=F.sum("sales"),
        profit=F.sum("profit"),
    )
    return daily_totals.select(
        "order_date",
        "total_sales",
        _moving_average("total_sales", 7).alias("avg_sales_7d"),
        _moving_average("total_sales", 28).alias("avg_sales_28d"),
        round_money(F.sum("sales").over(ytd_window)).alias("ytd_sales"),
        round_money(F.sum("profit").over(ytd_window)).alias("ytd_profit"),
    )


def _delay_percentile(percentile: int) -> Column:
    reaches_percentile = (F.col("shipped") > 0) & (
        100 * F.col("shipped_within") >= percentile * F.col("shipped_in_month")
    )
    return F.min(F.when(reaches_percentile, F.col("delay")))


def shipping_delays(sales: DataFrame) -> DataFrame:
    """Compute the monthly mean, median, 90th percentile and maximum days from order to shipment.

    Delays are whole days, so exact percentiles come from a histogram without sorting order lines.
    """
    month_window = Window.partitionBy("month_start")
    delay = F.col("delay")
    return (
        sales.filter("order_date IS NOT NULL")
        .groupBy(
            order_month_start(), F.datediff("ship_date", "order_date").alias("delay")
        )
        .count()
        .withColumn("shipped", F.when(delay >= 0, F.col("count")).otherwise(0))
        .withColumn(
            "shipped_within", F.sum("shipped").over(month_window.orderBy(delay))
        )
        .withColumn("shipped_in_month", F.sum("shipped").over(month_window))
        .groupBy("month_start")
        .agg(
            F.sum("shipped").alias("shipped_lines"),
            sum_if(delay.isNull(), "count").alias("no_ship_date_lines"),
            sum_if(delay < 0, "count").alias("early_lines"),
            share(F.sum(F.col("shipped") * delay), F.sum("shipped")).alias("avg_days"),
            _delay_percentile(50).alias("median_days"),
            _delay_percentile(90).alias("p90_days"),
            _delay_percentile(100).alias("max_days"),
        )
    )


def daily_sales_alerts(
    order_lines: DataFrame,
    keys: Sequence[str] = ("region",),
    baseline_weeks: int = 8,
    z_threshold: float = 3,
) -> DataFrame:
    """Return days whose sales are z-score outliers against the same weekday in the previous ``baseline_weeks``."""
    baseline_window = (
        Window.partitionBy(*keys, F.weekday("order_date"))
        .orderBy("order_date")
        .rowsBetween(-baseline_weeks, -1)
    )
    sales = F.col("total_sales")
    is_complete = F.count(sales).over(baseline_window) == baseline_weeks
    has_variance = F.min(sales).over(baseline_window) < F.max(sales).over(
        baseline_window
    )
    deviation = sales - F.col("expected_sales")
    return (
        daily_series(order_lines, keys, total_sales=money_sum("sales"))
        .withColumns(
            {
                "expected_sales": F.avg(sales).over(baseline_window),
                "baseline_sd": F.stddev_samp(sales).over(baseline_window),
                "has_baseline": is_complete & has_variance,
            }
        )
        .filter(
            F.col("has_baseline")
            & (F.abs(deviation) > z_threshold * F.col("baseline_sd"))
        )
        .withColumn("direction", F.when(deviation > 0, "high").otherwise("low"))
        .drop("has_baseline")
    )
