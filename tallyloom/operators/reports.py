"""The five report tables that the daily run derives from the sales table.

Duplicate rows are included and rows with a null date form their own group, so totals match the sales table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.measures import (
    HIGH_VALUE_THRESHOLD,
    mean_margin,
    round_money,
    profit_status,
    sum_columns,
    totals,
)
from tallyloom.functions.periods import order_month, order_month_start, order_year


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Aggregate sales, profit, quantity and mean line margin by year and month. Supports streaming."""
    return sales.groupBy(order_year(), order_month()).agg(*totals(), mean_margin())


def yearly_sales(sales: DataFrame) -> DataFrame:
    """Aggregate sales, profit, quantity and mean line margin by year."""
    return sales.groupBy(order_year()).agg(*totals(), mean_margin())


def profit_analysis(sales: DataFrame) -> DataFrame:
    """Label each order line as 'Profitable' or 'Loss'."""
    return sales.select(
        "order_id",
        "order_date",
        "sales",
        "profit",
        "profit_margin",
        profit_status("profit"),
    )


def high_value_orders(
    sales: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return the order lines with sales strictly above the threshold."""
    return sales.filter(F.col("sales") > threshold).select(
        "order_id", "order_date", "sales", "profit", "quantity"
    )


def sales_forecast_data(sales: DataFrame) -> DataFrame:
    """Return the unrounded monthly sales used to train the sales forecast."""
    return sales.groupBy(order_month_start().alias("month")).agg(
        F.sum("sales").alias("total_sales")
    )


def aggregate_monthly_state(
    sales: DataFrame, previous_state: DataFrame | None = None
) -> DataFrame:
    """Compute unrounded monthly sums and counts, adding them to ``previous_state`` if provided."""
    measure_cols = ("sales", "profit", "quantity", "profit_margin", "line_count")
    rows = sales.withColumn("line_count", F.lit(1)).select(
        order_year(), order_month(), *measure_cols
    )
    if previous_state is not None:
        rows = rows.unionByName(previous_state)
    return rows.groupBy("year", "month").agg(*sum_columns(*measure_cols))


def finalize_monthly_state(state: DataFrame) -> DataFrame:
    """Convert ``aggregate_monthly_state`` output to the ``monthly_sales`` metrics, plus each month's line count."""
    return state.select(
        "year",
        "month",
        round_money("sales").alias("total_sales"),
        round_money("profit").alias("total_profit"),
        F.col("quantity").try_cast("long").alias("total_quantity"),
        F.round(F.col("profit_margin") / F.col("line_count"), 4).alias(
            "avg_profit_margin"
        ),
        "line_count",
    )
