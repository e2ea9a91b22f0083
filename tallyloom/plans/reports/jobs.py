"""Reporting jobs for the sales table (``sales_data``) and the order system extract (``order_lines``)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.measures import HIGH_VALUE_THRESHOLD
from tallyloom.operators import dashboard, demand, monitoring, profitability, reports
from tallyloom.sources.inputs import read_table
from tallyloom.sources.tables import Table
from tallyloom.sources.warehouse import Warehouse, save_table


def monthly_sales(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the table of sales, profit, quantity and mean margin by month."""
    monthly = reports.monthly_sales(read_table(spark, data_dir, "sales_data"))
    return save_table(monthly, warehouse, "monthly_sales").orderBy("year", "month")


def yearly_sales(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the table of sales, profit, quantity and mean margin by year."""
    yearly = reports.yearly_sales(read_table(spark, data_dir, "sales_data"))
    return save_table(yearly, warehouse, "yearly_sales").orderBy("year")


def profit_analysis(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the table that labels each order line as profitable or loss-making."""
    return save_table(
        reports.profit_analysis(read_table(spark, data_dir, "sales_data")),
        warehouse,
        "profit_analysis",
    )


def high_value_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    threshold: float = HIGH_VALUE_THRESHOLD,
) -> DataFrame:
    """Rebuild the table of high-value order lines, and return them in descending order of sales."""
    high_value_lines = reports.high_value_orders(
        read_table(spark, data_dir, "sales_data"), threshold
    )
    return save_table(high_value_lines, warehouse, "high_value_orders").orderBy(
        "sales", ascending=False
    )


def sales_forecast_data(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the monthly series used to train the sales forecast model."""
    series = reports.sales_forecast_data(read_table(spark, data_dir, "sales_data"))
    return save_table(series, warehouse, "sales_forecast_data").orderBy("month")


def _partition_sales(data_dir: str, table: Table) -> Table:
    return table.replace(
        read_table(table.spark, data_dir, "sales_data"), partition_by=["order_date"]
    )


def sales_data_partitioned(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild a copy of the sales table partitioned by order date."""
    return _partition_sales(
        data_dir, Warehouse(spark, warehouse).table("sales_data_partitioned")
    ).read()


def date_range_daily_kpis(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first_day: date = date(2024, 10, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Return daily KPIs for a date range from the partitioned table, building the table if it does not exist."""
    table = Warehouse(spark, warehouse).table("sales_data_partitioned")
    if not table.exists():
        _partition_sales(data_dir, table)
    first_month, last_month = (
        12 * day.year + day.month - 1 for day in (first_day, last_day)
    )
    months = ",".join(
        f"{month // 12:04d}-{month % 12 + 1:02d}"
        for month in range(first_month, last_month + 1)
    )
    return dashboard.daily_kpis(
        table.read_partitions(f"{{{months}}}-*"), first_day, last_day
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs for the whole sales table."""
    return dashboard.kpi_summary(read_table(spark, data_dir, "sales_data"))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for monthly sales, profit and quantity."""
    return dashboard.monthly_trend(read_table(spark, data_dir, "sales_data")).orderBy(
        "month_start"
    )


def profit_loss_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profitable and loss-making lines and orders for the dashboard chart."""
    return dashboard.profit_loss_counts(read_table(spark, data_dir, "sales_data"))


def high_value_top_lines(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the top ``count`` high-value order lines for each year."""
    return dashboard.high_value_top_lines(
        read_table(spark, data_dir, "sales_data"), count
    )


def sales_period_rollup(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the KPI rollup table by day, month, quarter, year and overall."""
    rollup = dashboard.period_rollup(read_table(spark, data_dir, "sales_data"))
    return save_table(rollup, warehouse, "sales_period_rollup")


def kpi_cube(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the KPI cube covering every combination of dashboard filters."""
    return save_table(
        dashboard.kpi_cube(read_table(spark, data_dir, "order_lines")),
        warehouse,
        "kpi_cube",
    )


def sales_and_order_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in sales and orders."""
    return monitoring.sales_and_order_growth(read_table(spark, data_dir, "sales_data"))


def daily_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily sales with moving averages and year-to-date totals."""
    return monitoring.daily_running_totals(read_table(spark, data_dir, "sales_data"))


def shipping_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from order to shipment by month."""
    return monitoring.shipping_delays(read_table(spark, data_dir, "sales_data"))


def daily_sales_alerts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the table of alerts for unusually high or low daily sales by region."""
    alerts = monitoring.daily_sales_alerts(read_table(spark, data_dir, "order_lines"))
    return save_table(alerts, warehouse, "daily_sales_alerts")


def order_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines by order and classify each order as profitable or loss-making."""
    return profitability.order_profitability(read_table(spark, data_dir, "sales_data"))


def high_value_revenue_share(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Compute the share of monthly revenue from high-value order lines."""
    return profitability.high_value_revenue_share(
        read_table(spark, data_dir, "sales_data"), threshold
    )


def order_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue concentration by order value decile."""
    return profitability.order_value_deciles(read_table(spark, data_dir, "sales_data"))


def low_margin_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a category's margin falls below its annual margin."""
    return profitability.low_margin_months(read_table(spark, data_dir, "order_lines"))


def product_profit_ranking(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List the most and least profitable products for each year and category."""
    return profitability.product_profit_ranking(
        read_table(spark, data_dir, "order_lines"), count
    )


def profit_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's year-over-year profit change into volume, price, cost and assortment effects."""
    return profitability.profit_change_bridge(
        read_table(spark, data_dir, "order_lines")
    )


def discount_margin_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the break-even discount for each sub-category."""
    return profitability.discount_margin_regression(
        read_table(spark, data_dir, "order_lines")
    )


def seasonal_demand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal demand index for each sub-category and calendar month."""
    return demand.seasonal_demand_index(read_table(spark, data_dir, "order_lines"))


def new_and_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly sales activity by new and returning customers."""
    return demand.new_and_returning_customers(
        read_table(spark, data_dir, "order_lines")
    )
