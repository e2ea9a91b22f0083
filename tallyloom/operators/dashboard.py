"""Aggregations for the dashboard's KPI cards, charts and filters."""

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.measures import (
    HIGH_VALUE_THRESHOLD,
    margin,
    mean_margin,
    money_totals,
    profit_status,
    sum_columns,
    totals,
)
from tallyloom.functions.periods import (
    GRAINS,
    order_month_start,
    order_year,
    period_start,
)
from tallyloom.functions.rows import explode_entries
from tallyloom.operators.large_groups import top_n_per_group
from tallyloom.operators.reports import high_value_orders

CUBE_DIMENSIONS = ("year", "region", "category", "segment")

# Measures whose partial sums can be re-aggregated. Every KPI except the order count is derived from them.
_ADDITIVE_MEASURES = ("sales", "profit", "quantity", "profit_margin", "lines")


def _build_kpi_aggregates(order_count_col: str) -> list[Column]:
    return [
        *totals(),
        (F.sum("profit_margin") / F.sum("lines")).alias("avg_profit_margin"),
        F.coalesce(F.sum(order_count_col), F.lit(0)).alias("total_orders"),
        F.sum("lines").alias("total_lines"),
    ]


def kpi_summary(sales: DataFrame) -> DataFrame:
    """Return one row with total sales, profit, orders and lines, and the mean line margin."""
    return sales.agg(
        *money_totals(),
        F.count_distinct("order_id").alias("total_orders"),
        F.count("*").alias("total_lines"),
        mean_margin(),
    )


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Sum sales, profit and quantity by month, excluding rows with no order date."""
    return (
        sales.filter("order_date IS NOT NULL")
        .groupBy(order_month_start())
        .agg(*totals())
    )


def profit_loss_counts(sales: DataFrame) -> DataFrame:
    """Aggregate line counts, order counts and amounts by profit status. An order can count toward both statuses."""
    return (
        sales.groupBy(profit_status("profit"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
            *money_totals(),
        )
        .withColumn("line_share", F.expr("line_count / sum(line_count) OVER ()"))
        .select(
            "profit_status",
            "line_count",
            "line_share",
            "order_count",
            "total_sales",
            "total_profit",
        )
    )


def high_value_top_lines(
    sales: DataFrame, top_n: int = 100, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return the ``top_n`` high-value lines for each year, ranked by sales."""
    lines = high_value_orders(sales, threshold)
    sort_order = [
        F.desc("sales"),
        "order_date",
        "order_id",
        F.desc("profit"),
        F.desc("quantity"),
    ]
    ranked = top_n_per_group(
        lines.select("*", order_year()), ["year"], sort_order, top_n, "sales_rank"
    )
    return ranked.select("year", "sales_rank", *lines.columns)


def daily_kpis(sales: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute daily KPIs for an inclusive date range. The date filter enables partition pruning."""
    return (
        sales.filter(F.col("order_date").between(start_date, end_date))
        .groupBy("order_date")
        .agg(
            *totals(),
            F.avg("profit_margin").alias("avg_profit_margin"),
            F.count_distinct("order_id").alias("total_orders"),
        )
    )


def period_rollup(sales: DataFrame) -> DataFrame:
    """Roll up KPIs by day, month, quarter, year and overall, with exact distinct order counts.

    Counting each order only on its first date in a period makes the counts additive, so lines are pre-aggregated
    by day once instead of being shuffled once per grain. Each order's window holds at most one row per day.
    """
    order_window = Window.partitionBy("order_id").orderBy("order_date")
    periods = {}
    for grain in GRAINS:
        start = period_start("order_date", grain)
        is_first_in_period = (F.col("day_no") == 1) | ~start.eqNullSafe(
            period_start("day_before", grain)
        )
        periods[grain] = F.struct(
            start.alias("period_start"), F.count_if(is_first_in_period).alias("orders")
        )
    return (
        sales.withColumn("lines", F.lit(1))
        .groupBy("order_id", "order_date")
        .agg(*sum_columns(*_ADDITIVE_MEASURES))
        .withColumn("day_no", F.row_number().over(order_window))
        .withColumn("day_before", F.lag("order_date").over(order_window))
        .groupBy("order_date")
        .agg(
            *sum_columns(*_ADDITIVE_MEASURES),
            *(period.alias(grain) for grain, period in periods.items()),
        )
        .select(
            *_ADDITIVE_MEASURES,
            explode_entries({grain: F.col(grain) for grain in GRAINS}).alias(
                "grain", "period"
            ),
        )
        .groupBy("grain", "period.period_start")
        .agg(*_build_kpi_aggregates("period.orders"))
    )


def kpi_cube(order_lines: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of ``CUBE_DIMENSIONS``. ``rolled_up`` is a bitmask of the omitted dimensions.

    An exact distinct count in a cube would shuffle every order 16 times. Orders that share a set of
    finest-grain cells (a ``footprint``) roll up to the same coarser cells, so they are pre-aggregated by that set.
    The set holds each combination of dimension values only once, regardless of how many lines the order has.
    """
    lines = order_lines.fillna(0, ["sales", "profit", "quantity"]).withColumns(
        {
            "year": order_year(),
            "profit_margin": margin(F.col("profit"), F.col("sales")),
            "lines": F.lit(1),
        }
    )
    cell_totals = lines.groupBy(*CUBE_DIMENSIONS).agg(*sum_columns(*_ADDITIVE_MEASURES))
    order_counts = (
        lines.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set(F.struct(*CUBE_DIMENSIONS))).alias("cells"))
        .groupBy("cells")
        .agg(F.count("*").alias("orders"), F.min("order_id").alias("footprint"))
        .select("footprint", "orders", F.inline("cells"))
    )
    subset_sizes = range(len(CUBE_DIMENSIONS) + 1)
    grouping_sets = [
        ["footprint", *subset]
        for size in subset_sizes
        for subset in combinations(CUBE_DIMENSIONS, size)
    ]
    return (
        cell_totals.unionByName(order_counts, allowMissingColumns=True)
        .groupingSets(grouping_sets, "footprint", *CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *sum_columns(*_ADDITIVE_MEASURES),
            F.max("orders").alias("orders"),
        )
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(*_build_kpi_aggregates("orders"))
    )
