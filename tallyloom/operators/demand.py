"""Demand analysis: new versus returning customers, and seasonality by sub-category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.measures import money_sum, sum_columns
from tallyloom.functions.periods import order_month, order_month_start, order_year
from tallyloom.operators.large_groups import skew_aware_join
from tallyloom.sources.scratch import materialize


def seasonal_demand_index(order_lines: DataFrame) -> DataFrame:
    """Compute demand relative to the monthly average by sub-category and calendar month, weighting years equally."""
    return (
        order_lines.filter("sub_category IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("sub_category", order_year(), order_month())
        .agg(F.sum("quantity").alias("quantity"))
        .groupBy("sub_category", "year")
        .agg(
            F.sum("quantity").alias("year_quantity"),
            F.map_from_entries(F.collect_list(F.struct("month", "quantity"))).alias(
                "by_month"
            ),
        )
        .filter("year_quantity > 0")
        .withColumn("month", F.expr("explode(sequence(1L, 12L))"))
        .withColumn("quantity", F.expr("coalesce(by_month[month], 0)"))
        .groupBy("sub_category", "month")
        .agg(
            F.count("*").alias("years_used"),
            F.sum("quantity").alias("total_quantity"),
            F.avg(12.0 * F.col("quantity") / F.col("year_quantity")).alias(
                "seasonal_index"
            ),
        )
    )


def new_and_returning_customers(order_lines: DataFrame) -> DataFrame:
    """Aggregate monthly customer counts, order counts and sales for 'new', 'returning' and 'unknown' customers."""
    orders = materialize(
        order_lines.filter("order_date IS NOT NULL")
        .fillna({"customer_id": "", "sales": 0.0})
        .groupBy("customer_id", order_month_start(), "order_id")
        .agg(*sum_columns("sales"))
    )
    first_months = materialize(
        orders.groupBy("customer_id").agg(F.min("month_start").alias("first_month"))
    )
    has_customer_id = F.col("customer_id") != ""
    customer_kind = (
        F.when(~has_customer_id, "unknown")
        .when(F.expr("month_start = first_month"), "new")
        .otherwise("returning")
    )
    return (
        skew_aware_join(
            orders,
            first_months,
            ["customer_id"],
            "inner",
            spread_by=["order_id", "month_start"],
        )
        .groupBy("month_start", customer_kind.alias("customer_kind"))
        .agg(
            F.count_distinct(F.when(has_customer_id, F.col("customer_id"))).alias(
                "customer_count"
            ),
            F.count_distinct("order_id").alias("order_count"),
            money_sum("sales").alias("total_sales"),
        )
    )
