"""Revenue and profit analysis for orders, high-value lines, categories, products and discounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.measures import (
    HIGH_VALUE_THRESHOLD,
    most_frequent,
    margin,
    round_money,
    money_sum,
    money_totals,
    profit_status,
    share,
    sum_if,
    sum_columns,
    totals,
    zero_if_negligible,
)
from tallyloom.functions.periods import order_month_start, order_year
from tallyloom.operators.large_groups import top_n_per_group, with_overall_rank

# Differences between ratios up to this size are floating-point noise.
_FLOAT_TOLERANCE = 1e-9


def order_profitability(
    sales: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Compute each order's totals, margin and profit status, and flag high-value orders by total sales."""
    orders = sales.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        F.count("*").alias("line_count"),
        F.count_if(F.col("profit") <= 0).alias("loss_lines"),
        *totals(),
    )
    return orders.select(
        "*",
        margin(F.col("total_profit"), F.col("total_sales")).alias("order_margin"),
        profit_status("total_profit"),
        (F.col("total_sales") > threshold).alias("high_value"),
    )


def high_value_revenue_share(
    sales: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Compute the monthly count, sales, profit and share of total sales for lines above the threshold."""
    is_high_value = F.col("sales") > threshold
    monthly_totals = sales.groupBy(order_month_start()).agg(
        F.count("*").alias("total_lines"),
        money_sum("sales").alias("total_sales"),
        F.count_if(is_high_value).alias("high_value_lines"),
        round_money(sum_if(is_high_value, "sales")).alias("high_value_sales"),
        round_money(sum_if(is_high_value, "profit")).alias("high_value_profit"),
    )
    return monthly_totals.withColumn(
        "sales_share", share(F.col("high_value_sales"), F.col("total_sales"))
    )


def order_value_deciles(sales: DataFrame) -> DataFrame:
    """Group orders into exact deciles by descending value, with each decile's cumulative share of sales."""
    orders = sales.groupBy("order_id").agg(
        money_sum("sales").alias("sales"), *sum_columns("profit")
    )
    cumulative_sales = round_money(F.sum("total_sales").over(Window.orderBy("decile")))
    grand_total = round_money(F.sum("total_sales").over(Window.partitionBy()))
    return (
        with_overall_rank(orders, F.desc("sales"), "order_id")
        .groupBy(F.expr("int(10 * (overall_rank - 1) DIV row_total) + 1 AS decile"))
        .agg(
            F.count("*").alias("order_count"),
            F.min("sales").alias("min_value"),
            F.max("sales").alias("max_value"),
            *money_totals(),
        )
        .withColumn("cumulative_share", share(cumulative_sales, grand_total))
    )


def low_margin_months(order_lines: DataFrame) -> DataFrame:
    """Compare each category's monthly and annual margins, with the month's mean discount and loss share."""
    year_window = Window.partitionBy("category", F.year("month_start"))
    month_margin = margin(round_money("profit"), round_money("sales"))
    year_margin = margin(
        round_money(F.sum("profit").over(year_window)),
        round_money(F.sum("sales").over(year_window)),
    )
    return (
        order_lines.filter("order_date IS NOT NULL")
        .fillna(0, ["sales", "profit", "discount"])
        .groupBy("category", order_month_start())
        .agg(
            *sum_columns("sales", "profit"),
            F.avg("discount").alias("avg_discount"),
            (F.count_if(F.col("profit") <= 0) / F.count("*")).alias("loss_share"),
        )
        .select(
            "category",
            "month_start",
            round_money("sales").alias("total_sales"),
            round_money("profit").alias("total_profit"),
            month_margin.alias("month_margin"),
            year_margin.alias("year_margin"),
            (year_margin - month_margin > _FLOAT_TOLERANCE).alias("low_margin"),
            "avg_discount",
            "loss_share",
        )
    )


def product_profit_ranking(order_lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top products by profit and by loss per year and category, using each one's most frequent name."""
    products = (
        order_lines.filter(
            "order_date IS NOT NULL AND category IS NOT NULL AND product_id IS NOT NULL"
        )
        .fillna(0, ["sales", "profit"])
        .groupBy(order_year(), "category", "product_id", "product_name")
        .agg(F.count("*").alias("lines"), *sum_columns("sales", "profit"))
        .groupBy("year", "category", "product_id")
        .agg(
            most_frequent("product_name", "lines").alias("product_name"),
            *money_totals(),
        )
        .select("*", profit_status("total_profit"))
    )
    group_keys = ("year", "category", "profit_status")
    ranked = top_n_per_group(
        products,
        group_keys,
        [F.abs("total_profit").desc(), "product_id"],
        top_n,
        "profit_rank",
    )
    return ranked.select(
        *group_keys,
        "profit_rank",
        "product_id",
        "product_name",
        "total_sales",
        "total_profit",
    )


def _product_effects(order_lines: DataFrame) -> DataFrame:
    """Decompose each product's year-over-year profit change, for every year with rows and the year after."""
    sold_in_both_years = "coalesce(before.quantity > 0 AND after.quantity > 0, false)"
    unit_price_increase = (
        "after.sales / after.quantity - before.sales / before.quantity"
    )
    unit_cost_decrease = "(before.sales - before.profit) / before.quantity - (after.sales - after.profit) / after.quantity"
    stack_years_sql = "stack(2, year, NULL, sold, year + 1, sold, NULL)"
    aggregates = (
        money_sum(F.col(name).cast("double")).alias(name)
        for name in ("quantity", "sales", "profit")
    )
    return (
        order_lines.filter("category IS NOT NULL AND order_date IS NOT NULL")
        .fillna(0, ["quantity", "sales", "profit"])
        .groupBy("category", "product_id", order_year())
        .agg(F.struct(*aggregates).alias("sold"))
        .selectExpr(
            "category", "product_id", f"{stack_years_sql} AS (year, before, after)"
        )
        .groupBy("category", "product_id", "year")
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        .selectExpr(
            "category",
            "year",
            "coalesce(before.profit, 0) AS profit_before",
            "coalesce(after.profit, 0) AS profit_after",
            f"if({sold_in_both_years}, (after.quantity - before.quantity) * before.profit / before.quantity, 0) AS volume",
            f"if({sold_in_both_years}, after.quantity * ({unit_price_increase}), 0) AS price",
            f"if({sold_in_both_years}, after.quantity * ({unit_cost_decrease}), 0) AS cost",
            f"if({sold_in_both_years}, 0, profit_after - profit_before) AS assortment",
        )
    )


def profit_change_bridge(order_lines: DataFrame) -> DataFrame:
    """Decompose each category's profit change into four additive effects, for every year after its first.

    Products with units sold in both years contribute volume, price and cost effects. All others (new,
    discontinued or returns-only products) make up the assortment effect.
    """
    profit_cols = ("profit_before", "profit_after")
    effect_cols = ("volume", "price", "cost", "assortment")
    category_window = Window.partitionBy("category").orderBy("year")
    is_observed = F.col("covered") == F.col("year")
    last_year = F.max("year").over(Window.partitionBy()) - 1
    zero_filled = {
        name: F.when(is_observed, F.col(name)).otherwise(0.0)
        for name in (*profit_cols, *effect_cols)
    }
    return (
        _product_effects(order_lines)
        .groupBy("category", "year")
        .agg(*sum_columns(*profit_cols, *effect_cols))
        .withColumns(
            {"last_year": last_year, "first_year": F.min("year").over(category_window)}
        )
        .withColumn(
            "until",
            F.coalesce(
                F.lead("year").over(category_window) - 1,
                F.greatest("year", "last_year"),
            ),
        )
        .withColumn("covered", F.explode(F.sequence("year", "until")))
        .filter("covered > first_year AND covered <= last_year")
        .select(
            "category",
            F.col("covered").alias("year"),
            *(round_money(zero_filled[name]).alias(name) for name in profit_cols),
            *(
                zero_if_negligible(1e-6, zero_filled[name]).alias(f"{name}_effect")
                for name in effect_cols
            ),
        )
    )


def discount_margin_regression(order_lines: DataFrame) -> DataFrame:
    """Fit a least-squares regression of margin on discount per sub-category and find the break-even discount."""
    discounts_vary = F.min("discount") < F.max("discount")
    margins_vary = F.min("margin") < F.max("margin")
    slope = F.when(margins_vary, F.regr_slope("margin", "discount")).otherwise(0.0)
    return (
        order_lines.filter(
            "sub_category IS NOT NULL AND discount IS NOT NULL AND profit IS NOT NULL AND sales > 0"
        )
        .withColumn("margin", F.col("profit") / F.col("sales"))
        .groupBy("sub_category")
        .agg(
            F.count("*").alias("line_count"),
            F.when(discounts_vary, slope).alias("slope"),
            F.when(discounts_vary, F.regr_intercept("margin", "discount")).alias(
                "intercept"
            ),
            F.when(
                discounts_vary & margins_vary, F.regr_r2("margin", "discount")
            ).alias("r_squared"),
        )
        .withColumn(
            "break_even_discount",
            F.when(
                F.col("slope") < -_FLOAT_TOLERANCE, -F.col("intercept") / F.col("slope")
            ),
        )
    )
