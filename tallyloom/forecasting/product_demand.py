"""Forecast unit demand per product, which is usually too sparse to estimate seasonality directly.

Each product is therefore modeled as a share of its *market*, the total demand of its category.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.forecasting.arima import fit_models, forecast
from tallyloom.forecasting.intervals import CONFIDENCE_LEVEL, HORIZON_MONTHS, z_score
from tallyloom.functions.measures import sum_if
from tallyloom.functions.periods import order_month_start
from tallyloom.operators.large_groups import skew_aware_join
from tallyloom.operators.series import PRODUCT_KEYS, product_series
from tallyloom.sources.scratch import materialize

# Half-life of the exponential decay weights used to estimate a product's market share.
_HALF_LIFE_MONTHS = 12

# Assumed probability that a product is discontinued in any given month.
_MONTHLY_EXIT_RATE = 0.02


def monthly_product_demand(order_lines: DataFrame) -> DataFrame:
    """Return each product's gap-filled monthly ``quantity``, non-negative ``units`` sold and category.

    A product is assigned the most frequent category in its first month, which avoids look-ahead leakage.
    """
    monthly = materialize(
        order_lines.filter("order_date IS NOT NULL")
        .fillna({"category": ""})
        .groupBy("product_id", order_month_start().alias("order_date"), "category")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("quantity"))
    )
    first_category = F.expr(
        "min(struct(order_date, -lines, category)).category AS category"
    )
    products = product_series(monthly).join(
        monthly.groupBy("product_id").agg(first_category), "product_id"
    )
    return materialize(products.withColumn("units", F.greatest("quantity", F.lit(0.0))))


def monthly_market_demand(products: DataFrame) -> DataFrame:
    """Sum the units from ``monthly_product_demand`` by category and month."""
    return products.groupBy("category", "month_start").agg(
        F.sum("units").alias("market")
    )


def with_market_demand(products: DataFrame, markets: DataFrame) -> DataFrame:
    """Join product demand to a materialized ``monthly_market_demand`` result on category and month."""
    return skew_aware_join(
        products, markets, ["category", "month_start"], "inner", spread_by=PRODUCT_KEYS
    )


def _product_shares(demand: DataFrame) -> DataFrame:
    """Estimate each product's market share up to its last sale, its dispersion and its probability of being active.

    The more orders a product was expected to receive since its last sale,
    the more likely it is to have been discontinued.
    """
    product_window = Window.partitionBy(*PRODUCT_KEYS)
    latest_first = product_window.orderBy(F.desc("month_start"))
    is_selling = F.col("selling")
    share = F.try_divide(
        F.expr("sum(weight * units)").over(product_window),
        F.expr("sum(weight * market)").over(product_window),
    )
    dispersion = F.expr(
        "try_divide(sum(weight * pow(units - share * market, 2)), sum(weight * units))"
    )
    no_sales_prob = F.expr("exp(-share * missed_market / dispersion)")
    exit_odds = F.pow(1 - _MONTHLY_EXIT_RATE, -F.col("silent_months")) - 1
    return (
        demand.withColumns(
            {
                "age": F.row_number().over(latest_first),
                "selling": F.max("units").over(latest_first) > 0,
            }
        )
        .withColumn(
            "weight", F.when(is_selling, F.pow(0.5, F.col("age") / _HALF_LIFE_MONTHS))
        )
        .withColumn("share", F.coalesce(share, F.lit(0.0)))
        .groupBy("product_id", "category", "share")
        .agg(
            F.count("*").cast("int").alias("series_months"),
            F.greatest(dispersion, F.lit(1.0)).alias("dispersion"),
            F.count_if(~is_selling).alias("silent_months"),
            sum_if(~is_selling, "market").alias("missed_market"),
        )
        .withColumn(
            "alive",
            F.coalesce(
                F.try_divide(no_sales_prob, no_sales_prob + exit_odds), F.lit(0.0)
            ),
        )
    )


def _gamma_quantile(mean: Column, variance: Column, z: float) -> Column:
    """Return the Wilson-Hilferty approximation of the gamma quantile at the given z-score."""
    skew = F.least(F.try_divide(variance, 9 * mean * mean), F.lit(9.0))
    return F.greatest(mean * F.pow(1 - skew + z * F.sqrt(skew), 3), F.lit(0.0))


def forecast_product_demand(
    order_lines: DataFrame,
    horizon: int = HORIZON_MONTHS,
    confidence_level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Forecast each product's demand as its market's ARIMA forecast times its share and probability of being active."""
    z = z_score(confidence_level)
    products = monthly_product_demand(order_lines)
    markets = materialize(monthly_market_demand(products))
    market_forecast = forecast(
        fit_models(markets, ["category"], "market"), ["category"], horizon
    ).selectExpr(
        "category",
        "forecast_month",
        "horizon_step",
        "greatest(forecast_value, 0D) AS market",
        "coalesce(standard_error, 0D) AS market_error",
    )
    shares = _product_shares(with_market_demand(products, markets))
    mean = F.expr("alive * share * market")
    market_variance = F.expr(
        "alive * (pow(market_error, 2) + (1 - alive) * pow(market, 2))"
    )
    variance = F.col("dispersion") * mean + F.pow("share", 2) * market_variance
    return skew_aware_join(
        shares,
        materialize(market_forecast),
        ["category"],
        "inner",
        spread_by=PRODUCT_KEYS,
    ).select(
        "product_id",
        "forecast_month",
        "horizon_step",
        mean.alias("forecast_value"),
        F.least(_gamma_quantile(mean, variance, -z), mean).alias("interval_lower"),
        F.greatest(_gamma_quantile(mean, variance, z), mean).alias("interval_upper"),
        "series_months",
    )
