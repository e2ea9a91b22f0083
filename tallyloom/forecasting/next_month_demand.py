"""Predict each product's next-month demand with a single regression across all products."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.forecasting.product_demand import (
    monthly_market_demand,
    monthly_product_demand,
    with_market_demand,
)
from tallyloom.operators.series import PRODUCT_KEYS, monthly_window
from tallyloom.sources.scratch import materialize

# Each feature is itself an estimate of the month's units, so their weighted sum works at any sales volume.
FEATURES = ("last_month", "recent_mean", "by_recent_share", "by_yearly_share")

_RIDGE = 1e-4


def _trailing_mean(value_col: str, months: int) -> Column:
    return F.avg(value_col).over(monthly_window(PRODUCT_KEYS).rowsBetween(-months, -1))


def _demand_from_trailing_share(months: int) -> Column:
    share = F.try_divide(
        _trailing_mean("units", months), _trailing_mean("market", months)
    )
    return F.coalesce(share * F.col("expected_market"), F.lit(0.0))


def _with_expected_market(markets: DataFrame) -> DataFrame:
    """Add ``expected_market``: the trailing 12-month mean times the calendar month's historical seasonal index."""
    trailing_year = monthly_window(["category"]).rowsBetween(-12, -1)
    prior_years = (
        Window.partitionBy("category", F.month("month_start"))
        .orderBy("month_start")
        .rowsBetween(-5, -1)
    )
    return (
        markets.withColumns(
            {
                "level": F.avg("market").over(trailing_year),
                "known": F.count("*").over(trailing_year),
            }
        )
        .withColumn(
            "season",
            F.expr("avg(IF(known = 12, try_divide(market, level), NULL))").over(
                prior_years
            ),
        )
        .selectExpr(*markets.columns, "level * coalesce(season, 1D) AS expected_market")
    )


def build_demand_features(order_lines: DataFrame) -> DataFrame:
    """Build ``FEATURES`` for every month after a product's first, using only data from earlier months."""
    products = monthly_product_demand(order_lines)
    markets = materialize(_with_expected_market(monthly_market_demand(products)))
    final_month = F.max("month_start").over(Window.partitionBy(*PRODUCT_KEYS))
    features = with_market_demand(products, markets).select(
        "product_id",
        "month_start",
        "quantity",
        "units",
        F.lag("quantity").over(monthly_window(PRODUCT_KEYS)).alias("previous_quantity"),
        F.months_between(final_month, "month_start").alias("months_to_end"),
        _trailing_mean("units", 1).alias("last_month"),
        _trailing_mean("units", 3).alias("recent_mean"),
        _demand_from_trailing_share(3).alias("by_recent_share"),
        _demand_from_trailing_share(12).alias("by_yearly_share"),
        # Inverse-variance weighting: the variance of a count grows with its mean.
        (1 / (1 + _trailing_mean("units", 12))).alias("weight"),
    )
    return features.filter("previous_quantity IS NOT NULL")


def train(examples: DataFrame) -> DataFrame:
    """Fit the model and return one row of feature weights. Without usable data, it predicts last month's units."""
    weights = [name == "last_month" for name in FEATURES]
    if not examples.filter("units > 0 AND last_month > 0").isEmpty():
        regression = LinearRegression(
            labelCol="units",
            weightCol="weight",
            fitIntercept=False,
            regParam=_RIDGE,
            solver="normal",
        )
        vectors = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(examples)
        weights = regression.fit(vectors).coefficients
    columns = (
        F.lit(float(weight)).alias(name)
        for name, weight in zip(FEATURES, weights, strict=True)
    )
    return examples.sparkSession.range(1, numPartitions=1).select(*columns)


def predict(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Return the predicted, actual and baseline (previous month) quantity for each product and month."""
    weights = model.first()
    prediction = sum(weights[name] * F.col(name) for name in FEATURES)
    return examples.select(
        "product_id",
        "month_start",
        F.col("quantity").alias("actual_quantity"),
        F.col("previous_quantity").alias("baseline_quantity"),
        F.greatest(prediction, F.lit(0.0)).alias("predicted_quantity"),
    )
