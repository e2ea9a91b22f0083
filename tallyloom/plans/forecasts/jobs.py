"""Model training and inference jobs. Jobs that save a model make predictions from the saved copy."""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.forecasting import (
    arima,
    backtest,
    daily_sales,
    explanation,
    hierarchy,
    loss_lines,
    next_month_demand,
    product_demand,
    total_sales,
)
from tallyloom.forecasting.intervals import CONFIDENCE_LEVEL, HORIZON_MONTHS
from tallyloom.operators import reports
from tallyloom.operators.series import (
    PRODUCT_KEYS,
    REGION_CATEGORY_KEYS,
    product_series,
    region_category_series,
)
from tallyloom.sources.inputs import read_table
from tallyloom.sources.scratch import materialize
from tallyloom.sources.warehouse import Warehouse, save_table


def _read_regional_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_category_series(read_table(spark, data_dir, "order_lines"))


def sales_forecast_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    fill_gaps: str = "skip",
    drop_partial_last_month: bool = False,
    max_order: int = arima.MAX_ORDER,
) -> DataFrame:
    """Rebuild the monthly series, train and save the total sales model, and return a model summary.

    An incomplete month looks like a drop in sales. ``drop_partial_last_month`` excludes it from
    training, so the forecast starts with that month.
    """
    root = Warehouse(spark, warehouse).root
    sales = read_table(spark, data_dir, "sales_data")
    monthly = save_table(
        reports.sales_forecast_data(sales), root, "sales_forecast_data"
    )
    if drop_partial_last_month:
        monthly = total_sales.filter_complete_months(monthly, sales)
    model = save_table(
        total_sales.fit_sales_model(monthly, fill_gaps, max_order),
        root,
        "sales_forecast_model",
    )
    return model.select(
        "first_month",
        "last_month",
        "observed_months",
        "span_months",
        "mean_sales",
        "model_form",
        "residual_sd",
    )


def forecast_from_stored_model(
    spark: SparkSession,
    warehouse: str,
    horizon: int = HORIZON_MONTHS,
    confidence_level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Rebuild the total sales forecast using only the saved model."""
    model = Warehouse(spark, warehouse).table("sales_forecast_model").read()
    return save_table(
        arima.forecast(model, (), horizon, confidence_level),
        warehouse,
        "sales_forecast_results",
    )


def sales_forecast_results(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    horizon: int = HORIZON_MONTHS,
    confidence_level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Rebuild the total sales forecast, training a model only if the warehouse has none."""
    target_warehouse = Warehouse(spark, warehouse)
    if not target_warehouse.table("sales_forecast_model").exists():
        sales_forecast_model(spark, data_dir, target_warehouse.root)
    return forecast_from_stored_model(
        spark, target_warehouse.root, horizon, confidence_level
    )


def forecast_trend(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh the model and forecast, and return chart data of monthly actuals followed by forecasts."""
    target_warehouse = Warehouse(spark, warehouse)
    sales_forecast_model(spark, data_dir, target_warehouse.root)
    forecast = forecast_from_stored_model(spark, target_warehouse.root)
    return total_sales.forecast_trend(
        target_warehouse.table("sales_forecast_data").read(), forecast
    ).orderBy("month_start")


def arima_order_search(
    spark: SparkSession, data_dir: str, max_order: int = arima.MAX_ORDER
) -> DataFrame:
    """List the ARIMA candidates for each region and category, flagging the selected model."""
    return arima.search_orders(
        _read_regional_series(spark, data_dir),
        REGION_CATEGORY_KEYS,
        max_order=max_order,
    )


def product_arima_order_search(
    spark: SparkSession, data_dir: str, max_order: int = arima.MAX_ORDER
) -> DataFrame:
    """List the ARIMA candidates for each product's monthly demand, flagging the selected model."""
    series = product_series(read_table(spark, data_dir, "order_lines"))
    return arima.search_orders(series, PRODUCT_KEYS, "quantity", max_order)


def forecast_by_region_category(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    horizon: int = HORIZON_MONTHS,
    confidence_level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Train and save a model for each region and category, and rebuild their forecast table."""
    root = Warehouse(spark, warehouse).root
    models = save_table(
        arima.fit_models(_read_regional_series(spark, data_dir), REGION_CATEGORY_KEYS),
        root,
        "region_category_models",
    )
    forecast = arima.forecast(
        models, (*REGION_CATEGORY_KEYS, "series_months"), horizon, confidence_level
    )
    output_columns = (
        "forecast_month",
        "horizon_step",
        "forecast_value",
        "interval_lower",
        "interval_upper",
        "series_months",
    )
    return save_table(
        forecast.select(*REGION_CATEGORY_KEYS, *output_columns),
        root,
        "forecast_by_region_category",
    )


def forecast_explained(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    horizon: int = HORIZON_MONTHS,
    confidence_level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Rebuild the region and category forecasts with monthly components, adjusting for spikes and level shifts."""
    series = _read_regional_series(spark, data_dir)
    forecast = explanation.forecast_with_components(
        series, REGION_CATEGORY_KEYS, horizon, confidence_level
    )
    return save_table(forecast, warehouse, "forecast_explained")


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the region and category forecasts on the last 18 months."""
    return backtest.backtest(
        materialize(_read_regional_series(spark, data_dir)), REGION_CATEGORY_KEYS
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast accuracy against a seasonal naive baseline for each region and category."""
    return backtest.summarize_accuracy(
        forecast_backtest(spark, data_dir), REGION_CATEGORY_KEYS
    )


def forecast_reconciled(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return reconciled forecasts at the total, region, category and region-category levels."""
    return hierarchy.reconciled_forecast(
        _read_regional_series(spark, data_dir), horizon
    )


def forecast_daily_sales(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    horizon: int = daily_sales.HORIZON_DAYS,
) -> DataFrame:
    """Rebuild the forecast of total sales by day."""
    forecast = daily_sales.forecast_daily(
        read_table(spark, data_dir, "sales_data"), horizon=horizon
    )
    return save_table(forecast, warehouse, "forecast_daily_sales")


def product_arima_fit(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the table of seasonal moving-average models of each product's monthly demand."""
    models = arima.fit_airline(
        product_series(read_table(spark, data_dir, "order_lines")),
        PRODUCT_KEYS,
        "quantity",
    )
    return save_table(
        models.withColumnRenamed("next_value", "next_quantity"),
        warehouse,
        "product_arima_fit",
    )


def forecast_product_demand(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Rebuild the monthly unit demand forecast for each product, including new and discontinued ones."""
    forecast = product_demand.forecast_product_demand(
        read_table(spark, data_dir, "order_lines"), horizon
    )
    return save_table(forecast, warehouse, "forecast_product_demand")


def global_demand_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    test_months: int = 6,
) -> DataFrame:
    """Train and save one next-month demand model for all products, and predict on the held-out final months."""
    features = materialize(
        next_month_demand.build_demand_features(
            read_table(spark, data_dir, "order_lines")
        )
    )
    is_test = F.col("months_to_end") < test_months
    model = save_table(
        next_month_demand.train(features.filter(~is_test)),
        warehouse,
        "global_demand_model",
    )
    return next_month_demand.predict(model, features.filter(is_test))


def loss_line_classifier(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first_scored_day: date = date(2024, 1, 1),
) -> DataFrame:
    """Train and save a classifier for loss-making order lines, and score the held-out lines."""
    training_lines, scoring_lines = loss_lines.split_by_date(
        read_table(spark, data_dir, "order_lines"), first_scored_day
    )
    model_path = (
        Warehouse(spark, warehouse)
        .model("loss_line_classifier")
        .replace(loss_lines.train(training_lines))
    )
    return loss_lines.score(LogisticRegressionModel.load(model_path), scoring_lines)
