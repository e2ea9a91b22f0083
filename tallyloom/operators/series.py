"""Build and analyse gap-filled daily and monthly time series.

Lines are always aggregated to one row per series and period first. The size of a series is then bounded
by its date range rather than its line count, so windows can safely partition by the series keys alone.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyloom.functions.arrays import median_of_sorted
from tallyloom.functions.measures import round_money, money_sum, zero_if_negligible
from tallyloom.functions.periods import period_start
from tallyloom.sources.scratch import materialize

REGION_CATEGORY_KEYS = ("region", "category")
PRODUCT_KEYS = ("product_id",)

_MIN_SEASONAL_MONTHS = 24


def monthly_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by the series keys and ordered by month."""
    return Window.partitionBy(*keys).orderBy("month_start")


def _aggregate_and_fill_gaps(
    lines: DataFrame,
    keys: Sequence[str],
    grain: str,
    period_col: str,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Aggregate by series and period, filling gaps from each series' first period to the table's last.

    Each observed period also generates the empty ones after it, which avoids a calendar join. The input is
    scanned once: the table's last period comes from the materialized aggregates, including those with null keys.
    """
    start = period_start("order_date", grain)
    step = F.expr(f"INTERVAL 1 {grain}")
    next_observed = F.lead("observed").over(
        Window.partitionBy(*keys).orderBy("observed")
    )
    is_observed = F.col(period_col) == F.col("observed")
    zero_filled = (
        F.coalesce(F.when(is_observed, F.col(name)), F.lit(0)).alias(name)
        for name in aggregates
    )
    by_period = lines.filter("order_date IS NOT NULL").groupBy(
        *keys, start.alias("observed")
    )
    observed = by_period.agg(*(expr.alias(name) for name, expr in aggregates.items()))
    last_period = F.col("observed")
    if keys:
        observed = materialize(observed)
        last_period = observed.select(F.max("observed")).scalar()
    return (
        observed.dropna(subset=list(keys))
        .withColumns({"gap_end": next_observed - step, "table_end": last_period})
        .withColumn(
            period_col,
            F.explode(F.sequence("observed", F.coalesce("gap_end", "table_end"), step)),
        )
        .select(*keys, period_col, *zero_filled)
    )


def monthly_series(
    lines: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate by series and ``month_start``, filling missing months with 0. Null keys and dates are dropped."""
    return _aggregate_and_fill_gaps(lines, keys, "month", "month_start", aggregates)


def daily_series(
    lines: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Aggregate by series and ``order_date``, filling missing days with 0. Null keys and dates are dropped."""
    return _aggregate_and_fill_gaps(lines, keys, "day", "order_date", aggregates)


def region_category_series(order_lines: DataFrame) -> DataFrame:
    """Return monthly line counts and sales by region and category. All series end in the same month."""
    series = monthly_series(
        order_lines,
        REGION_CATEGORY_KEYS,
        line_count=F.count("*"),
        total_sales=money_sum("sales"),
    )
    month_no = (
        F.row_number().over(monthly_window(REGION_CATEGORY_KEYS)).alias("month_no")
    )
    return series.select(
        *REGION_CATEGORY_KEYS, "month_start", month_no, "line_count", "total_sales"
    )


def product_series(order_lines: DataFrame) -> DataFrame:
    """Return monthly ``quantity`` by product. All series end in the same month."""
    return monthly_series(order_lines, PRODUCT_KEYS, quantity=F.sum("quantity"))


def decompose(
    series: DataFrame, keys: Sequence[str] = REGION_CATEGORY_KEYS
) -> DataFrame:
    """Apply classical additive decomposition to monthly ``total_sales``, for series of at least two years."""
    series_window = Window.partitionBy(*keys)
    ordered_window = monthly_window(keys)
    calendar_month_window = Window.partitionBy(*keys, F.month("month_start"))
    sales = F.col("total_sales")
    month_effect = F.col("effect")
    inner_sum = F.sum(sales).over(ordered_window.rowsBetween(-5, 5))
    endpoint_sum = F.lag(sales, 6).over(ordered_window) + F.lead(sales, 6).over(
        ordered_window
    )
    components = (
        zero_if_negligible(1e-6, F.col(name)).alias(name)
        for name in ("trend", "seasonal", "remainder")
    )
    return (
        series.withColumns(
            {
                "months": F.count("*").over(series_window),
                "in_first_year": F.row_number().over(ordered_window) <= 12,
                "trend": inner_sum / 12 + endpoint_sum / 24,
            }
        )
        .filter(F.col("months") >= _MIN_SEASONAL_MONTHS)
        .withColumn("effect", F.avg(sales - F.col("trend")).over(calendar_month_window))
        .withColumn(
            "seasonal",
            month_effect
            - F.avg(F.when(F.col("in_first_year"), month_effect)).over(series_window),
        )
        .withColumn("remainder", F.expr("total_sales - trend - seasonal"))
        .select(*keys, "month_start", "total_sales", *components)
    )


def autocorrelation(
    series: DataFrame,
    keys: Sequence[str] = PRODUCT_KEYS,
    value_col: str = "quantity",
    max_lag: int = 12,
) -> DataFrame:
    """Compute the autocorrelation of each monthly series at lags 1 to ``max_lag``; null for a constant series."""
    lags = range(1, max_lag + 1)
    ordered_window = monthly_window(keys)
    deviation = F.col("deviation")
    return (
        series.withColumn(
            "deviation",
            F.col(value_col) - F.avg(value_col).over(Window.partitionBy(*keys)),
        )
        .withColumns(
            {
                f"product_{lag}": deviation * F.lag(deviation, lag).over(ordered_window)
                for lag in lags
            }
        )
        .groupBy(*keys)
        .agg(
            F.count("*").cast("int").alias("series_months"),
            F.when(
                F.min(value_col) < F.max(value_col), F.sum(deviation * deviation)
            ).alias("squares"),
            F.array(*(F.sum(f"product_{lag}") for lag in lags)).alias("products"),
        )
        .select("*", F.posexplode("products").alias("place", "product"))
        .select(
            *keys,
            (F.col("place") + 1).alias("lag_months"),
            "series_months",
            zero_if_negligible(1e-9, F.try_divide("product", "squares")).alias(
                "autocorrelation"
            ),
        )
        .filter("lag_months < series_months")
    )


def detect_level_shifts(
    series: DataFrame, keys: Sequence[str] = REGION_CATEGORY_KEYS
) -> DataFrame:
    """Find the month with the largest level shift in each series. Comparing full years cancels seasonality."""
    before_window = monthly_window(keys).rowsBetween(-12, -1)
    after_window = monthly_window(keys).rowsBetween(0, 11)
    rank_window = Window.partitionBy(*keys).orderBy(
        F.abs("level_shift").desc(), "month_start"
    )
    return (
        series.withColumns(
            {
                "months": F.count("*").over(before_window)
                + F.count("*").over(after_window),
                "sales_before": round_money(F.sum("total_sales").over(before_window)),
                "sales_after": round_money(F.sum("total_sales").over(after_window)),
            }
        )
        .filter(F.col("months") == _MIN_SEASONAL_MONTHS)
        .withColumn(
            "level_shift", round_money(F.col("sales_after") - F.col("sales_before"))
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter("place = 1")
        .select(
            *keys,
            F.col("month_start").alias("change_month"),
            "sales_before",
            "sales_after",
            "level_shift",
        )
    )


def replace_outliers(
    order_lines: DataFrame,
    keys: Sequence[str] = ("category",),
    radius_days: int = 14,
    mad_threshold: float = 5,
) -> DataFrame:
    """Replace daily sales outliers with the rolling median over ``radius_days`` on each side (a Hampel filter).

    Calculations use cents because doubles represent half and quarter cents exactly, so rounding error
    never flags a day that is exactly on the threshold.
    """
    rolling_window = (
        Window.partitionBy(*keys)
        .orderBy("order_date")
        .rowsBetween(-radius_days, radius_days)
    )
    median = F.col("centre")
    mad = median_of_sorted(F.col("distances"))
    return (
        daily_series(order_lines, keys, total_sales=money_sum("sales"))
        .withColumn("cents", F.rint(F.col("total_sales") * 100))
        .withColumn(
            "nearby", F.sort_array(F.collect_list("cents").over(rolling_window))
        )
        .withColumn("centre", median_of_sorted(F.col("nearby")))
        .withColumn(
            "distances",
            F.sort_array(F.transform("nearby", lambda x: F.abs(x - median))),
        )
        .select(
            *keys,
            "order_date",
            "total_sales",
            (median / 100).alias("local_median"),
            ((mad > 0) & (F.abs(F.col("cents") - median) > mad_threshold * mad)).alias(
                "is_outlier"
            ),
        )
        .withColumn(
            "cleaned_sales", F.expr("IF(is_outlier, local_median, total_sales)")
        )
    )
