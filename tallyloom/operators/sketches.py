"""Approximate aggregations using bounded-size sketches, so that only the sketches are shuffled or stored."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.measures import sum_columns
from tallyloom.functions.periods import order_month_start, order_year, period_start
from tallyloom.functions.rows import explode_entries
from tallyloom.operators.large_groups import with_task_group

# 2^12 registers give a standard error of about 1.6% in at most 4 kB.
_HLL_PRECISION = 12

# A KLL sketch of this size takes about 200 kB and has a normalized rank error under 0.04% at 99% confidence.
_KLL_SIZE = 8192

QUANTILE_MEASURES = ("sales", "profit", "profit_margin")
PERCENTILES = (1, 10, 50, 80, 90, 99)


def build_monthly_sketches(order_lines: DataFrame) -> DataFrame:
    """Compute the line count and HyperLogLog sketches of order and customer IDs per region and month."""
    # Prefix every ID because the sketch ignores empty strings.
    prefix = F.lit("#")
    return (
        order_lines.filter("order_date IS NOT NULL")
        .groupBy("region", order_month_start())
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg(F.concat(prefix, "order_id"), _HLL_PRECISION).alias(
                "orders"
            ),
            F.hll_sketch_agg(F.concat(prefix, "customer_id"), _HLL_PRECISION).alias(
                "customers"
            ),
        )
    )


def estimate_order_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per region by month, year and overall.

    Requires only the output of ``build_monthly_sketches``.
    """
    periods = {
        grain: period_start("month_start", grain) for grain in ("month", "year", "all")
    }
    return (
        sketches.select("*", explode_entries(periods).alias("grain", "period_start"))
        .groupBy("region", "grain", "period_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
        )
    )


def yearly_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate quantiles of ``QUANTILE_MEASURES`` per year. Values are observed, not interpolated."""
    sketches = (
        F.kll_sketch_agg_double(name, _KLL_SIZE).alias(name)
        for name in QUANTILE_MEASURES
    )
    merged_sketches = (
        F.kll_merge_agg_double(name, _KLL_SIZE).alias(name)
        for name in QUANTILE_MEASURES
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    quantile_map = F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    return (
        with_task_group(sales.select(order_year(), *QUANTILE_MEASURES))
        .groupBy("year", "heat")
        .agg(F.count("*").alias("line_count"), *sketches)
        .groupBy("year")
        .agg(*sum_columns("line_count"), *merged_sketches)
        .unpivot(
            ["year", "line_count"], list(QUANTILE_MEASURES), "measure_name", "sketch"
        )
        .select("*", F.explode(quantile_map).alias("percent_point", "quantile_value"))
        .select("year", "measure_name", "percent_point", "line_count", "quantile_value")
    )


def frequent_products(order_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the products that appear on at least ``min_share`` of each year's order lines.

    A frequent-items sketch with ``n`` counters has an error of at most ``3.5 / n`` of the line count,
    regardless of row order. The sketch is sized for an error of ``min_share / 20`` and the threshold
    is lowered by the same amount, so any false positive has a share of at least ``0.9 * min_share``.
    """
    max_error = min_share / 20
    threshold = min_share - max_error
    top_k = ceil(1 / (threshold - max_error))
    num_counters = ceil(3.5 / max_error)
    top_products = F.expr(f"approx_top_k_estimate(sketch, {top_k})")
    return (
        with_task_group(
            order_lines.filter("order_date IS NOT NULL AND product_id IS NOT NULL")
        )
        .groupBy(order_year(), "heat")
        .agg(
            F.count("*").alias("year_lines"),
            F.expr(f"approx_top_k_accumulate(product_id, {num_counters}) AS sketch"),
        )
        .groupBy("year")
        .agg(
            *sum_columns("year_lines"),
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
        .select(
            "year",
            "year_lines",
            F.inline(top_products).alias("product_id", "approx_lines"),
        )
        .filter(F.col("approx_lines") >= threshold * F.col("year_lines"))
        .select("year", "product_id", "year_lines", "approx_lines")
    )
