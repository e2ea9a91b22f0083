"""Tests that sketch estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from random import Random

import pytest

from tallyloom.operators.sketches import (
    PERCENTILES,
    QUANTILE_MEASURES,
    frequent_products,
    yearly_quantiles,
)
from tallyloom.plans.sketches import jobs
from tests.building import make_inferred_df, month
from tests.comparing import run_sql


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_order_and_customer_estimates_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT region, grain,
               CASE grain WHEN 'month' THEN date_trunc('month', order_date)
                          WHEN 'year' THEN date_trunc('year', order_date) END::DATE,
               count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain FROM order_lines WHERE order_date IS NOT NULL)
        GROUP BY ALL"""
    exact_counts = {row[:3]: row[3:] for row in run_sql(sql, data_dir)[1]}
    estimates = {
        row[:3]: row[3:] for row in jobs.approx_order_counts(spark, data_dir).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for group_key, (line_count, *distinct_counts) in exact_counts.items():
        assert estimates[group_key][0] == line_count
        assert list(estimates[group_key][1:]) == pytest.approx(
            distinct_counts, rel=0.05
        )


def test_quantiles_are_observed_values_within_rank_error_bound(spark, data_dir):
    agg_exprs = ", ".join(f"list({name} ORDER BY {name})" for name in QUANTILE_MEASURES)
    _, rows = run_sql(
        f"SELECT year(order_date), {agg_exprs} FROM sales_data GROUP BY ALL", data_dir
    )
    sorted_values = {
        (year, name): values
        for year, *columns in rows
        for name, values in zip(QUANTILE_MEASURES, columns)
    }
    estimates = jobs.approx_sales_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(sorted_values) * len(PERCENTILES)
    for year, name, percentile, count, estimate in estimates:
        values = sorted_values[year, name]
        low_rank = bisect_left(values, estimate)
        high_rank = bisect_right(values, estimate)
        assert count == len(values) and low_rank < high_rank
        assert (
            low_rank <= (percentile / 100 + 0.001) * count + 1
            and high_rank >= (percentile / 100 - 0.001) * count - 1
        )


def test_quantile_error_bound_holds_after_merging_many_full_sketches(spark):
    ranks_df = spark.range(2_000_000, numPartitions=20).selectExpr(
        "double(id * 7919 % 2000000) AS place"
    )
    sales_df = ranks_df.selectExpr(
        "date '2024-01-01' AS order_date",
        *(f"place AS {name}" for name in QUANTILE_MEASURES),
    )
    for row in yearly_quantiles(sales_df).collect():
        assert row.quantile_value / 2_000_000 == pytest.approx(
            row.percent_point / 100, abs=0.001
        )


def test_frequent_products_include_all_heavy_hitters_and_no_rare_products(
    spark, data_dir
):
    sql = """
        SELECT year(order_date) AS year, product_id, count(*), sum(count(*)) OVER (PARTITION BY year)
        FROM order_lines WHERE order_date IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2"""
    heavy_hitters = {
        row[:2]: row for row in jobs.approx_frequent_products(spark, data_dir).collect()
    }
    for year, product_id, line_count, year_lines in run_sql(sql, data_dir)[1]:
        if row := heavy_hitters.get((year, product_id)):
            assert row.year_lines == year_lines and line_count >= 0.009 * year_lines
            assert abs(row.approx_lines - line_count) <= 0.001 * year_lines
        else:
            assert line_count < 0.01 * year_lines


def test_finds_product_at_threshold_when_cardinality_far_exceeds_sketch_capacity(spark):
    rare_products = [str(i) for i in Random(1).choices(range(60_000), k=98_101)]
    products = 1000 * ["on the limit"] + rare_products + 899 * ["too rare"]
    lines_df = make_inferred_df(
        spark,
        [{"product_id": product_id, "order_date": month(0)} for product_id in products],
    )
    for num_partitions in (1, 3):
        (heavy_hitter,) = frequent_products(lines_df.coalesce(num_partitions)).collect()
        assert (
            heavy_hitter.product_id == "on the limit"
            and abs(heavy_hitter.approx_lines - 1000) <= 100
        )
