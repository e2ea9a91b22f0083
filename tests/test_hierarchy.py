"""Tests that reconciled forecasts match the least-squares solution for small and large hierarchies."""

import numpy as np
import pytest

from tallyloom.forecasting.hierarchy import reconcile
from tallyloom.plans.forecasts import jobs
from tests.building import make_inferred_df, month
from tests.comparing import assert_same_rows, run_concurrently


def node_contains_pair(node, pair) -> bool:
    return node.region in (None, pair.region) and node.category in (None, pair.category)


def assert_least_squares(rows: list) -> None:
    assert rows
    for step in {row.horizon_step for row in rows}:
        nodes = [row for row in rows if row.horizon_step == step]
        pairs = [row for row in nodes if row.node_level == "region_category"]
        summing_matrix = np.array(
            [[node_contains_pair(node, pair) for pair in pairs] for node in nodes],
            dtype=float,
        )
        base = np.array([node.base_forecast for node in nodes])
        expected = summing_matrix @ np.linalg.lstsq(summing_matrix, base)[0]
        assert [node.reconciled_forecast for node in nodes] == pytest.approx(
            expected, abs=1e-7 * np.abs(base).max()
        )


def make_base_forecasts(spark, nodes: list[tuple]):
    columns = (
        "node_level",
        "region",
        "category",
        "base_forecast",
        "forecast_month",
        "horizon_step",
    )
    return make_inferred_df(
        spark, [dict(zip(columns, (*node, month(0), 1))) for node in nodes]
    )


SMALL_HIERARCHY = [
    ("total", None, None, 100.0),
    ("region", "", None, 20.0),
    ("region", "south", None, -5.0),
    ("category", None, "desks", 70.0),
    ("region_category", "", "desks", 30.0),
    ("region_category", "south", "desks", 10.0),
]


def test_reconcile_matches_least_squares_and_is_idempotent(spark):
    rows = reconcile(make_base_forecasts(spark, SMALL_HIERARCHY)).collect()
    assert_least_squares(rows)
    rerun_rows = reconcile(
        make_base_forecasts(
            spark, [(*row[:3], row.reconciled_forecast) for row in rows]
        )
    ).collect()
    assert [row.reconciled_forecast for row in rerun_rows] == pytest.approx(
        [row.base_forecast for row in rerun_rows]
    )


def test_reconcile_handles_large_ragged_hierarchy(spark):
    rng = np.random.default_rng(1)
    pairs = {
        (f"r{int(150 * x**2)}", f"c{int(60 * y**3)}") for x, y in rng.random((3300, 2))
    }
    nodes = [
        ("total", None, None),
        *(("region_category", *pair) for pair in sorted(pairs)),
    ]
    nodes += [("region", region, None) for region in sorted(dict(pairs))]
    nodes += [
        ("category", None, category)
        for category in sorted({category for _, category in pairs})
    ]
    assert len(nodes) > 2000
    assert_least_squares(
        reconcile(
            make_base_forecasts(spark, [(*node, rng.normal(0, 1000)) for node in nodes])
        ).collect()
    )


def test_reconcile_raises_on_nan_forecast(spark):
    with pytest.raises(ArithmeticError, match="could not be reconciled"):
        reconcile(
            make_base_forecasts(
                spark, [("total", None, None, float("nan")), *SMALL_HIERARCHY[1:]]
            )
        )


def test_job_reconciles_base_forecasts_for_edge_case_series(spark, awkward_dir):
    reconciled_rows, base_rows = run_concurrently(
        lambda job: job(spark, awkward_dir).collect(),
        jobs.forecast_reconciled,
        jobs.forecast_by_region_category,
    )
    assert_least_squares(reconciled_rows)
    assert_same_rows(
        [row[1:6] for row in reconciled_rows if row.node_level == "region_category"],
        [row[:5] for row in base_rows],
    )
