"""Hierarchical forecast reconciliation across the total, regions, categories and (region, category) leaves.

Given leaf forecasts b, aggregate forecasts a, and the summing matrix S from leaves to aggregates, the
closest coherent forecasts are b + S'u, where (I + SS') u = a - Sb. The only unknowns are therefore one
correction per aggregate and month, and each leaf receives the corrections of its three aggregates.

The conjugate gradient method solves this system at scale. As in Spark ML's solvers, the leaves stay on the
executors, which compute the matrix-vector products, and only the vector of unknowns is exchanged with the driver.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.forecasting.arima import fit_models, forecast
from tallyloom.forecasting.intervals import HORIZON_MONTHS
from tallyloom.functions.measures import money_sum
from tallyloom.sources.scratch import materialize

NODE_KEYS = ("node_level", "region", "category")

# Upper bound on aggregate nodes times forecast months. Larger hierarchies are rejected.
MAX_UNKNOWNS = 1_000_000

# Maximum solver error in any forecast, relative to the largest forecast.
_TOLERANCE = 1e-9
_LEVELS = ("region", "category", "total")


def _node_key(*dimensions: str) -> Column:
    """Build a node key struct that keeps the given dimensions and sets the others to null."""
    fields = (
        F.col(name) if name in dimensions else F.lit(None).cast("string").alias(name)
        for name in NODE_KEYS[1:]
    )
    return F.struct(F.lit("_".join(dimensions) or "total").alias("node_level"), *fields)


def _sums() -> list[Column]:
    return [_node_key("region"), _node_key("category"), _node_key()]


def _explode_to_nodes(leaves: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each leaf row into one row for the leaf itself and one for each of its aggregates."""
    return leaves.select(
        F.inline(F.array(_node_key("region", "category"), *_sums())), *columns
    )


def _distribute_to_leaves(values: np.ndarray) -> Column:
    """Multiply ``values`` by S': for each leaf, sum the three entries indexed by its ``sums`` column."""
    values_array = F.from_json(F.lit(json.dumps(values.tolist())), "array<double>")
    return F.aggregate(
        "sums", F.lit(0.0), lambda acc, index: acc + F.get(values_array, index)
    )


def _aggregate_leaves(leaves: DataFrame, *values: Column | str) -> np.ndarray:
    """Multiply each column in ``values`` by S, summing the leaf values per aggregate and month."""
    value_cols = {
        f"value_{i}": F.col(value) if isinstance(value, str) else value
        for i, value in enumerate(values)
    }
    exploded = leaves.withColumns(value_cols).withColumn("unknown", F.explode("sums"))
    totals = exploded.groupBy("unknown").sum(*value_cols).toArrow().sort_by("unknown")
    return np.array([column.to_numpy() for column in totals.columns[1:]], float)


def _build_preconditioner(
    level: np.ndarray, month: np.ndarray, n_leaves: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Build an approximate solver that assumes every region sells every category, in proportion to leaf counts.

    Each month's matrix is then diagonal plus rank three and can be inverted with the Woodbury identity. This is
    exact for a complete region-category grid, and an incomplete grid needs only a few iterations.
    """
    diagonal = 1 + n_leaves
    bin_ids = 3 * month + level
    n_bins = 3 * (month.max(initial=0) + 1)
    leaves_per_month = np.bincount(bin_ids, n_leaves, n_bins)[::3]
    inner = np.multiply.outer(leaves_per_month.clip(1), np.linalg.inv(1 - np.eye(3)))
    inner += np.bincount(bin_ids, n_leaves**2 / diagonal, n_bins).reshape(
        -1, 3, 1
    ) * np.eye(3)

    def solve(residual: np.ndarray) -> np.ndarray:
        coefs = np.linalg.solve(
            inner,
            np.bincount(bin_ids, n_leaves * residual / diagonal, n_bins).reshape(
                -1, 3, 1
            ),
        )
        return (residual - n_leaves * coefs.ravel()[bin_ids]) / diagonal

    return solve


def _solve_corrections(
    leaves: DataFrame, level: np.ndarray, month: np.ndarray, forecasts: np.ndarray
) -> np.ndarray:
    """Solve for the corrections by conjugate gradient, given each aggregate's level, month and base forecast."""
    bottom_up, n_leaves = _aggregate_leaves(leaves, "base_forecast", F.lit(1))
    residual = forecasts - bottom_up
    precondition = _build_preconditioner(level, month, n_leaves)
    abs_tolerance = _TOLERANCE * np.abs([forecasts, bottom_up / n_leaves]).max(
        initial=0
    )
    corrections = np.zeros(len(residual))
    direction = 0
    rho = 1
    # In exact arithmetic, this converges in at most as many iterations as there are unknowns per month.
    for _ in range(2 * len(residual) + 10):
        if not np.isfinite(residual).all():
            break
        if np.linalg.norm(residual) <= abs_tolerance:
            return corrections
        preconditioned = precondition(residual)
        direction = preconditioned + residual @ preconditioned / rho * direction
        rho = residual @ preconditioned
        matvec = (
            direction + _aggregate_leaves(leaves, _distribute_to_leaves(direction))[0]
        )
        step_size = rho / (direction @ matvec)
        corrections = corrections + step_size * direction
        residual = residual - step_size * matvec
    raise ArithmeticError(
        f"the forecasts could not be reconciled: they still differ by {np.linalg.norm(residual)}"
    )


def reconcile(base: DataFrame) -> DataFrame:
    """Add ``reconciled_forecast``, the least-squares coherent adjustment of each node's ``base_forecast``."""
    base = materialize(base)
    aggregates = (
        base.filter("node_level != 'region_category'").limit(MAX_UNKNOWNS + 1).toArrow()
    )
    if len(aggregates) > MAX_UNKNOWNS:
        raise ValueError(
            f"cannot reconcile more than {MAX_UNKNOWNS} forecasts of regions and categories"
        )
    unknowns = base.sparkSession.createDataFrame(
        aggregates.append_column(
            "unknown", [np.arange(len(aggregates), dtype=np.int32)]
        )
    )
    leaves = base.filter("node_level = 'region_category'")
    for name in _LEVELS:
        join_keys = [*{name} & {*NODE_KEYS}, "horizon_step"]
        lookup = unknowns.filter(F.col("node_level") == name).select(
            *join_keys, F.col("unknown").alias(f"{name}_sum")
        )
        leaves = leaves.join(F.broadcast(lookup), join_keys)
    leaves = materialize(
        leaves.select(
            *base.columns, F.array(*(f"{name}_sum" for name in _LEVELS)).alias("sums")
        )
    )

    level = np.array(
        [_LEVELS.index(name) for name in aggregates["node_level"].to_pylist()], int
    )
    corrections = _solve_corrections(
        leaves,
        level,
        aggregates["horizon_step"].to_numpy(),
        aggregates["base_forecast"].to_numpy(),
    )
    corrected = leaves.withColumn("handed_down", _distribute_to_leaves(corrections))
    return (
        _explode_to_nodes(
            corrected,
            "horizon_step",
            F.expr("base_forecast + handed_down AS reconciled_forecast"),
        )
        .unionByName(base, allowMissingColumns=True)
        .groupBy(*NODE_KEYS, "horizon_step")
        .agg(
            F.max("forecast_month").alias("forecast_month"),
            F.max("base_forecast").alias("base_forecast"),
            F.sum("reconciled_forecast").alias("reconciled_forecast"),
        )
        .select(*base.columns, "reconciled_forecast")
    )


def reconciled_forecast(series: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Forecast each node of a ``series.region_category_series`` independently, then reconcile the results."""
    node_series = (
        _explode_to_nodes(series, "month_start", "total_sales")
        .groupBy(*NODE_KEYS, "month_start")
        .agg(money_sum("total_sales").alias("total_sales"))
    )
    base = forecast(fit_models(node_series, NODE_KEYS), NODE_KEYS, horizon)
    return reconcile(
        base.selectExpr(
            *NODE_KEYS,
            "forecast_month",
            "horizon_step",
            "forecast_value AS base_forecast",
        )
    )
