"""Forecasts that exclude one-off spikes, carry level shifts forward, and decompose each month into components.

Each series is regressed on a linear trend and yearly seasonality. Forward selection adds the spike, level shift or
seasonal growth term that most reduces the squared error, until none is significant (Chen and Liu, JASA 88, 1993).
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.forecasting.intervals import CONFIDENCE_LEVEL, HORIZON_MONTHS, z_score
from tallyloom.forecasting.trend_and_season import SEASON_MIN_MONTHS, TREND_MIN_MONTHS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMPONENTS = ("trend", "seasonal", "level_shift", "spike")

# Significance threshold for events, in standard errors, and months required on each side of a level shift.
EVENT_SCORE_THRESHOLD = 3.5
LEVEL_SHIFT_MIN_MONTHS = 4


def _find_strongest_event(
    basis: np.ndarray, residuals: np.ndarray, growth: np.ndarray
) -> tuple[float, str, np.ndarray]:
    """Return the SSE reduction, component and regressor of the best spike, level shift or seasonal growth term.

    ``basis`` is an orthonormal basis for the current regressors, and ``residuals`` come from the current fit.
    """
    n_months = len(residuals)
    time = np.arange(len(growth))

    def reverse_cumsum(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values[::-1], axis=0)[::-1]

    def sse_reduction(
        residual_dot: np.ndarray,
        squared_norm: np.ndarray | float,
        basis_dot: np.ndarray,
    ) -> np.ndarray:
        orthogonal_squared_norm = squared_norm - np.sum(basis_dot**2, axis=-1)
        return residual_dot**2 / np.where(
            orthogonal_squared_norm > 1e-9, orthogonal_squared_norm, np.inf
        )

    spike_gains = sse_reduction(residuals, 1.0, basis)
    shift_gains = sse_reduction(
        reverse_cumsum(residuals), n_months - time[:n_months], reverse_cumsum(basis)
    )
    shift_gains[:LEVEL_SHIFT_MIN_MONTHS] = shift_gains[1 - LEVEL_SHIFT_MIN_MONTHS :] = 0
    past_growth = growth[:n_months]
    return max(
        (spike_gains.max(), "spike", time == spike_gains.argmax()),
        (shift_gains.max(), "level_shift", time >= shift_gains.argmax()),
        (
            sse_reduction(
                past_growth @ residuals, past_growth @ past_growth, past_growth @ basis
            ),
            "seasonal",
            growth,
        ),
        key=lambda event: event[0],
    )


def _decompose_series(values: np.ndarray, horizon: int) -> dict[str, np.ndarray]:
    """Return the ``COMPONENTS`` and ``standard_error`` for the historical and forecast months of one series."""
    n_months = len(values)
    time = np.arange(len(values) + horizon)
    values = np.where(np.isfinite(values), values, 0)
    scale = np.abs(values).max() or 1
    scaled_time = (time - n_months / 2) / n_months
    terms = [("trend", np.ones(len(time)))] + [("trend", scaled_time)] * (
        n_months >= TREND_MIN_MONTHS
    )
    if n_months >= SEASON_MIN_MONTHS:
        terms += [("seasonal", (time % 12 == month) - 1 / 12) for month in range(11)]
    while True:
        names, design = np.array([name for name, _ in terms]), np.column_stack(
            [column for _, column in terms]
        )
        basis, r_factor = np.linalg.qr(design[:n_months])
        effects = design * np.linalg.solve(r_factor, basis.T @ (values / scale))
        components = {
            component: effects[:, names == component].sum(axis=1)
            for component in COMPONENTS
        }
        residuals = values / scale - effects[:n_months].sum(axis=1)
        sse = residuals @ residuals
        degrees_of_freedom = n_months - len(terms)
        if sse < 1e-12 or n_months < 12 or 3 * degrees_of_freedom <= n_months:
            break
        sse_reduction, *event = _find_strongest_event(
            basis, residuals, components["seasonal"] * scaled_time
        )
        if sse_reduction * (degrees_of_freedom - 1) <= EVENT_SCORE_THRESHOLD**2 * (
            sse - sse_reduction
        ):
            break
        terms.append(event)
    leverage = np.sum(np.linalg.solve(r_factor.T, design.T) ** 2, axis=0)
    components["standard_error"] = np.sqrt(
        sse / max(degrees_of_freedom, 1) * (1 + leverage)
    )
    return {name: component * scale for name, component in components.items()}


def forecast_with_components(
    series: DataFrame,
    keys: Sequence[str],
    horizon: int = HORIZON_MONTHS,
    confidence_level: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Decompose the history of each gapless series and its ``horizon`` forecast months into additive components.

    Seasonality or trend is omitted if the series is too short to estimate it; the final fallback is the mean.
    """
    if horizon < 1:
        raise ValueError(f"the horizon must be at least 1, not {horizon}")

    def decompose_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("month_start")
        steps = np.arange(len(group) + horizon) - len(group) + 1
        result = group.take(np.minimum(steps, 0) + len(group) - 1).append_column(
            "step", pa.array(steps.clip(0), pa.int32())
        )
        for name, values in _decompose_series(
            group["total_sales"].to_numpy(), horizon
        ).items():
            result = result.append_column(name, pa.array(values))
        return result

    history = series.select(*keys, "month_start", F.col("total_sales").cast("double"))
    schema = f"{history.schema.toDDL()}, step int, {', '.join(f'{name} double' for name in COMPONENTS)}, standard_error double"
    is_actual = F.col("step") == 0
    fitted = F.expr(" + ".join(COMPONENTS))
    prediction = F.when(~is_actual, fitted)
    margin = z_score(confidence_level) * F.col("standard_error")
    return (
        history.groupBy(*keys)
        .applyInArrow(decompose_group, schema)
        .select(
            *keys,
            F.add_months("month_start", "step").alias("month_start"),
            F.when(is_actual, "actual").otherwise("forecast").alias("kind"),
            F.when(is_actual, F.col("total_sales")).alias("total_sales"),
            *COMPONENTS,
            F.when(is_actual, F.col("total_sales") - fitted)
            .otherwise(0.0)
            .alias("remainder"),
            prediction.alias("forecast_value"),
            (prediction - margin).alias("interval_lower"),
            (prediction + margin).alias("interval_upper"),
        )
    )
