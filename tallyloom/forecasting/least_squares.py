"""Estimate ARMA coefficients by conditional least squares, the only fitting step that needs an iterative solver.

The solver is vectorized over each Arrow batch. Arrays have time on the first axis and one
independent fit per column. For a zero-mean series w and backshift operator B, the model is

    (1 - ar1 B - ar2 B^2 - ...) w = (1 + ma1 B + ma2 B^2 + ...) (1 + seasonal_ma B^12) e
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEASONAL_PERIOD = 12

_BOUND = 0.99

# Convergence tolerance on the relative change in the sum of squared errors (SSE) per step.
_TOLERANCE = 1e-6

# Maximum number of values per solver batch. An outlying old date can make a series thousands of months long.
_MAX_BATCH_VALUES = 2**17


def coefficient_names(order: int) -> list[str]:
    """Return the coefficient names for models up to the given order."""
    return [
        *(f"{prefix}{lag}" for prefix in ("ar", "ma") for lag in range(1, order + 1)),
        "seasonal_ma",
    ]


def _pacf_to_coefficients(params):
    """Convert partial autocorrelations to coefficients. Any parameters within the bounds give a stable model."""
    order, ar, ma = len(params) // 2, [], []
    for new_ar, new_ma in zip(params[:order], params[order:-1]):
        ar = [
            *(
                coef - new_ar * reversed_coef
                for coef, reversed_coef in zip(ar, ar[::-1])
            ),
            new_ar,
        ]
        ma = [
            *(
                coef + new_ma * reversed_coef
                for coef, reversed_coef in zip(ma, ma[::-1])
            ),
            new_ma,
        ]
    return ar, ma, params[-1]


def _compute_residuals(w, observed, params):
    """Compute one-step-ahead residuals. Presample and missing values and their residuals are treated as 0."""
    ar, ma, seasonal_ma = _pacf_to_coefficients(params)
    residuals = w + np.zeros_like(ma[0])
    for lag, coef in enumerate(ar, 1):
        if np.any(coef):
            residuals[lag:] -= coef * w[:-lag]
    ma_terms = [(lag, coef) for lag, coef in enumerate(ma, 1) if np.any(coef)]
    if np.any(seasonal_ma):
        ma_terms += [
            (SEASONAL_PERIOD + lag, seasonal_ma * coef)
            for lag, coef in [(0, 1), *ma_terms]
        ]
    for t in range(len(residuals)):
        for lag, coef in ma_terms:
            if t >= lag:
                residuals[t] -= coef * residuals[t - lag]
        residuals[t] *= observed[t]
    return residuals


def _grid_search_ma(w, observed, order):
    """Grid-search ``ma1`` and ``seasonal_ma``. The grid is denser near the bounds, where the SSE curves most."""
    grid = _BOUND * np.sin(np.linspace(-np.pi / 2, np.pi / 2, 25))
    best_params = np.zeros((2 * order + 1, w.shape[1]))
    best_sse = (w**2).sum(axis=0)
    for seasonal_ma in grid:
        residuals = _compute_residuals(
            w[:, None], observed[:, None], (0, grid[:, None], seasonal_ma)
        )
        sse = np.einsum("tgf,tgf->gf", residuals, residuals)
        improved = sse.min(axis=0) < best_sse
        best_sse[improved] = sse.min(axis=0)[improved]
        best_params[order, improved], best_params[-1, improved] = (
            grid[sse.argmin(axis=0)][improved],
            seasonal_ma,
        )
    return best_params


def _levenberg_marquardt_step(w, observed, free_mask, params, damping):
    """Take one bounded Levenberg-Marquardt step. Return the new parameters and the relative SSE reduction."""
    epsilon = 1e-6
    free_idx = np.flatnonzero(free_mask.any(axis=1))
    perturbations = np.column_stack(
        [np.zeros(len(params)), epsilon * np.eye(len(params))[:, free_idx]]
    )
    perturbed = _compute_residuals(
        w[:, None], observed[:, None], params[:, None] + perturbations[..., None]
    )
    residuals = perturbed[:, 0]
    jacobian = (perturbed[:, 1:] - perturbed[:, :1]) / epsilon
    neg_gradient = -np.einsum("tkf,tf->kf", jacobian, residuals)
    update_mask = free_mask[free_idx] & ~(
        (np.abs(params[free_idx]) >= _BOUND) & (neg_gradient * params[free_idx] > 0)
    )
    jacobian *= update_mask
    sse = (residuals**2).sum(axis=0)
    hessian = np.einsum("tkf,tlf->fkl", jacobian, jacobian) + np.multiply.outer(
        damping * sse, np.eye(len(free_idx))
    )
    new_params = params.copy()
    new_params[free_idx] += np.linalg.solve(
        hessian, (neg_gradient * update_mask).T[..., None]
    )[..., 0].T
    new_params = new_params.clip(-_BOUND, _BOUND)
    return (
        new_params,
        1 - (_compute_residuals(w, observed, new_params) ** 2).sum(axis=0) / sse,
    )


def _minimize(w, observed, free_mask, params):
    """Take damped steps until each fit meets the tolerance. Return the parameters and per-fit convergence flags.

    The loop always terminates: a step either reduces the SSE by the tolerance or increases the damping eightfold.
    """
    damping, active_fits = np.full(w.shape[1], 0.1), np.flatnonzero(
        free_mask.any(axis=0) & w.any(axis=0)
    )
    converged = np.ones(w.shape[1], bool)
    while len(active_fits):
        new_params, gain = _levenberg_marquardt_step(
            *(
                arr.take(active_fits, -1)
                for arr in (w, observed, free_mask, params, damping)
            )
        )
        params[:, active_fits[gain > 0]] = new_params[:, gain > 0]
        damping[active_fits] = np.maximum(
            damping[active_fits] * np.where(gain > 0, 0.5, 8), 1e-6
        )
        converged[active_fits] = np.isfinite(gain)
        active_fits = active_fits[np.abs(gain) > _TOLERANCE]
    return params, converged


def _fit_batch(series, free_mask, use_grid_search):
    """Fit a batch and return one row per series. Shorter series are padded with missing values."""
    lengths = np.array([len(values) for values in series])
    w = np.full((lengths.max(), len(lengths)), np.nan)
    w.T[np.arange(lengths.max()) < lengths[:, None]] = np.concatenate(series)
    observed = 1.0 - np.isnan(w)
    w[np.isnan(w)] = 0
    scaled = np.nan_to_num(w / np.abs(w).max(axis=0))
    order = len(free_mask) // 2
    initial_params = (
        _grid_search_ma(scaled, observed, order)
        if use_grid_search
        else np.zeros(free_mask.shape)
    )
    params, converged = _minimize(scaled, observed, free_mask, initial_params)
    residuals, (ar, ma, seasonal_ma) = _compute_residuals(
        w, observed, params
    ), _pacf_to_coefficients(params)
    return pd.DataFrame(
        dict(zip(coefficient_names(order), [*ar, *ma, seasonal_ma]))
    ).assign(
        squared_error=(residuals**2).sum(axis=0),
        converged=converged,
        errors=[residuals[:length, i][::-1].copy() for i, length in enumerate(lengths)],
    )


def fit_arma(
    series: Column, free_mask: list[Column], scan_moving_averages: bool = False
) -> Column:
    """Fit each row and return a struct of coefficients, ``squared_error``, ``converged`` and ``errors`` (latest first).

    ``series`` is a non-empty array of doubles, with NaN for missing months. ``free_mask`` marks each entry of
    ``coefficient_names`` as estimated (true) or fixed at 0. Optimization starts from 0. For a model with only ``ma1``
    and ``seasonal_ma``, ``scan_moving_averages`` uses a grid search to start near the global minimum instead.
    """

    def fit_arrow_batch(values: pd.Series, masks: pd.Series) -> pd.DataFrame:
        results = []
        # Bucket series by length to minimize padding.
        for max_length, bucket in values.groupby(
            values.map(lambda x: max(2 ** len(x).bit_length(), 128))
        ):
            batch_size = max(_MAX_BATCH_VALUES // max_length, 1)
            for offset in range(0, len(bucket), batch_size):
                row_idx = bucket.index[offset : offset + batch_size]
                with np.errstate(all="ignore"):
                    batch_result = _fit_batch(
                        list(values[row_idx]),
                        np.stack(masks[row_idx]).T,
                        scan_moving_averages,
                    )
                results.append(batch_result.set_index(row_idx))
        return pd.concat(results).sort_index()

    double_fields = ", ".join(
        f"{name} double"
        for name in (*coefficient_names(len(free_mask) // 2), "squared_error")
    )
    result_schema = f"{double_fields}, converged boolean, errors array<double>"
    # Mark the UDF nondeterministic so Catalyst evaluates it once per row, not once per accessed field.
    return F.pandas_udf(fit_arrow_batch, result_schema).asNondeterministic()(
        series, F.array(*free_mask)
    )
