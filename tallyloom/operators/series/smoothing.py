"""Holt-Winters exponential smoothing with additive trend and seasonality, for packed series."""

from collections import defaultdict
from itertools import product

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit

from tallyloom.functions import ColumnOrName
from tallyloom.functions.batches import apply_batch_udf
from tallyloom.operators.series.fitting import MAX_STEPS, gaussian_aic, least_squares
from tallyloom.operators.series.shaping import drop_last_points

DAMPING_RANGE = (0.8, 0.995)
# Multi-start grid of initial logits for the level, trend and seasonal smoothing parameters and the damping factor.
# Each candidate is optimized for a few steps, and only those with the lowest loss are optimized fully.
_INITIAL_PARAMS = np.array(
    list(product((-2.5, -0.5, 2.0), (-2.5, 1.5), (-2.5, 1.0), (1.5,)))
)
_SCREENING_STEPS, _FINALISTS = 4, 3
_SERIES_BATCH_SIZE = 64


def holt_winters(
    values: ColumnOrName,
    period: int,
    damped: Column | bool,
    holdout: Column | int,
    max_steps: int = MAX_STEPS,
) -> Column:
    """Fit on all but the last `holdout` points by minimizing one-step-ahead squared error, then forecast the holdout.

    Returns a struct of `predictions`, `aic` (null for a perfect fit) and `converged`, or null if the training data
    is shorter than two periods. Series of equal length are fitted together in vectorized batches.
    """

    def forecast_batch(
        histories: list, damped_flags: list[bool], horizons: list[int]
    ) -> list[dict | None]:
        rows_by_config, results = defaultdict(list), {}
        for row, history in enumerate(histories):
            if history and len(history) >= 2 * period:
                rows_by_config[len(history), damped_flags[row], horizons[row]].append(
                    row
                )
        for (_, is_damped, horizon), rows in rows_by_config.items():
            for offset in range(0, len(rows), _SERIES_BATCH_SIZE):
                batch_rows = rows[offset : offset + _SERIES_BATCH_SIZE]
                series = np.array([histories[row] for row in batch_rows], dtype=float)
                results.update(
                    zip(
                        batch_rows,
                        _forecast(series, period, is_damped, horizon, max_steps),
                    )
                )
        return [results.get(row) for row in range(len(histories))]

    result_schema = "struct<predictions array<double>, aic double, converged boolean>"
    return apply_batch_udf(
        forecast_batch,
        result_schema,
        drop_last_points(values, holdout),
        lit(damped),
        lit(holdout),
    )


def _smooth(
    y: np.ndarray, params: np.ndarray, damped: bool, horizon: int = 0
) -> np.ndarray:
    """Return one-step-ahead predictions followed by `horizon` forecasts, for each row of `y` and parameter vector."""
    params = np.moveaxis(params, -1, 0).copy()
    alpha, beta, gamma, phi = (1 + np.tanh(params[:4] / 2)) / 2
    phi = (
        DAMPING_RANGE[0] + phi * (DAMPING_RANGE[1] - DAMPING_RANGE[0])
        if damped
        else 1.0
    )
    beta, gamma = alpha * beta, (1 - alpha) * gamma
    level = params[4]
    trend = params[5]
    season = params[6:]
    predictions = np.empty((y.shape[1] + horizon, *level.shape))
    for t in range(len(predictions)):
        trend *= phi
        level += trend
        predictions[t] = level + season[t % len(season)]
        if t < y.shape[1]:
            error = y[:, t, None] - predictions[t]
            level += alpha * error
            trend += beta * error
            season[t % len(season)] += gamma * error
    return predictions


def _optimize_params(
    y: np.ndarray, initial_params: np.ndarray, damped: bool, max_steps: int, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Optimize from each starting point and return the `top_k` parameter vectors per series, with convergence flags."""
    n_series, n_starts, n_params = initial_params.shape
    y_repeated = np.repeat(y, n_starts, axis=0)

    def compute_residuals(rows: np.ndarray, params: np.ndarray) -> np.ndarray:
        return y_repeated[rows].T[..., None] - _smooth(y_repeated[rows], params, damped)

    fitted_params, converged = least_squares(
        compute_residuals, initial_params.reshape(-1, n_params), max_steps
    )
    losses = (
        (compute_residuals(np.arange(len(fitted_params)), fitted_params[:, None]) ** 2)
        .sum(axis=0)
        .reshape(n_series, n_starts)
    )
    best_indices = (
        losses.argsort(axis=1, kind="stable")[:, :top_k]
        + n_starts * np.arange(n_series)[:, None]
    )
    return fitted_params[best_indices], converged[best_indices]


def _forecast(
    series: np.ndarray, period: int, damped: bool, horizon: int, max_steps: int
) -> list[dict]:
    n_series, n_obs = series.shape
    mean = series.mean(axis=1, keepdims=True)
    scale = np.ptp(series, axis=1, keepdims=True)
    y = (series - mean) / np.where(scale > 0, scale, np.inf)
    # Initialize the level, trend and seasonal states by regressing on time and seasonal dummies.
    design_matrix = np.column_stack(
        [
            np.ones(n_obs),
            np.arange(1, n_obs + 1),
            np.eye(period)[np.arange(n_obs) % period],
        ]
    )
    initial_states = np.einsum("st,kt->sk", y, np.linalg.pinv(design_matrix))[
        :, None
    ].repeat(len(_INITIAL_PARAMS), axis=1)
    initial_params = np.concatenate(
        [np.tile(_INITIAL_PARAMS, (n_series, 1, 1)), initial_states], axis=2
    )
    top_candidates, _ = _optimize_params(
        y, initial_params, damped, _SCREENING_STEPS, _FINALISTS
    )
    best_params, converged = _optimize_params(y, top_candidates, damped, max_steps, 1)
    predictions = _smooth(y, best_params, damped, horizon)[..., 0].T
    return [
        {
            "predictions": mean[i] + scale[i] * predictions[i, n_obs:],
            "aic": (
                gaussian_aic(variance * scale[i, 0] ** 2, n_obs, 4 + damped + period)
                if variance > 1e-20
                else None
            ),
            "converged": converged[i, 0],
        }
        for i, variance in enumerate(((predictions[:, :n_obs] - y) ** 2).mean(axis=1))
    ]
