"""Fit one monthly time series in a Spark task. This module is pickled by value, so it must be self-contained."""

import numpy as np

# Prior standard deviation of each coefficient, relative to a typical month: the level, the trend
# per year, and the sine and cosine terms of the yearly and half-yearly seasonality.
_PRIOR_SCALES = np.array([10.0, 0.1, 0.3, 0.3, 0.05, 0.05])
_HALF_LIFE_MONTHS = 36
# Residuals beyond this many standard deviations are down-weighted (Huber, 1964).
_HUBER_THRESHOLD = 1.345
_MAD_TO_STDDEV = 1.4826
_MIN_NOISE = 0.01
_REFIT_ITERATIONS = 10


def forecast_series(
    months: np.ndarray, amounts: np.ndarray, horizon: int
) -> np.ndarray:
    """Forecast months 0 to ``horizon`` - 1 from the ``amounts`` at ascending negative offsets ``months``.

    Uses robust ridge regression: regularisation shrinks a noisy series towards its level, and Huber weights
    keep a single mistyped amount from being fitted as seasonality. Every month with data is used, with
    weights that decay with age. Missing months are zero-filled, except in gaps of over a year between
    observations, where they are treated as unknown.
    """
    gaps = np.diff(months, append=0)
    gaps[:-1][gaps[:-1] > 12] = 1
    train_months = np.concatenate(
        [np.arange(month, month + gap) for month, gap in zip(months, gaps)]
    )
    series = np.zeros(len(train_months))
    series[np.searchsorted(train_months, months)] = amounts
    scale = np.median(np.abs(amounts)) or 1.0
    series /= scale

    design = _build_design_matrix(train_months)
    recency_weights = 0.5 ** (-train_months / _HALF_LIFE_MONTHS)
    residuals = np.abs(series - np.median(series))
    for _ in range(_REFIT_ITERATIONS):
        noise_std = max(_MAD_TO_STDDEV * np.median(residuals), _MIN_NOISE)
        weighted = (
            design.T
            * recency_weights
            / np.maximum(residuals / (_HUBER_THRESHOLD * noise_std), 1.0)
        )
        coefs = np.linalg.solve(
            weighted @ design + np.diag((noise_std / _PRIOR_SCALES) ** 2),
            weighted @ series,
        )
        residuals = np.abs(series - design @ coefs)
    return np.maximum(_build_design_matrix(np.arange(horizon)) @ coefs, 0.0) * scale


def _build_design_matrix(months: np.ndarray) -> np.ndarray:
    years = months / 12
    fourier_terms = [
        func(2 * np.pi * frequency * years)
        for frequency in (1, 2)
        for func in (np.sin, np.cos)
    ]
    return np.column_stack([np.ones(len(years)), years, *fourier_terms])
