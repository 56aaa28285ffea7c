"""Seasonal ARIMA (Box and Jenkins, 1970), fitted by conditional least squares."""

import itertools
from dataclasses import dataclass

import numpy as np

from mastwatch.kernels.settings import RELATIVE_TOLERANCE

_BOUND = 0.99
_SEARCH_GRID = np.linspace(-0.95, 0.95, 39)
_REFINEMENT_STEPS = 14
_DAYS_PER_BLOCK = 512


@dataclass(frozen=True)
class Arima:
    """ARIMA(p, d, q)(P, D, Q) with drift.

    The model is parameterised by partial autocorrelations in [-0.99, 0.99], which keeps every candidate stationary
    and invertible. Fitting runs a grid search, then a random search with a shrinking radius around the best candidate.
    """

    order: tuple[int, int, int] = (1, 1, 1)
    seasonal_order: tuple[int, int, int] = (0, 0, 0)
    period: int = 7

    @property
    def name(self) -> str:
        return "sarima" if any(self.seasonal_order) else "arima"

    def fit(self, history: np.ndarray, first_day: int) -> dict:
        """Return the fitted `drift`, `ar` and `ma` coefficients, sum of squared errors `sse`, and `next` forecast."""
        diffs = np.convolve(history, self.differencing(), "valid")
        drift = float(diffs.mean())
        n_params = (
            self.order[0]
            + self.order[2]
            + self.seasonal_order[0]
            + self.seasonal_order[2]
        )

        def select_best(candidates: np.ndarray) -> tuple[np.ndarray, float]:
            candidate_sse, _ = _one_step_errors(
                diffs - drift, *self._coefficients(candidates)
            )
            return candidates[candidate_sse.argmin()], float(candidate_sse.min())

        rng = np.random.default_rng(0)
        if n_params <= 2:
            grid = np.array(list(itertools.product(_SEARCH_GRID, repeat=n_params)))
        else:
            grid = rng.choice(_SEARCH_GRID, (2000, n_params))
        # Put the all-zero candidate first so it wins the tie when every candidate fits the series exactly.
        best, sse = select_best(np.vstack([np.zeros((1, n_params)), grid]))
        for radius in 0.1 * 0.6 ** np.arange(_REFINEMENT_STEPS):
            neighbours = np.clip(
                best + rng.uniform(-radius, radius, (64, n_params)), -_BOUND, _BOUND
            )
            best, sse = select_best(np.vstack([best, neighbours]))
        ar, ma = self._coefficients(best[None])
        state = {"drift": drift, "ar": ar[0].tolist(), "ma": ma[0].tolist(), "sse": sse}
        return {**state, "next": float(self.forecast(state, history, first_day, 1)[0])}

    def forecast(
        self, state: dict, history: np.ndarray, first_day: int, horizon: int
    ) -> np.ndarray:
        """Recursively forecast `horizon` days after `history`, assuming future residuals are 0."""
        differencing = self.differencing()
        ar = np.array(state["ar"])
        ma = np.array(state["ma"])
        diffs = np.convolve(history, differencing, "valid") - state["drift"]
        residuals = _one_step_errors(diffs, ar[None], ma[None])[1][:, 0]
        values = list(history)
        diffs = list(diffs)
        residuals = list(residuals)
        for _ in range(horizon):
            diffs.append(
                _weighted_lag_sum(diffs, ar) + _weighted_lag_sum(residuals, ma)
            )
            residuals.append(0.0)
            values.append(
                diffs[-1] + state["drift"] - _weighted_lag_sum(values, differencing[1:])
            )
        return np.array(values[len(history) :])

    def differencing(self) -> np.ndarray:
        """Return the coefficients of the combined non-seasonal and seasonal differencing polynomial, from lag 0."""
        polynomial = np.ones(1)
        for lag in [1] * self.order[1] + [self.period] * self.seasonal_order[1]:
            polynomial = np.convolve(polynomial, [1, *[0] * (lag - 1), -1])
        return polynomial

    def _coefficients(self, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the AR and MA coefficients of each candidate, most recent lag first."""
        split_indices = np.cumsum(
            [self.order[0], self.seasonal_order[0], self.order[2]]
        )
        ar, seasonal_ar, ma, seasonal_ma = np.split(candidates, split_indices, axis=1)
        return -_lag_polynomial(ar, seasonal_ar, self.period), _lag_polynomial(
            -ma, -seasonal_ma, self.period
        )


@dataclass(frozen=True)
class SeasonalAr:
    """Seasonal ARIMA(1,0,0)(0,1,0) with a constant, fitted in closed form.

    Each day's seasonal difference (at lag `period`) is regressed on the previous day's by ordinary least squares.
    """

    period: int = 7

    name = "seasonal_ar"

    def fit(self, history: np.ndarray, first_day: int) -> dict:
        """Return the regression slope `phi` and the `intercept`. `phi` is 0 if the lagged differences are constant."""
        diffs = history[self.period :] - history[: -self.period]
        lagged, target = diffs[:-1], diffs[1:]
        has_variance = np.ptp(lagged) > RELATIVE_TOLERANCE * np.abs(history).max()
        phi = (
            float(np.cov(lagged, target, bias=True)[0, 1] / lagged.var())
            if has_variance
            else 0.0
        )
        return {"phi": phi, "intercept": float(target.mean() - phi * lagged.mean())}

    def forecast(
        self, state: dict, history: np.ndarray, first_day: int, horizon: int
    ) -> np.ndarray:
        values = list(history[-self.period - 1 :])
        for _ in range(horizon):
            diff = state["intercept"] + state["phi"] * (
                values[-1] - values[-self.period - 1]
            )
            values.append(values[-self.period] + diff)
        return np.array(values[self.period + 1 :])


def autoregression_error(
    history: np.ndarray, actual: np.ndarray, lag: int, order: int
) -> float:
    """Fit a least-squares AR model to the `lag`-day differences and return its forecast RMSE against `actual`.

    Returns NaN if the fit has no unique solution.
    """
    diffs = history[lag:] - history[:-lag]
    if len(diffs) <= order:
        return np.nan
    windows = np.lib.stride_tricks.sliding_window_view(diffs, order + 1)
    means = windows.mean(axis=0)
    lagged = (windows - means)[:, :-1]
    target = windows[:, -1] - means[-1]
    rank_tolerance = RELATIVE_TOLERANCE * np.abs(history).max() * np.sqrt(len(windows))
    if order and np.linalg.matrix_rank(lagged, tol=rank_tolerance) < order:
        return np.nan
    weights = np.linalg.lstsq(lagged, target, rcond=None)[0]
    intercept = means[-1] - weights @ means[:-1]
    values, diffs = list(history), list(diffs)
    for _ in actual:
        diffs.append(intercept + _weighted_lag_sum(diffs, weights[::-1]))
        values.append(values[-lag] + diffs[-1])
    return float(np.sqrt(np.mean((values[len(history) :] - actual) ** 2)))


def _weighted_lag_sum(values: list[float], weights: np.ndarray) -> float:
    return sum(weight * value for weight, value in zip(weights, reversed(values)))


def _lag_polynomial(
    nonseasonal: np.ndarray, seasonal: np.ndarray, period: int
) -> np.ndarray:
    """Build both lag polynomials from partial autocorrelations and return their product without its leading 1."""

    def pacf_to_polynomial(partials: np.ndarray) -> np.ndarray:
        polynomial = np.ones((len(partials), 1))
        for partial in partials.T:
            padded = np.pad(polynomial, ((0, 0), (0, 1)))
            polynomial = padded - partial[:, None] * padded[:, ::-1]
        return polynomial

    nonseasonal_poly = pacf_to_polynomial(nonseasonal)
    product = np.zeros(
        (len(nonseasonal_poly), nonseasonal_poly.shape[1] + period * seasonal.shape[1])
    )
    for power, factor in enumerate(pacf_to_polynomial(seasonal).T):
        product[:, power * period : power * period + nonseasonal_poly.shape[1]] += (
            factor[:, None] * nonseasonal_poly
        )
    return product[:, 1:]


def _one_step_errors(
    diffs: np.ndarray, ar: np.ndarray, ma: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's sum of squared one-step errors and its last q residuals, oldest first.

    The first p days only initialise the recursion, and their residuals count as 0. Days are processed in blocks
    to bound memory use when a mistyped year makes a series very long.
    """
    p, q = ar.shape[1], ma.shape[1]
    ma_reversed = ma[:, ::-1].T
    sse = np.zeros(len(ar))
    residuals = np.zeros((q, len(ar)))
    for start in range(p, len(diffs), _DAYS_PER_BLOCK):
        windows = np.lib.stride_tricks.sliding_window_view(
            diffs[start - p : start + _DAYS_PER_BLOCK], p + 1
        )
        block = np.vstack(
            [residuals, windows[:, -1:] - windows[:, :-1] @ ar[:, ::-1].T]
        )
        for day in range(q, len(block)):
            block[day] -= (ma_reversed * block[day - q : day]).sum(axis=0)
        sse = sse + (block[q:] ** 2).sum(axis=0)
        residuals = block[len(block) - q :]
    return sse, residuals
