"""A piecewise-linear trend plus weekly seasonality (after Taylor and Letham, 2018), fitted by ridge regression."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Additive:
    """Additive forecaster with up to `changepoints` trend changepoints.

    Changepoints are at least a week apart, with none in the last two weeks. `bend_penalty` is the L2 penalty on
    slope changes. A `fourier_order` of 3 can represent any weekly pattern.
    """

    changepoints: int = 25
    fourier_order: int = 3
    bend_penalty: float = 20.0

    name = "additive"

    def fit(self, history: np.ndarray, first_day: int) -> dict:
        """Return the changepoints and weights fitted to `history`, which starts `first_day` days after 1970-01-01."""
        last_changepoint = len(history) - 14
        n_changepoints = int(np.clip(last_changepoint // 7, 0, self.changepoints))
        changepoint_days = (
            first_day + np.linspace(0, last_changepoint, n_changepoints + 1)[1:].round()
        )
        state = {
            "origin": first_day,
            "bends": changepoint_days.tolist(),
            "level": float(np.median(history)),
        }
        trend, weekly = self._features(
            state, range(first_day, first_day + len(history))
        )
        design = np.hstack([trend, weekly])
        penalties = np.zeros(design.shape[1])
        penalties[2 : trend.shape[1]] = self.bend_penalty
        augmented_design = np.vstack([design, np.diag(np.sqrt(penalties))])
        targets = np.concatenate([history - state["level"], np.zeros(len(penalties))])
        weights = np.linalg.lstsq(augmented_design, targets, rcond=None)[0]
        return {
            **state,
            "trend": weights[: trend.shape[1]].tolist(),
            "weekly": weights[trend.shape[1] :].tolist(),
        }

    def components(
        self, state: dict, days: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the trend and weekly seasonal components for `days`, given as days since 1970-01-01."""
        trend, weekly = self._features(state, days)
        return state["level"] + trend @ np.array(state["trend"]), weekly @ np.array(
            state["weekly"]
        )

    def forecast(
        self, state: dict, history: np.ndarray, first_day: int, horizon: int
    ) -> np.ndarray:
        """Forecast `horizon` days after `history`. Only its length is used, as the model depends on the date alone."""
        start = first_day + len(history)
        return np.add(*self.components(state, range(start, start + horizon)))

    def _features(
        self, state: dict, days: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        days = np.array(days)[:, None]
        weeks_since_changepoints = np.maximum(days - np.array(state["bends"]), 0) / 7
        angles = 2 * np.pi * (days % 7) * np.arange(1, self.fourier_order + 1) / 7
        trend = np.hstack(
            [np.ones_like(days), (days - state["origin"]) / 7, weeks_since_changepoints]
        )
        return trend, np.hstack([np.sin(angles), np.cos(angles)])
