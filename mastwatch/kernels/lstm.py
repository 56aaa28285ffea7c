"""A single-layer LSTM (Hochreiter and Schmidhuber, 1997) that forecasts a week per forward pass."""

import math
from dataclasses import dataclass

import numpy as np

from mastwatch.kernels.optimiser import adam, unflatten
from mastwatch.kernels.settings import RELATIVE_TOLERANCE


@dataclass(frozen=True)
class Lstm:
    """Predicts the next `outputs` days from the previous `lookback` days.

    Each window is centred on the mean of its inputs, so the network learns shapes and tolerates trends that
    leave the training range. Training runs enough full, seeded epochs to reach at least `steps` steps,
    so every window is weighted equally regardless of series length.
    """

    lookback: int = 14
    outputs: int = 7
    hidden: int = 8
    steps: int = 120
    batch_size: int = 128
    learning_rate: float = 0.04
    weight_decay: float = 0.002
    seed: int = 0

    name = "lstm"

    def fit(self, history: np.ndarray, first_day: int) -> dict:
        """Return the `scale` and the trained `weights`. Training is skipped for a constant series."""
        windows = np.lib.stride_tricks.sliding_window_view(
            history, self.lookback + self.outputs
        )
        windows = windows - windows[:, : self.lookback].mean(axis=1, keepdims=True)
        scale = float(windows.std())
        rng = np.random.default_rng(self.seed)
        weights = rng.normal(
            0, self.hidden**-0.5, sum(np.prod(shape) for shape in self._shapes())
        )
        gate_weights, head_weights = unflatten(weights, self._shapes())
        head_weights[:] = 0
        gate_weights[-1] = np.repeat([0, 1, 0, 0], self.hidden)
        if scale <= RELATIVE_TOLERANCE * np.abs(history).max():
            return {"scale": 1.0, "weights": weights.tolist()}
        # Round to float32 to drop the last digits of the daily means, which depend on summation order.
        windows = (windows / scale).astype(np.float32).astype(float)
        steps_per_epoch = math.ceil(len(windows) / self.batch_size)
        permutations = (
            rng.permutation(len(windows))
            for _ in range(math.ceil(self.steps / steps_per_epoch))
        )
        batches = [
            np.sort(batch)
            for order in permutations
            for batch in np.array_split(order, steps_per_epoch)
        ]

        def compute_gradient(current_weights: np.ndarray, step: int) -> np.ndarray:
            return (
                self._gradient(current_weights, windows[batches[step]])
                + self.weight_decay * current_weights
            )

        return {
            "scale": scale,
            "weights": adam(
                weights, compute_gradient, len(batches), self.learning_rate
            ).tolist(),
        }

    def forecast(
        self, state: dict, history: np.ndarray, first_day: int, horizon: int
    ) -> np.ndarray:
        """Forecast the `horizon` days after `history`, autoregressively beyond the first `outputs` days."""
        values = np.asarray(history)
        weights = np.array(state["weights"])
        while len(values) < len(history) + horizon:
            window = values[-self.lookback :]
            predicted, _, _ = self._forward(
                weights, (window[None] - window.mean()) / state["scale"]
            )
            values = np.concatenate(
                [values, window.mean() + predicted[0] * state["scale"]]
            )
        return values[len(history) :][:horizon]

    def _shapes(self) -> list[tuple[int, int]]:
        """Return the weight shapes of the gates (input, forget, output, candidate) and the output head.

        The gates take [value, hidden state, bias] and the head takes [hidden state, bias].
        """
        return [(self.hidden + 2, 4 * self.hidden), (self.hidden + 1, self.outputs)]

    def _forward(self, weights: np.ndarray, inputs: np.ndarray):
        gate_weights, head_weights = unflatten(weights, self._shapes())
        size = self.hidden
        bias = np.ones((len(inputs), 1))
        hidden = cell = np.zeros((len(inputs), size))
        cache = []
        for value in inputs.T:
            gate_input = np.hstack([value[:, None], hidden, bias])
            logits = gate_input @ gate_weights
            gates = 0.5 + 0.5 * np.tanh(0.5 * logits[:, : 3 * size])
            candidate = np.tanh(logits[:, 3 * size :])
            prev_cell = cell
            cell = gates[:, size : 2 * size] * cell + gates[:, :size] * candidate
            tanh_cell = np.tanh(cell)
            hidden = gates[:, 2 * size :] * tanh_cell
            cache.append((gate_input, gates, candidate, prev_cell, tanh_cell))
        head_input = np.hstack([hidden, bias])
        return head_input @ head_weights, head_input, cache

    def _gradient(self, weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Compute the gradient of half the mean squared error by backpropagation through time."""
        gate_weights, head_weights = unflatten(weights, self._shapes())
        predicted, head_input, cache = self._forward(
            weights, windows[:, : self.lookback]
        )
        d_predicted = (predicted - windows[:, self.lookback :]) / predicted.size
        size = self.hidden
        d_gate_weights = np.zeros_like(gate_weights)
        d_hidden = d_predicted @ head_weights[:-1].T
        d_cell = 0.0
        for gate_input, gates, candidate, prev_cell, tanh_cell in reversed(cache):
            d_cell = d_cell + d_hidden * gates[:, 2 * size :] * (1 - tanh_cell**2)
            d_gates = np.hstack(
                [d_cell * candidate, d_cell * prev_cell, d_hidden * tanh_cell]
            )
            d_logits = np.hstack(
                [
                    d_gates * gates * (1 - gates),
                    d_cell * gates[:, :size] * (1 - candidate**2),
                ]
            )
            d_gate_weights += gate_input.T @ d_logits
            d_hidden = d_logits @ gate_weights[1:-1].T
            d_cell = d_cell * gates[:, size : 2 * size]
        return np.concatenate(
            [d_gate_weights.ravel(), (head_input.T @ d_predicted).ravel()]
        )
