"""An autoencoder whose reconstruction error is the anomaly score (Sakurada and Yairi, 2014)."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from mastwatch.kernels.optimiser import unflatten

_ROWS_PER_BATCH = 4096
# A smaller relative improvement could be floating-point noise from the summation order.
_MIN_IMPROVEMENT = 1e-6


class _LayerWeights(NamedTuple):
    """Per-layer views of a flat weight vector.

    The encoder and decoder each have fixed random hidden-layer weights (`into_*`) and trained output weights.
    """

    into_encoder: np.ndarray
    encoder: np.ndarray
    damping: np.ndarray
    into_decoder: np.ndarray
    decoder: np.ndarray


@dataclass(frozen=True)
class Autoencoder:
    """Autoencoder that compresses the standardised features to `bottleneck` latent units.

    The encoder and decoder are each a linear map plus a softsign hidden layer. Training starts from the PCA solution
    and makes `rounds` passes over the readings, with a damped Gauss-Newton step on both between passes. Each pass needs
    only the additive statistics from `sums`, so the result doesn't depend on how the readings are partitioned.

    Rare faults account for much of a KPI's variance, so a network that only minimised reconstruction error would
    learn to reconstruct them and fail to flag them. This model shrinks latent values beyond `typical` standard
    deviations and excludes such outliers from training, as long as that adds at most `slack` to the mean error.
    """

    bottleneck: int = 2
    hidden: int = 16
    encoder_hidden: int = 8
    rounds: int = 3
    ridge: float = 0.001
    caution: float = 0.01
    typical: float = 2.5
    slack: float = 0.12
    seed: int = 0

    name = "autoencoder"

    def start(self, correlation: np.ndarray) -> np.ndarray:
        """Return the initial training state, whose network is the PCA projection with latent shrinkage.

        A state concatenates the initial, best and trial weights, followed by the error of the best weights.
        """
        n_features = math.isqrt(len(correlation))
        rng = np.random.default_rng(self.seed)
        variances, components = _principal_axes(
            correlation.reshape(n_features, n_features), self.bottleneck
        )
        weights = np.zeros(sum(math.prod(shape) for shape in self._shapes(n_features)))
        layers = self._layers(weights, n_features)
        layers.encoder[:n_features], layers.decoder[: self.bottleneck] = (
            components,
            components.T,
        )
        for hidden_weights in (layers.into_decoder, layers.into_encoder):
            hidden_weights[:] = rng.normal(0, 0.7, hidden_weights.shape)
        # Set each latent unit's shrinkage so the added error stays within its share of `slack` for any data.
        error_budget = self.slack * n_features / self.bottleneck
        layers.damping[:] = self.typical * np.sqrt(variances), np.sqrt(
            error_budget / np.maximum(variances, error_budget)
        )
        return np.append(np.tile(weights, 3), np.inf)

    def sums(
        self, state: np.ndarray, features: np.ndarray, mean: np.ndarray, std: np.ndarray
    ) -> np.ndarray:
        """Compute the sufficient statistics that `advance` needs. They can be summed across batches and partitions."""
        rows, (initial, _, trial) = _standardise(features, mean, std), state[
            :-1
        ].reshape(3, -1)
        initial, trial = self._layers(initial, len(std)), self._layers(trial, len(std))
        batches = np.split(rows, range(_ROWS_PER_BATCH, len(rows), _ROWS_PER_BATCH))
        return sum(
            np.concatenate([stat.ravel() for stat in self._sums(initial, trial, batch)])
            for batch in batches
        )

    def advance(
        self, state: np.ndarray, sums: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Return the training state after one pass.

        Fits a decoder to the trial encoder. If the pair improves on the best error, it is accepted and the next trial
        takes another step. Otherwise the trial backtracks halfway to the best weights.
        """
        if not np.isfinite(sums).all():
            return state
        state = state.copy()
        initial, best, trial = state[:-1].reshape(3, -1)
        initial_layers = self._layers(initial, n_features)
        trial_layers = self._layers(trial, n_features)
        gram_size = len(trial_layers.decoder) + n_features
        n_encoder = trial_layers.encoder.size
        shapes = [
            (gram_size, gram_size),
            (gram_size, gram_size),
            (n_encoder, n_encoder + 1),
            (trial_layers.decoder.size, n_encoder),
        ]
        inlier_gram, total_gram, encoder_system, cross_terms = unflatten(sums, shapes)
        decoder = self._best_decoder(initial_layers, inlier_gram, total_gram)
        if decoder is None or (error := _squared_error(decoder, inlier_gram)) >= state[
            -1
        ] * (1 - _MIN_IMPROVEMENT):
            trial += (best - trial) / 2
            return state
        best[:] = trial
        self._layers(best, n_features).decoder[:] = decoder
        if np.array_equal(trial, initial):
            # The principal axes are already optimal for a linear decoder, so there is no gradient to follow yet.
            trial[:] = best
        else:
            state[-1] = error
            self._step(
                trial_layers, initial_layers, inlier_gram, encoder_system, cross_terms
            )
        return state

    @staticmethod
    def weights_of(state: np.ndarray) -> np.ndarray:
        """Return the best weights found so far."""
        return state[:-1].reshape(3, -1)[1]

    def score(
        self,
        weights: np.ndarray,
        features: np.ndarray,
        mean: np.ndarray,
        std: np.ndarray,
    ):
        """Return each reading's mean squared reconstruction error, and the reconstructions."""
        rows = _standardise(features, mean, std)
        layers = self._layers(weights, len(std))
        outputs = _deterministic_matmul(
            _forward(layers, rows, _deterministic_matmul)[2], layers.decoder
        )
        return sum(((outputs - rows) ** 2).T) / rows.shape[1], outputs

    def _shapes(self, n_features: int) -> list[tuple[int, int]]:
        n_latent_with_bias = self.bottleneck + 1
        encoder_shapes = [
            (n_features + 1, self.encoder_hidden),
            (n_features + 1 + self.encoder_hidden, self.bottleneck),
        ]
        return [
            *encoder_shapes,
            (2, self.bottleneck),
            (n_latent_with_bias, self.hidden),
            (n_latent_with_bias + self.hidden, n_features),
        ]

    def _layers(self, weights: np.ndarray, n_features: int) -> _LayerWeights:
        return _LayerWeights(*unflatten(weights, self._shapes(n_features)))

    def _sums(
        self,
        initial_layers: _LayerWeights,
        trial_layers: _LayerWeights,
        rows: np.ndarray,
    ) -> list[np.ndarray]:
        """Compute the sufficient statistics for one batch.

        The first two are Gram matrices of the decoder's inputs and targets, over inliers and over all rows. The other
        two use inliers only and multiply the Jacobian (outputs with respect to encoder weights) by itself and the
        residuals, and by the decoder's inputs.
        """
        # Select inliers with the initial network so that errors are comparable across passes.
        _, latent, decoder_inputs = _forward(initial_layers, rows)
        is_inlier = (np.abs(latent) <= initial_layers.damping[0]).all(axis=1)
        is_inlier &= (
            np.abs(decoder_inputs @ initial_layers.decoder - rows) <= self.typical
        ).all(axis=1)
        encoder_inputs, latent, decoder_inputs = _forward(trial_layers, rows)
        inputs_and_targets = np.hstack([decoder_inputs, rows])
        n_latent = self.bottleneck
        encoder_inputs, latent, decoder_inputs, rows = (
            values[is_inlier]
            for values in (encoder_inputs, latent, decoder_inputs, rows)
        )
        hidden_jacobian = (
            1 - np.abs(decoder_inputs[:, None, n_latent + 1 :])
        ) ** 2 * trial_layers.into_decoder[:n_latent]
        latent_jacobian = trial_layers.decoder[:n_latent] + np.tensordot(
            hidden_jacobian, trial_layers.decoder[n_latent + 1 :], 1
        )
        latent_jacobian *= (
            1 - trial_layers.damping[1] * (np.abs(latent) > trial_layers.damping[0])
        )[:, :, None]
        jacobian = np.einsum("ni,nko->noik", encoder_inputs, latent_jacobian).reshape(
            rows.size, trial_layers.encoder.size
        )
        residuals = (rows - decoder_inputs @ trial_layers.decoder).reshape(-1, 1)
        return [
            inputs_and_targets[is_inlier].T @ inputs_and_targets[is_inlier],
            inputs_and_targets.T @ inputs_and_targets,
            np.hstack([jacobian.T @ jacobian, jacobian.T @ residuals]),
            decoder_inputs.T
            @ jacobian.reshape(len(rows), rows.shape[1] * trial_layers.encoder.size),
        ]

    def _best_decoder(
        self,
        initial_layers: _LayerWeights,
        inlier_gram: np.ndarray,
        total_gram: np.ndarray,
    ) -> np.ndarray | None:
        """Run a backtracking line search from the initial decoder towards the least-squares decoder.

        Returns the first candidate whose mean error over all readings, computed exactly from `total_gram`, is within
        `slack` of the PCA projection's, or None if no step size qualifies.
        """
        n_inputs, n_features = initial_layers.decoder.shape
        step = np.linalg.solve(
            *self._decoder_equations(
                initial_layers.decoder, initial_layers, inlier_gram
            )
        )
        axes = initial_layers.encoder[:n_features]
        target_gram = total_gram[n_inputs:, n_inputs:]
        n_rows = total_gram[self.bottleneck, self.bottleneck]
        max_error = (
            np.trace(target_gram)
            - np.trace(axes.T @ target_gram @ axes)
            + self.slack * n_rows * n_features
        )
        decoders = (
            initial_layers.decoder + step_size * step
            for step_size in (1, 0.5, 0.25, 0.1, 0)
        )
        return next(
            (
                decoder
                for decoder in decoders
                if _squared_error(decoder, total_gram) <= max_error
            ),
            None,
        )

    def _decoder_equations(
        self,
        decoder: np.ndarray,
        initial_layers: _LayerWeights,
        inlier_gram: np.ndarray,
    ):
        """Return the normal equations for an update to `decoder`, ridge-regularised towards the initial decoder."""
        n_inputs = len(decoder)
        penalty = self.ridge * max(inlier_gram[self.bottleneck, self.bottleneck], 1)
        gram = inlier_gram[:n_inputs, :n_inputs] + penalty * np.eye(n_inputs)
        return (
            gram,
            inlier_gram[:n_inputs, n_inputs:]
            + penalty * initial_layers.decoder
            - gram @ decoder,
        )

    def _step(
        self,
        layers: _LayerWeights,
        initial_layers: _LayerWeights,
        inlier_gram: np.ndarray,
        encoder_system: np.ndarray,
        cross_terms: np.ndarray,
    ):
        """Apply one damped Gauss-Newton step to the encoder and decoder of `layers`, in place."""
        gram, decoder_rhs = self._decoder_equations(
            layers.decoder, initial_layers, inlier_gram
        )
        step_damping = (
            self.caution
            * max(inlier_gram[self.bottleneck, self.bottleneck], 1)
            * np.eye(layers.encoder.size)
        )
        decoder_block = np.kron(gram, np.eye(decoder_rhs.shape[1]))
        system = np.block(
            [
                [encoder_system[:, :-1] + step_damping, cross_terms.T],
                [cross_terms, decoder_block],
            ]
        )
        step = np.linalg.solve(system, np.append(encoder_system[:, -1], decoder_rhs))
        layers.encoder[:] += step[: layers.encoder.size].reshape(layers.encoder.shape)
        layers.decoder[:] += step[layers.encoder.size :].reshape(layers.decoder.shape)


def _forward(
    layers: _LayerWeights, rows: np.ndarray, matmul=np.matmul
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the inputs to `layers.encoder`, the latent code, and the inputs to `layers.decoder` after shrinkage."""

    def expand_features(values: np.ndarray, hidden_weights: np.ndarray) -> np.ndarray:
        with_bias = np.column_stack([values, np.ones(len(values))])
        pre_activation = matmul(with_bias, hidden_weights)
        return np.hstack([with_bias, pre_activation / (1 + np.abs(pre_activation))])

    encoder_inputs, (threshold, shrinkage) = (
        expand_features(rows, layers.into_encoder),
        layers.damping,
    )
    latent = matmul(encoder_inputs, layers.encoder)
    return (
        encoder_inputs,
        latent,
        expand_features(
            latent - shrinkage * (latent - np.clip(latent, -threshold, threshold)),
            layers.into_decoder,
        ),
    )


def _squared_error(decoder: np.ndarray, gram: np.ndarray) -> float:
    residual_map = np.vstack([decoder, -np.eye(decoder.shape[1])])
    return np.trace(residual_map.T @ gram @ residual_map)


def _standardise(features: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    return np.divide(features - mean, std, out=np.zeros(features.shape), where=std > 0)


def _principal_axes(
    correlation: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the variances of the top `n_components` principal components, and their axes as columns."""
    variances, axes = np.linalg.eigh(
        np.nan_to_num(correlation, posinf=0, neginf=0).round(6) + 0.0
    )
    return (
        np.maximum(variances[::-1][:n_components], 0),
        axes[:, ::-1][:, :n_components],
    )


def _deterministic_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply matrices with a fixed summation order. BLAS may round identical rows differently by position."""
    return sum(column[:, None] * weights for column, weights in zip(rows.T, matrix))
