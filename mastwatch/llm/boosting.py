"""Histogram-based gradient-boosted trees for binary classification, grown level-wise."""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees. At node `i` a row goes to `2i + 2` if its feature exceeds the threshold, else `2i + 1`."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def logits(self, rows: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(rows.T).ravel()
        total = np.zeros(len(rows))
        for tree in zip(self.features, self.thresholds, self.leaves):
            total += _predict_tree(columns, len(rows), *tree)
        return total


@dataclass(frozen=True)
class GradientBoosting:
    """Fits each tree on a seeded subsample of rows and features, as a Newton step on log loss with shrinkage."""

    trees: int = 80
    depth: int = 6
    rate: float = 0.25
    ridge: float = 1.0
    row_share: float = 0.25
    feature_share: float = 0.5
    seed: int = 0

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        rng, (n_rows, n_features) = np.random.default_rng(self.seed), rows.shape
        columns = np.ascontiguousarray(rows.T)
        bin_edges = np.array([_bin_edges(column) for column in columns])
        binned = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, columns)
            ],
            np.uint8,
        )
        logits, fitted_trees = np.zeros(n_rows), []
        for _ in range(self.trees):
            probs = np.exp(-np.logaddexp(0, -logits))
            # Always keep rows with large residuals; sample the rest and reweight by inverse sampling probability.
            sample_probs = np.clip(
                np.abs(labels - probs)
                / max(np.abs(labels - probs).mean(), 1e-9)
                * self.row_share,
                0.01,
                1,
            )
            row_idx = np.flatnonzero(rng.random(n_rows) < sample_probs)
            feature_idx = rng.permutation(n_features)[
                : max(1, round(n_features * self.feature_share))
            ]
            gradient = ((labels - probs) / sample_probs)[row_idx]
            hessian = (probs * (1 - probs) / sample_probs)[row_idx]
            features, bins, leaves = self._grow(
                binned[feature_idx][:, row_idx], gradient, hessian
            )
            fitted_trees.append(
                (
                    feature_idx[features],
                    bin_edges[feature_idx[features], bins],
                    self.rate * leaves,
                )
            )
            logits += _predict_tree(columns.ravel(), n_rows, *fitted_trees[-1])
        return BoostedTrees(*map(np.array, zip(*fitted_trees)))

    def _grow(
        self, binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        node, features, bins = np.zeros(len(gradient), np.int64), [], []
        for level in range(self.depth):
            histogram_idx = node * _NUM_BINS + binned
            grad_sum, hess_sum = (
                np.array(
                    [
                        np.bincount(idx, values, _NUM_BINS << level)
                        for idx in histogram_idx
                    ]
                )
                .reshape(len(binned), -1, _NUM_BINS)
                .cumsum(axis=2)
                for values in (gradient, hessian)
            )
            gain = grad_sum**2 / (hess_sum + self.ridge) + (
                grad_sum[..., -1:] - grad_sum
            ) ** 2 / (hess_sum[..., -1:] - hess_sum + self.ridge)
            split_feature, split_bin = np.divmod(
                gain.transpose(1, 0, 2).reshape(1 << level, -1).argmax(axis=1),
                _NUM_BINS,
            )
            features.append(split_feature)
            bins.append(split_bin)
            node = 2 * node + (
                binned[split_feature[node], np.arange(len(node))] > split_bin[node]
            )
        grad_sum, hess_sum = (
            np.bincount(node, values, 1 << self.depth) for values in (gradient, hessian)
        )
        return (
            np.concatenate(features),
            np.concatenate(bins),
            grad_sum / (hess_sum + self.ridge),
        )


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges: the distinct values for low cardinality, else quantiles. The last bin is unbounded."""
    edges = np.unique(column)
    if len(edges) >= _NUM_BINS:
        edges = np.unique(
            np.quantile(column, np.arange(1, _NUM_BINS) / _NUM_BINS, method="lower")
        )
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _predict_tree(
    columns: np.ndarray,
    n_rows: int,
    features: np.ndarray,
    thresholds: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    """Return each row's leaf value for one tree. `columns` is the feature matrix flattened in column-major order."""
    node = np.zeros(n_rows, np.int64)
    row_idx = np.arange(n_rows)
    offsets = features * n_rows
    for _ in range(len(leaves).bit_length() - 1):
        node = 2 * node + 1 + (columns[offsets[node] + row_idx] > thresholds[node])
    return leaves[node - len(features)]
