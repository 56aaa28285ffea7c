"""Isolation forest (Liu, Ting and Zhou, 2008), with training and traversal vectorised across all trees."""

import math
from dataclasses import dataclass

import numpy as np

_ROWS_PER_BATCH = 128


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of `trees` random trees, each fitted on `sample` readings. Anomalies have short path lengths.

    Each tree is stored as a complete binary tree in heap order: node i has children 2i and 2i + 1. A node that
    can't be split routes every row left, so all readings traverse the same number of levels.
    """

    trees: int = 100
    sample: int = 256
    seed: int = 0

    name = "iforest"

    def may_be_drawn(self, row_ids: np.ndarray, n_readings: int) -> np.ndarray:
        """Return a mask of the rows any tree could sample from a group of `n_readings`, so the rest can be skipped.

        The hash threshold is over twice the expected cutoff; the probability of missing a needed row is below 1e-20.
        """
        threshold = np.uint64(
            min((2 * self.sample + 64) * 2**64 // n_readings, 2**64 - 1)
        )
        return np.any(
            [self._draws(row_ids, tree) <= threshold for tree in range(self.trees)],
            axis=0,
        )

    def fit(self, row_ids: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return each tree's split features, split values and normalised leaf path lengths as one flat array.

        Each tree samples the readings with the lowest hash of seed, tree index and `row_id`.
        """
        rng = np.random.default_rng(self.seed)
        sample_size = min(self.sample, len(features))
        depth = max(math.ceil(math.log2(sample_size)), 1)
        sample_indices = [
            np.argpartition(self._draws(row_ids, tree), sample_size - 1)[:sample_size]
            for tree in range(self.trees)
        ]
        samples = features[np.concatenate(sample_indices)]
        tree = np.repeat(np.arange(self.trees), sample_size)
        node = np.ones(len(samples), dtype=int)
        split_features, split_values, path_lengths = np.zeros((3, self.trees, 2**depth))
        n_splits = np.zeros(len(samples))
        for _ in range(depth):
            flat_node = tree * 2**depth + node
            order = np.argsort(flat_node, kind="stable")
            active_nodes, starts = np.unique(flat_node[order], return_index=True)
            mins, maxs = np.minimum.reduceat(
                samples[order], starts
            ), np.maximum.reduceat(samples[order], starts)
            feature_idx = np.where(maxs > mins, rng.random(mins.shape), -1).argmax(
                axis=1
            )
            low, high = (
                bounds[np.arange(len(active_nodes)), feature_idx]
                for bounds in (mins, maxs)
            )
            threshold = np.minimum(
                low + rng.random(len(active_nodes)) * (high - low),
                np.nextafter(high, low),
            )
            split_features.flat[active_nodes], split_values.flat[active_nodes] = (
                feature_idx,
                np.where(high > low, threshold, np.inf),
            )
            n_splits += np.isfinite(split_values[tree, node])
            node = 2 * node + (
                samples[np.arange(len(samples)), split_features[tree, node].astype(int)]
                > split_values[tree, node]
            )
        leaf = tree * 2**depth + node - 2**depth
        path_lengths.flat[leaf] = (
            n_splits + _average_path_length(np.bincount(leaf)[leaf])
        ) / _average_path_length(np.array(max(sample_size, 2)))
        # Path lengths rounded to float32 sum exactly, so identical readings get the same score in any batch.
        return np.stack(
            [split_features, split_values, path_lengths.astype(np.float32)]
        ).ravel()

    def score(
        self,
        weights: np.ndarray,
        features: np.ndarray,
        mean: np.ndarray,
        std: np.ndarray,
    ):
        """Compute the anomaly score, 2 ** -(mean path length / expected path length). Features need no scaling."""
        split_features, split_values, path_lengths = weights.reshape(3, self.trees, -1)
        # With each level's nodes concatenated across trees, the children of index i are at 2i and 2i + 1.
        levels = [
            slice(2**level, 2 ** (level + 1))
            for level in range(path_lengths.shape[1].bit_length() - 1)
        ]
        levels = [
            (
                split_features[:, level].ravel().astype(int),
                split_values[:, level].ravel(),
            )
            for level in levels
        ]
        path_lengths, total_lengths = path_lengths.ravel(), []
        for start in range(0, len(features), _ROWS_PER_BATCH):
            batch = features[start : start + _ROWS_PER_BATCH]
            row_offsets = np.arange(len(batch)) * batch.shape[1]
            node = np.repeat(np.arange(self.trees)[:, None], len(batch), axis=1)
            for level_features, level_values in levels:
                goes_right = batch.take(
                    level_features.take(node) + row_offsets
                ) > level_values.take(node)
                node += node
                node += goes_right
            total_lengths.append(path_lengths.take(node).sum(axis=0))
        return np.exp2(-np.concatenate(total_lengths) / self.trees), None

    def _draws(self, row_ids: np.ndarray, tree: int) -> np.ndarray:
        """Hash the row ids with SplitMix64, seeded from the model seed and the tree index."""
        state = np.random.SeedSequence([self.seed, tree]).generate_state(1, np.uint64)
        hashes = row_ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + state
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(multiplier)
        return hashes ^ hashes >> np.uint64(31)


def _average_path_length(size: np.ndarray) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of `size` readings."""
    n_others = np.maximum(size - 1, 1)
    return np.where(
        size > 2,
        2 * (np.log(n_others) + np.euler_gamma) - 2 * n_others / size,
        size - 1.0,
    )
