"""Centred sums of squares and cross products for every column pair, over the rows where both are finite."""

import numpy as np

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6


class PairwiseMoments:
    """Accumulates moments over batches. Entry [a, b] of each matrix describes column a where a and b are finite."""

    def __init__(self, width: int):
        self.n, self.mean, self.squares, self.products = np.zeros((4, width, width))

    def add(self, rows: np.ndarray) -> None:
        """Merge a batch into the running moments, using the update of Chan, Golub and LeVeque (1979)."""
        n, mean, squares, products = _batch_moments(rows)
        batch_weight = n / np.maximum(self.n + n, 1)
        delta = mean - self.mean
        self.squares += squares + delta**2 * self.n * batch_weight
        self.products += products + delta * delta.T * self.n * batch_weight
        self.mean += delta * batch_weight
        self.n += n

    def by_pair(self) -> dict[str, np.ndarray]:
        """Return the moments in columnar form, with one row per column pair `a` < `b`."""
        a, b = np.triu_indices(len(self.n), 1)
        return {
            "a": a.astype(np.int32),
            "b": b.astype(np.int32),
            "n": self.n[a, b].astype(np.int64),
            "mean_a": self.mean[a, b],
            "mean_b": self.mean[b, a],
            "squares_a": self.squares[a, b],
            "squares_b": self.squares[b, a],
            "products": self.products[a, b],
        }


def _batch_moments(rows: np.ndarray) -> tuple[np.ndarray, ...]:
    is_finite = np.isfinite(rows)
    mask = is_finite.astype(float)
    shift = np.where(
        is_finite.any(axis=0),
        rows[is_finite.argmax(axis=0), np.arange(rows.shape[1])],
        0,
    )
    shifted = np.where(is_finite, rows - shift, 0)
    n = mask.T @ mask
    sums = shifted.T @ mask
    raw_squares = (shifted**2).T @ mask
    shifted_mean = sums / np.maximum(n, 1)
    mean = shift[:, None] + shifted_mean
    squares = raw_squares - sums * shifted_mean
    products = shifted.T @ shifted - sums * shifted_mean.T
    # A column that is (nearly) constant only in the rows shared with another loses precision; recompute those pairs.
    for a, b in np.argwhere(squares < _CANCELLATION_TOLERANCE * raw_squares):
        pair = rows[is_finite[:, a] & is_finite[:, b]][:, [a, b]]
        pair_mean = pair[0] + (pair - pair[0]).mean(axis=0)
        centred = pair - pair_mean
        mean[a, b], squares[a, b] = pair_mean[0], centred[:, 0] @ centred[:, 0]
        products[a, b] = products[b, a] = centred[:, 0] @ centred[:, 1]
    return n, mean, squares, products
