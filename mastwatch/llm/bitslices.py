"""A bit-sliced index of integer vectors, searched by bitmap arithmetic (Rinfret, O'Neil and O'Neil, 2001).

A bit-sliced number is an array whose first axis is the bit position, least significant first, and whose last axis
packs 64 rows into each word. Each machine operation therefore processes 64 rows.
"""

from dataclasses import dataclass

import numpy as np

_ALL_BITS = ~np.uint64(0)


@dataclass(frozen=True)
class SlicedIndex:
    """An index with rows sorted by `ids`. `slices[bit, attribute]` is the bitmap for that bit of `value - lows`."""

    ids: np.ndarray
    lows: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, codes: np.ndarray) -> "SlicedIndex":
        order, mins = np.argsort(ids), codes.min(axis=0)
        values = np.ascontiguousarray((codes[order] - mins).T).view(np.uint64)
        bits = np.arange(max(1, int(values.max()).bit_length()), dtype=np.uint64)
        return cls(
            ids[order],
            mins,
            np.stack([_pack_bits(values >> bit & np.uint64(1)) for bit in bits]),
        )

    def top(
        self, weights: np.ndarray, query_ids: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query index, id, score) for the top `k` rows by inner product per query, excluding self-matches."""
        sums, score_offsets = self._weighted_sums(weights)
        selected, tied = map(
            _unpack_bits,
            _select_top_k(sums, _pack_bits(self.ids != query_ids[:, None]), k),
        )
        # Tied rows are equal in every slice, so fill the remaining slots with the smallest ids.
        n_remaining = k - selected.sum(axis=1, keepdims=True)
        query_idx, row_idx = np.nonzero(
            selected | tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= n_remaining)
        )
        bits = sums[:, query_idx, row_idx // 64] >> (row_idx % 64).astype(
            np.uint64
        ) & np.uint64(1)
        scores = (
            2 ** np.arange(len(sums), dtype=object) @ bits.astype(object)
            + score_offsets[query_idx]
        )
        return query_idx, self.ids[row_idx], scores.astype(np.int64)

    def _weighted_sums(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return bit-sliced scores for every query and row, and the per-query offset to add for the true score.

        Uses shift-and-add: for each weight bit, sum the attributes whose weight has that bit set. Negative weights
        use the attribute's complement, which avoids subtraction.
        """
        n_bits, n_attributes, n_words = self.slices.shape
        terms = np.concatenate(
            [self.slices, ~self.slices, np.zeros((n_bits, 1, n_words), np.uint64)],
            axis=1,
        )
        term_idx = np.arange(n_attributes) + n_attributes * (weights < 0)
        magnitudes = np.abs(weights)
        bigint_weights = weights.astype(object)
        max_sum = (2**n_bits - 1) * np.abs(bigint_weights).sum(axis=1).max()
        sums = np.zeros(
            (max(1, max_sum.bit_length()), len(weights), n_words), np.uint64
        )
        for bit in range(int(magnitudes.max()).bit_length()):
            has_bit = magnitudes >> bit & 1 == 1
            if n_terms := has_bit.sum(axis=1).max():
                active_idx = np.sort(
                    np.where(has_bit, term_idx, 2 * n_attributes), axis=1
                )[:, :n_terms]
                sums[bit:] = add(sums[bit:], _total(terms.take(active_idx.T, axis=1)))[
                    : len(sums) - bit
                ]
        return sums, bigint_weights @ self.lows.astype(object) + (
            2**n_bits - 1
        ) * np.minimum(bigint_weights, 0).sum(axis=1)


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced numbers with a ripple-carry adder."""
    shorter, longer = sorted((left, right), key=len)
    result = np.empty((len(longer) + 1, *longer.shape[1:]), np.uint64)
    carry = np.zeros(longer.shape[1:], np.uint64)
    for bit, a in enumerate(longer):
        b = shorter[bit] if bit < len(shorter) else np.uint64(0)
        half_sum = a ^ b
        np.bitwise_xor(half_sum, carry, out=result[bit])
        carry &= half_sum
        carry |= a & b
    result[-1] = carry
    return result


def _total(numbers: np.ndarray) -> np.ndarray:
    """Sum bit-sliced numbers over the second axis with a vectorised pairwise tree reduction."""
    while (count := numbers.shape[1]) > 1:
        if count % 2:
            numbers = np.concatenate([numbers, np.zeros_like(numbers[:, :1])], axis=1)
        numbers = add(*np.split(numbers, 2, axis=1))
    return numbers[:, 0]


def _select_top_k(
    sums: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-query bitmaps of the rows guaranteed to be in the top `k` and those tied for the remaining slots."""
    selected = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in sums[::-1]:
        tentative = selected | tied & bit_slice
        accept_mask = np.where(
            np.bitwise_count(tentative).sum(axis=1, keepdims=True) < k,
            _ALL_BITS,
            np.uint64(0),
        )
        selected |= tentative & accept_mask
        tied = tied & (bit_slice ^ accept_mask)
    return selected, tied


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(flags), -(-flags.shape[1] // 64) * 64), bool)
    padded[:, : flags.shape[1]] = flags
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def _unpack_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        bitmaps.astype("<u8").view(np.uint8), axis=1, bitorder="little"
    ).view(bool)
