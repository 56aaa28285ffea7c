"""Seed-and-extend detection of periodic word runs, such as those left by looping generators and broken scrapers.

A run with period q matches itself shifted by q words, so it is a segment of the self-alignment diagonal at lag q.
That match is at least half the minimum run length, so n-grams of that length are indexed, and two occurrences of an
n-gram in the same text form a seed. Seeds are extended word by word, and the covered extent of each lag's diagonal
is tracked so that no segment is extended twice.

A text of one repeated word would produce a seed for every pair of positions. However, a longer period implies a
longer match, so lags are processed in bands of doubling size, with anchors sampled at a larger stride in each band.
This limits each band to a few seeds per word without missing any run.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from mastwatch.llm.frames import expand_struct
from mastwatch.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    to_binary_array,
    lengths_to_offsets,
    mix64,
    combine_hashes,
    concat_ranges,
    slices,
    segment_sums,
    window_hashes,
)

_INITIAL_STRIDE = 32


def collapse_runs(
    docs: DataFrame, min_length: int = 12, text_column: str = "text"
) -> DataFrame:
    """Collapse each periodic run to one period, adding the columns `runs`, `n_words`, `n_dropped` and `collapsed`.

    A run has a `start`, a `length` and a minimal `period`, all in words. It spans at least `min_length` words and two
    periods, and cannot be extended in either direction. Runs may overlap or nest, and are sorted by start and period.
    Words after the first period of any run are dropped along with their leading whitespace; the rest is unchanged.

    Each row is processed independently on its full text, however long, so there is no shuffle and duplicate rows get
    identical results. Null and empty texts have no runs and are returned unchanged. Other columns pass through
    unless their name collides with an output column.
    """
    if min_length < 2:
        raise ValueError("A run has at least two words.")

    def collapse_batch(texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts(texts)
        start, period, end = find_runs(words, min_length).T
        run_offsets = np.searchsorted(start, words.bounds)
        runs = pa.StructArray.from_arrays(
            [
                start - np.repeat(words.bounds[:-1], np.diff(run_offsets)),
                end - start,
                period,
            ],
            ["start", "length", "period"],
        )
        keep_mask = ~_coverage_mask(
            words.ends[start + period - 1], words.ends[end - 1], len(words.data)
        )
        keep_mask[words.byte_bounds[1:] - 1] = False
        collapsed = to_binary_array(
            words.data[keep_mask],
            lengths_to_offsets(segment_sums(keep_mask, words.byte_bounds)),
        )
        columns = {
            "runs": pa.ListArray.from_arrays(run_offsets, runs),
            "n_words": words.counts,
            "n_dropped": segment_sums(
                _coverage_mask(start + period, end, len(words.starts)), words.bounds
            ),
            "collapsed": pc.if_else(
                texts.is_valid(), collapsed.cast(pa.binary()), None
            ).view(pa.string()),
        }
        return pa.record_batch(columns).to_struct_array()

    @arrow_udf(
        "runs array<struct<start: long, length: long, period: long>>, n_words long, n_dropped long, collapsed string"
    )
    def collapse(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [collapse_batch(texts[batch_slice]) for batch_slice in slices(texts)]
        )

    return expand_struct(docs, collapse(col(text_column).cast("string")))


def find_runs(words: TokenizedTexts, min_length: int) -> np.ndarray:
    """Return all runs as sorted (start, period, end) rows, with positions given as indices into `words`."""
    word_ids = words.spelled().dictionary_encode().indices.to_numpy()
    hashes = mix64(word_ids.astype(np.uint64) + HASH_MULTIPLIER)
    width = (min_length + 1) // 2
    index = _NgramIndex(words, hashes, width)
    extender = _SeedExtender(words, word_ids, hashes, min_length)
    for min_lag in 2 ** np.arange(int(words.counts.max(initial=0) // 2).bit_length()):
        max_lag = 2 * min_lag - 1
        min_match = max(min_lag, min_length - max_lag, width)
        extender.extend(*index.seeds(min_lag, max_lag, stride=min_match - width + 1))
    return np.array(sorted(extender.runs()), np.int64).reshape(-1, 3)


class _NgramIndex:
    """Positional index of the `width`-word n-grams that occur more than once within the same text."""

    def __init__(self, words: TokenizedTexts, hashes: np.ndarray, width: int):
        positions = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - width + 1, 0)
        )
        ngram_hashes = combine_hashes(
            words.owners().astype(np.uint64), window_hashes(hashes, width)
        )[positions]
        _, ngram_ids, occurrences = np.unique(
            ngram_hashes, return_inverse=True, return_counts=True
        )
        self._entries = np.sort(
            (ngram_ids << 32 | positions)[occurrences[ngram_ids] > 1]
        )
        self._places = self._entries & 0xFFFFFFFF

    def seeds(
        self, min_lag: int, max_lag: int, stride: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and lags of matching n-gram pairs in the lag range that start at a multiple of `stride`."""
        anchors = np.flatnonzero(self._places % stride == 0)
        anchors = anchors[np.argsort(self._places[anchors])]
        lo, hi = np.searchsorted(
            self._entries, self._entries[anchors] + np.array([[min_lag], [max_lag + 1]])
        )
        positions = np.repeat(self._places[anchors], hi - lo)
        return positions, self._places[concat_ranges(lo, hi - lo)] - positions


class _SeedExtender:
    """Extends seeds into runs. Lag bands must be passed in ascending order so that minimal periods are found first.

    Hashes are only used to prune seeds. Every reported run is verified word by word.
    """

    def __init__(
        self,
        words: TokenizedTexts,
        word_ids: np.ndarray,
        hashes: np.ndarray,
        min_length: int,
    ):
        self._bounds = words.bounds
        self._owners = words.owners()
        self._symbols = word_ids
        self._min_length = min_length
        self._powers = np.cumprod(
            np.concatenate(
                [np.ones(1, np.uint64), np.full(len(word_ids), HASH_MULTIPLIER)]
            )
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * self._powers[:-1])]
        )
        self._period_of: dict[tuple[int, int], int] = {}
        # For each word, the end and period of the known run that contains it and ends last.
        self._run_end = np.zeros(len(word_ids), np.int64)
        self._run_period = np.ones(len(word_ids), np.int64)

    def runs(self) -> Iterator[tuple[int, int, int]]:
        return (
            (start, period, end) for (start, end), period in self._period_of.items()
        )

    def extend(self, positions: np.ndarray, lags: np.ndarray) -> None:
        """Extend the given seeds and record the resulting runs. Seeds must be sorted by position."""
        covered_until: dict[int, int] = {}
        for position, lag, text_start, text_end in self._promising(
            positions, lags
        ).tolist():
            if position < covered_until.get(lag, 0):
                continue
            text = self._symbols[text_start:text_end]
            offset = position - text_start
            covered_until[lag] = position + _common_prefix(
                text[offset:], text[offset + lag :]
            )
            start = position - _common_prefix(
                text[:offset][::-1], text[: offset + lag][::-1]
            )
            end = covered_until[lag] + lag
            # Multiples of a run's period produce the same span, so keep only the first.
            if (
                end - start >= max(self._min_length, 2 * lag)
                and (start, end) not in self._period_of
            ):
                self._period_of[start, end] = lag
                ends_later = self._run_end[start:end] < end
                (
                    self._run_end[start:end][ends_later],
                    self._run_period[start:end][ends_later],
                ) = (end, lag)

    def _promising(self, positions: np.ndarray, lags: np.ndarray) -> np.ndarray:
        """Return (position, lag, text start, text end) for seeds that could form a new run of sufficient length."""
        is_new = (positions + lags >= self._run_end[positions]) | (
            lags % self._run_period[positions] != 0
        )
        is_new &= self._owners[positions] == self._owners[positions + lags]
        positions, lags = positions[is_new], lags[is_new]
        text_starts = self._bounds[self._owners[positions]]
        text_ends = self._bounds[self._owners[positions] + 1]
        min_match = np.maximum(lags, self._min_length - lags)
        max_forward = np.minimum(min_match, text_ends - positions - lags)
        forward_match = np.zeros_like(positions)
        for step in 2 ** np.arange(int(max_forward.max(initial=0)).bit_length())[::-1]:
            trial_length = np.minimum(forward_match + step, max_forward)
            forward_match = np.where(
                self._may_match(positions, positions + trial_length, lags),
                trial_length,
                forward_match,
            )
        match_starts = positions - (min_match - forward_match)
        is_long_enough = (match_starts >= text_starts) & self._may_match(
            np.maximum(match_starts, text_starts), positions, lags
        )
        return np.column_stack([positions, lags, text_starts, text_ends])[
            is_long_enough
        ]

    def _may_match(
        self, starts: np.ndarray, ends: np.ndarray, lags: np.ndarray
    ) -> np.ndarray:
        prefix_sums = self._sums
        return (prefix_sums[ends] - prefix_sums[starts]) * self._powers[
            lags
        ] == prefix_sums[ends + lags] - prefix_sums[starts + lags]


def _common_prefix(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length, comparing in doubling strides so the cost is proportional to the result."""
    n_matched, limit = 0, min(len(left), len(right))
    while n_matched < limit:
        end = min(limit, 2 * n_matched + _INITIAL_STRIDE)
        mismatches = left[n_matched:end] != right[n_matched:end]
        if mismatches[first_mismatch := int(mismatches.argmax())]:
            return n_matched + first_mismatch
        n_matched = end
    return limit


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that marks the positions inside any [start, end) interval."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.subtract.at(deltas, ends, 1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
