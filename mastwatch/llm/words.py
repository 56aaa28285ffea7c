"""Vectorised tokenization and word hashing for batches of texts inside a task.

A word is a run of characters other than ASCII whitespace. A null text has no words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Slices of this size keep a task's arrays in the CPU cache. A longer text gets its own slice.
SLICE_BYTES = 2**20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * HASH_MULTIPLIER + right)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` values starting at each position. Windows that overrun the end are invalid."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes, np.roll(hashes, -step))
        current_width += step
    return hashes


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for every (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` between consecutive `offsets`. The last offset must equal `len(values)`."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about `target_bytes` bytes that cover `texts`. There is always at least one."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    )
    split_points = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, split_points, split_points[1:])


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes between consecutive `offsets`, without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets of a `large_binary` array without nulls. This is the inverse of `to_binary_array`."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively. Text `i` has words `bounds[i]` up to `bounds[i + 1]`.

    `data` holds the bytes of each text followed by a line feed, and `starts` and `ends` are word offsets into it.
    `translation_table` optionally maps each byte to a replacement, for example for case folding.
    """

    def __init__(self, texts: pa.Array, translation_table: np.ndarray | None = None):
        empty, line_feed = (
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")
        )
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, line_feed
        )
        data, self.byte_bounds = from_binary_array(terminated)
        self.data = data if translation_table is None else translation_table[data]
        self.in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 0x0D - 0x09)
        word_boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spelled(self) -> pa.Array:
        return to_binary_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends - self.starts)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each non-empty span of `data`, reading eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    hashes = mix64(uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_spans] - 1) // 8
    chunk_offsets = 8 * concat_ranges(np.ones_like(num_extra_chunks), num_extra_chunks)
    span_indices = np.repeat(long_spans, num_extra_chunks)
    chunks = (
        uint64_view[starts[span_indices] + chunk_offsets]
        & _PREFIX_BYTE_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
    )
    hashes[long_spans] += segment_sums(
        combine_hashes(chunk_offsets.astype(np.uint64), chunks),
        lengths_to_offsets(num_extra_chunks),
    )
    return combine_hashes(lengths.astype(np.uint64), hashes)


def ascii_lowercase_table() -> np.ndarray:
    """Return a byte translation table that maps A-Z to a-z."""
    return np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()


def word_counts(texts: pa.Array) -> pa.Array:
    return pa.array(
        np.concatenate(
            [TokenizedTexts(texts[row_slice]).counts for row_slice in slices(texts)]
        ),
        pa.int64(),
    )
