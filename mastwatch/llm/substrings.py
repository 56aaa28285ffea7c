"""Removal of long repeated word sequences, found by recompression (Jeż, 2016; Kociumaka and others, 2024).

Each round replaces runs of one symbol, or pairs of a "left" and a "right" symbol, with new symbols. A symbol's id is
a hash of its children and its side is one bit of that id, so all tasks assign the same ids without sharing a
dictionary, and all rounds run in one Spark stage.

In each round, a window trims the symbol or run at either end that could merge with a symbol outside it. The rest,
its *core*, is a span of the text's symbols that depends only on the window's content. Equal windows therefore share
their high-level cores, which is used to find candidates, and trim the same symbols at every level, which is used to
verify them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length

from mastwatch.llm.frames import (
    join_lookup,
    temp_column_name,
    row_key,
    settle,
    expand_struct,
)
from mastwatch.llm.repeats import Entries, make_entries, find_duplicate_entries
from mastwatch.llm.words import (
    TokenizedTexts,
    to_binary_array,
    lengths_to_offsets,
    mix64,
    combine_hashes,
    concat_ranges,
    slices,
    segment_sums,
)

# Runs are rare, but a run-merging round trims both ends of every core, so runs are merged only once per this many rounds.
_RUN_DETECTION_INTERVAL = 8
_BYTES_PER_ANCHOR = 24


class ParseLevel(NamedTuple):
    """The symbol sequence before a recompression round.

    `names` holds the symbol ids, and `starts` holds their word offsets followed by the end offset. A core that starts
    at symbol i trims `ahead[i]` symbols from its start, and starts at `next_first[i]` in the next level. `behind` and
    `next_last` are the equivalents for a core that ends at symbol i.
    """

    names: np.ndarray
    starts: np.ndarray
    ahead: np.ndarray
    behind: np.ndarray
    next_first: np.ndarray
    next_last: np.ndarray


def parse_levels(word_hashes: np.ndarray) -> Iterator[ParseLevel]:
    """Yield successive recompression levels of `word_hashes` indefinitely."""
    symbols = word_hashes
    starts = np.arange(len(word_hashes) + 1)
    for round_idx in count():
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_run_round = round_idx % _RUN_DETECTION_INTERVAL == 0
        is_right = symbols & np.uint64(1 << round_idx % 64) > 0
        is_boundary[1:-1] = (
            symbols[1:] != symbols[:-1]
            if is_run_round
            else is_right[:-1] | ~is_right[1:]
        )
        bounds = np.flatnonzero(is_boundary)
        parent = np.cumsum(is_boundary[:-1]) - 1
        if is_run_round:
            positions = np.arange(len(symbols))
            left_trim = bounds[parent + 1] - positions
            right_trim = positions + 1 - bounds[parent]
        else:
            left_trim, right_trim = is_right, ~is_right
        yield ParseLevel(
            symbols,
            starts,
            left_trim,
            right_trim,
            parent + (left_trim > 0),
            parent - (right_trim > 0),
        )

        next_symbols = symbols[bounds[:-1]]
        group_sizes = np.diff(bounds)
        merged_idx = np.flatnonzero(group_sizes > 1)
        suffixes = (
            group_sizes[merged_idx].astype(np.uint64)
            if is_run_round
            else symbols[bounds[merged_idx] + 1]
        )
        next_symbols[merged_idx] = combine_hashes(next_symbols[merged_idx], suffixes)
        symbols, starts = next_symbols, starts[bounds]


@dataclass(frozen=True)
class Recompression:
    """Computes anchors and signatures for sliding windows of `window` words."""

    window: int

    def anchors(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each window's anchor: a hash of its highest core that still spans a quarter of the window.

        The hash covers the core's level and symbols, so equal windows have equal anchors. Adjacent windows usually
        share an anchor, so the result is run-length encoded as the anchor hash, first window and window count.
        """
        windows = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - self.window + 1, 0)
        )
        first, last, counts, results = (
            windows,
            windows + self.window - 1,
            np.ones_like(windows),
            [],
        )
        for level_idx, (level, next_level) in enumerate(
            pairwise(parse_levels(words.hashes()))
        ):
            next_first, next_last = level.next_first[first], level.next_last[last]
            is_active = next_level.starts[next_last + 1] - next_level.starts[
                next_first
            ] >= max(1, self.window // 4)
            prefix_sums = np.concatenate(
                [np.zeros(1, np.uint64), np.cumsum(level.names)]
            )
            finished = np.flatnonzero(~is_active)
            keys = mix64(
                prefix_sums[last[finished] + 1]
                - prefix_sums[first[finished]]
                + np.uint64(level_idx)
            )
            results.append((keys, windows[finished], counts[finished]))
            if not is_active.any():
                return tuple(map(np.concatenate, zip(*results)))
            first, last, windows, counts = (
                values[is_active] for values in (next_first, next_last, windows, counts)
            )
            distinct = np.flatnonzero(
                np.diff(first, prepend=-1) | np.diff(last, prepend=-1)
            )
            first, last, windows = first[distinct], last[distinct], windows[distinct]
            counts = np.add.reduceat(counts, distinct)

    def signatures(self, words: TokenizedTexts, windows: np.ndarray) -> np.ndarray:
        """Hash the symbols trimmed from each window until its core is empty. They fully determine its content."""
        signatures = np.zeros(len(windows), np.uint64)
        active = np.arange(len(windows))
        first, last = windows, windows + self.window - 1
        for level in parse_levels(words.hashes()):
            for edge, trim_counts in ((first, level.ahead), (last, level.behind)):
                n_trimmed = np.minimum(trim_counts[edge], last + 1 - first).astype(
                    np.uint64
                )
                signatures[active] = combine_hashes(
                    signatures[active] + n_trimmed, level.names[edge]
                )
            first = level.next_first[first]
            last = level.next_last[last]
            if not (has_core := first <= last).any():
                return signatures
            first = first[has_core]
            last = last[has_core]
            active = active[has_core]


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove all words covered by a `window`-word sequence that occurs more than once in the input.

    Every occurrence is removed, whether within one document or across documents. Each word is removed with its
    trailing whitespace; all other text is preserved. Adds `n_words` and `n_removed`, replacing any existing columns
    with those names.

    A null text stays null and has zero words. Texts shorter than the window are unchanged. Duplicate rows count as
    repeats of each other, and ids may be null or non-unique. Empty input gives empty output. Symbols are compared by
    their 64-bit hashes.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    recompression = Recompression(window)
    key = row_key(id_column, text_column)
    text = col(text_column).cast("string")
    texts = docs.select(key.alias("owner"), text.alias("text"))

    def emit_anchors(batch: pa.RecordBatch) -> Iterator[Entries]:
        for chunk in slices(batch["text"]):
            words = TokenizedTexts(batch["text"][chunk])
            keys, first, counts = recompression.anchors(words)
            row_idx = np.searchsorted(words.bounds, first, "right") - 1
            yield make_entries(
                keys,
                batch["owner"][chunk].to_numpy()[row_idx],
                (first - words.bounds[row_idx]) * window + counts - 1,
            )

    def emit_signatures(batch: pa.RecordBatch) -> Iterator[Entries]:
        for chunk in slices(batch["text"]):
            words = TokenizedTexts(batch["text"][chunk])
            row_idx, slots = _listed(batch["slots"][chunk])
            windows = np.flatnonzero(
                _coverage_mask(
                    words, words.bounds[row_idx] + slots // window, slots % window + 1
                )
            )
            row_idx = words.owners()[windows]
            keys = recompression.signatures(words, windows)
            yield make_entries(
                keys,
                batch["owner"][chunk].to_numpy()[row_idx],
                windows - words.bounds[row_idx],
            )

    @arrow_udf("text string, n_words long, n_removed long")
    def remove_windows_udf(values: pa.Array, starts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_windows(values[chunk], starts[chunk], window)
                for chunk in slices(values)
            ]
        )

    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    estimated_anchors = total_bytes // _BYTES_PER_ANCHOR
    candidates = settle(
        find_duplicate_entries(
            texts, emit_anchors, estimated_anchors, copies_count=True
        ).drop("keys"),
        estimated_anchors,
    )
    n_candidates = candidates.agg(F.sum(F.size("slots"))).first()[0] or 0
    estimated_windows = n_candidates * window // 4
    duplicates = settle(
        find_duplicate_entries(
            texts.join(candidates.hint("merge"), "owner"),
            emit_signatures,
            estimated_windows,
            copies_count=True,
        ).drop("keys"),
        estimated_windows,
    )

    starts_column = temp_column_name()
    cleaned_column = temp_column_name()
    result = remove_windows_udf(text, starts_column).cast(
        f"struct<{cleaned_column}: string, n_words: long, n_removed: long>"
    )
    cleaned_df = expand_struct(
        join_lookup(docs, key, duplicates.toDF("owner", starts_column)), result
    )
    return cleaned_df.withColumn(text_column, col(cleaned_column)).drop(
        starts_column, cleaned_column
    )


def _listed(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Explode a list array into row indices and values. Null lists are treated as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten().to_numpy()


def _coverage_mask(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a boolean mask of the words covered by at least one of the given spans."""
    size = len(words.starts) + 1
    return (
        np.cumsum(
            np.bincount(starts, minlength=size)
            - np.bincount(starts + lengths, minlength=size)
        )[:-1]
        > 0
    )


def _remove_windows(texts: pa.Array, starts: pa.Array, window: int) -> pa.Array:
    words = TokenizedTexts(texts)
    row_idx, word_offsets = _listed(starts)
    is_removed = _coverage_mask(words, words.bounds[row_idx] + word_offsets, window)
    removed_idx = np.flatnonzero(is_removed)
    text_ends = words.byte_bounds[1:] - 1
    span_ends = np.minimum(
        np.append(words.starts, len(words.data))[removed_idx + 1],
        text_ends[words.owners()[removed_idx]],
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[
        concat_ranges(words.starts[removed_idx], span_ends - words.starts[removed_idx])
    ] = False
    keep_mask[text_ends] = False
    cleaned = to_binary_array(
        words.data[keep_mask],
        lengths_to_offsets(segment_sums(keep_mask, words.byte_bounds)),
    )
    cleaned = cleaned.cast(pa.binary()).view(pa.string())
    nullable_indices = pa.array(
        np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    columns = [
        cleaned.take(nullable_indices),
        words.counts,
        segment_sums(is_removed, words.bounds),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
