"""Token ids of many texts at once, inside a task."""

from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from mastwatch.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
    slices,
)

_WORDS_PER_CALL = 500
_IDS_PER_CACHED_WORD = 3


class TokenEncoder:
    """Token ids from a file of the `tokenizers` library, with `end_id` after every text.

    With `by_word`, a Python worker remembers the ids of up to `cached_words` words by their 64-bit hashes, which is
    several times faster. It gives the same ids only for tokenizers that drop white space and never look across it.
    """

    def __init__(
        self, path: str, end_id: int, by_word: bool = False, cached_words: int = 2**22
    ):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end = np.array([end_id], "<u4").tobytes()
        self.by_word = by_word
        self.cached_words = cached_words

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not name.startswith("_")
        }

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit values. A null text counts as empty."""
        encode = self._encode_words if self.by_word else self._encode_whole
        for part in slices(texts):
            yield from (ids.tobytes() + self.end for ids in encode(texts[part]))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self.by_word:
            # No word holds a line feed, so as a token of its own it shows where one word's ids end.
            tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
        return tokenizer

    @cached_property
    def _cache(self) -> "_WordCache":
        return _WordCache(self.cached_words)

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")

    def _encode_whole(self, texts: pa.Array) -> Iterator[np.ndarray]:
        return map(self._ids, texts.cast(pa.large_binary()).fill_null(b"").to_pylist())

    def _encode_words(self, texts: pa.Array) -> list[np.ndarray]:
        words, cache = TokenizedTexts(texts), self._cache
        hashes = words.hashes()
        starts, counts, missing = cache.look_up(hashes)
        new, first, which = np.unique(
            hashes[missing], return_index=True, return_inverse=True
        )
        if len(new):
            spans = zip(
                words.starts[missing[first]].tolist(),
                words.ends[missing[first]].tolist(),
            )
            data = words.data.tobytes()
            lines = [data[start:end] for start, end in spans]
            calls = (
                b"\n".join(lines[done : done + _WORDS_PER_CALL]) + b"\n"
                for done in range(0, len(lines), _WORDS_PER_CALL)
            )
            ids = np.concatenate([self._ids(call) for call in calls])
            is_end = ids == self._tokenizer.token_to_id("\n")
            new_counts = np.diff(np.flatnonzero(is_end), prepend=-1) - 1
            starts[missing], counts[missing] = (
                cache.add(new, ids[~is_end], new_counts)[which],
                new_counts[which],
            )
        return np.split(
            cache.ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[words.bounds[1:-1]],
        )


class _WordCache:
    """Each word has one slot, by its hash, that points into `ids`. When those run out, the cache starts over."""

    def __init__(self, slots: int):
        self._slots = np.zeros(
            slots, [("hash", np.uint64), ("start", np.int32), ("count", np.int32)]
        )
        self._room = _IDS_PER_CACHED_WORD * slots
        self._used = 0
        self.ids = np.zeros(self._room, "<u4")

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The start and count of each word's ids, valid until the next call, and the places of unknown words."""
        if self._used > 0.9 * self._room:
            self._slots[:], self._used = 0, 0
        found = self._slots.take(self._slot_of(hashes))
        return (
            found["start"].astype(np.int64),
            found["count"].astype(np.int64),
            np.flatnonzero(found["hash"] != hashes),
        )

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Remember the `ids` of new words, `counts` each, and return where each word's start."""
        starts = self._used + lengths_to_offsets(counts)[:-1]
        end = self._used + len(ids)
        if end > len(self.ids):
            self.ids = np.resize(self.ids, end)
        self.ids[self._used : end], self._used = ids, end
        self._slots[self._slot_of(hashes)] = np.rec.fromarrays(
            [hashes, starts, counts], self._slots.dtype
        )
        return starts

    def _slot_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self._slots))).astype(np.int64)
