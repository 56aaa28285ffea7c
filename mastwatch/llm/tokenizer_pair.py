"""Encode the same texts with two tokenizers inside a Spark task, and map their tokens to bytes."""

import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mastwatch.llm.words import to_binary_array, from_binary_array

_SPACE_BYTE = 0x20
_WORDS_PER_CALL = 2048
# Bytes that a byte-level vocabulary maps to the same code point. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class ByteLevelBpe:
    """A byte-level BPE tokenizer loaded from a `tokenizers` file. Special-token strings are encoded as plain text."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def entries(self) -> list[bytes]:
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        char_to_byte = {
            chr(code): bytes([byte])
            for code, byte in [
                *zip(_PRINTABLE_BYTES, _PRINTABLE_BYTES),
                *enumerate(non_printable, 256),
            ]
        }
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return [
            b"".join(char_to_byte.get(char) or char.encode() for char in token)
            for token in tokens
        ]

    def encode(self, prefixed_texts: list[str]) -> list[list[int]]:
        # Each task has one core, and `encode_special_tokens` is lost when the tokenizer is serialized to an executor.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer.encode_special_tokens = True
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                prefixed_texts, add_special_tokens=False
            )
        ]


class SentencePiece:
    """A SentencePiece model that adds its own leading space to every text."""

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)

    def entries(self) -> list[bytes]:
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        return [
            (
                bytes([int(piece[1:-1], 16)])
                if self._model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]

    def encode(self, prefixed_texts: list[str]) -> list[list[int]]:
        return self._model.encode([text[1:] for text in prefixed_texts], num_threads=1)


class TokenizerPair:
    """Encodes each text, prefixed with a space, with tokenizers `a` and `b`.

    With `by_word`, texts are split before single spaces and each Python worker caches the ids of `cached_words` words,
    which is several times faster. The ids are identical only for tokenizers that never merge across these splits.
    """

    def __init__(
        self,
        a: ByteLevelBpe | SentencePiece,
        b: ByteLevelBpe | SentencePiece,
        by_word: bool = False,
        cached_words: int = 2**21,
    ):
        self.entries = {
            side: pa.array(model.entries(), pa.large_binary())
            for side, model in (("a", a), ("b", b))
        }
        self.id_type = (
            pa.uint16()
            if max(map(len, self.entries.values())) <= 2**16
            else pa.uint32()
        )
        self._models = {"a": a, "b": b}
        self._by_word = by_word
        self._cached_words = cached_words
        self._cache = self._encode_each(pa.array([], pa.large_binary()))

    def encode(self, texts: pa.Array) -> dict[str, pa.LargeListArray]:
        """Return the token ids of each text, keyed by 'a' and 'b'.

        Both lists are empty if the text is null or empty, or if it doesn't round-trip exactly through both tokenizers.
        """
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        raw_texts = texts.cast(pa.large_binary()).fill_null(empty)
        prefixed_texts = pc.binary_join_element_wise(empty, raw_texts, space)
        ids = (
            self._encode_words(prefixed_texts)
            if self._by_word
            else self._encode_each(prefixed_texts)
        )
        is_lossless = pc.not_equal(raw_texts, empty)
        for side, vocabulary in self.entries.items():
            token_bytes = pa.LargeListArray.from_arrays(
                ids[side].offsets, vocabulary.take(ids[side].values)
            )
            is_lossless = pc.and_(
                is_lossless,
                pc.equal(pc.binary_join(token_bytes, empty), prefixed_texts),
            )
        return {
            side: pc.if_else(is_lossless, ids[side], pa.scalar([], ids[side].type))
            for side in self.entries
        }

    def _encode_each(self, prefixed_texts: pa.Array) -> pa.RecordBatch:
        texts = [
            text.decode(errors="replace")
            for text in prefixed_texts.to_numpy(zero_copy_only=False)
        ]
        batches = [list(batch) for batch in itertools.batched(texts, _WORDS_PER_CALL)]
        ids = {
            side: pa.chunked_array(
                map(model.encode, batches), pa.large_list(self.id_type)
            ).combine_chunks()
            for side, model in self._models.items()
        }
        return pa.record_batch({"text": prefixed_texts, **ids})

    def _encode_words(self, prefixed_texts: pa.Array) -> dict[str, pa.LargeListArray]:
        words, word_offsets = _words(prefixed_texts)
        dict_encoded = words.dictionary_encode()
        ids_per_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return {
            side: pa.LargeListArray.from_arrays(
                ids_per_word[side].offsets.take(word_offsets), ids_per_word[side].values
            )
            for side in self._models
        }

    def _look_up(self, unique_words: pa.Array) -> pa.RecordBatch:
        if len(self._cache) > self._cached_words:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._cache = self._cache[: self._cached_words // 2]
        match_indices = pc.index_in(self._cache["text"], unique_words)
        cache_rows = np.full(len(unique_words), -1)
        cache_rows[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_rows < 0)
        cache_rows[misses] = len(self._cache) + np.arange(len(misses))
        self._cache = pa.concat_batches(
            [self._cache, self._encode_each(unique_words.take(misses))]
        )
        return self._cache.drop_columns("text").take(cache_rows)


def packed(ids: pa.LargeListArray) -> pa.Array:
    """Pack each list of token ids into little-endian bytes, so Spark avoids per-element processing."""
    values = ids.flatten().to_numpy()
    offsets = (ids.offsets.to_numpy() - ids.offsets[0].as_py()) * values.itemsize
    return to_binary_array(values.view(np.uint8), offsets).cast(pa.binary())


def unpack_token_ids(values: pa.Array, id_type: pa.DataType) -> pa.LargeListArray:
    data, offsets = from_binary_array(values.cast(pa.large_binary()))
    return pa.LargeListArray.from_arrays(
        offsets // id_type.byte_width, data.view(id_type.to_pandas_dtype())
    )


def _words(prefixed_texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, and return the words and the index of each text's first word.

    Splits before every space between two visible characters. At least one of the two must be ASCII, since non-ASCII
    characters may be whitespace too.
    """
    data, offsets = from_binary_array(prefixed_texts)
    min_neighbour = np.minimum(data[:-2], data[2:])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (
        (data[1:-1] == _SPACE_BYTE)
        & (min_neighbour > _SPACE_BYTE)
        & (min_neighbour < 0x80)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
