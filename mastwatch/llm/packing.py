"""Bounded-space online packing of tokenised documents into training sequences."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, count
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mastwatch.llm.frames import Columns, for_each_group, cache_per_worker, settle
from mastwatch.llm.tokens import TokenEncoder

_ID_BYTES = 4
_SEQUENCES_PER_BATCH = 256
_PARTITIONS_PER_MERGE = 64
_PIECES_DDL = "start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


class Piece(NamedTuple):
    doc_id: object
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        head = self.ids[: length * _ID_BYTES]
        tail = self.ids[length * _ID_BYTES :]
        return self._replace(ids=head), self._replace(
            start=self.start + length, ids=tail
        )


@dataclass
class _Window:
    room: int
    pieces: list[Piece]


@dataclass(frozen=True)
class BestFitPacker:
    """Best-fit bin packer that keeps at most `open_windows` sequences of `capacity` tokens open at a time.

    When a piece fits in no open window, the fullest window is flushed. If that would leave more than `max_padding`
    tokens unused, the piece is split to fill it first. With `max_padding=capacity`, a document that fits in one
    sequence is never split.
    """

    capacity: int = 4096
    open_windows: int = 32
    max_padding: int = 8

    def __post_init__(self):
        if self.capacity < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                "Needs a positive capacity, at least one open window, and no negative padding."
            )

    def pack(self, pieces: Iterable[Piece]) -> Iterator[tuple[list[Piece], bool]]:
        """Yield (sequence, is_leftover) pairs. A leftover is still open and underfilled at the end of the input."""
        windows: list[_Window] = []
        by_free_space = attrgetter("room")
        for piece in pieces:
            prefix_length = (piece.length - 1) // self.capacity * self.capacity
            for offset in range(0, prefix_length, self.capacity):
                ids = piece.ids[
                    offset * _ID_BYTES : (offset + self.capacity) * _ID_BYTES
                ]
                yield [piece._replace(start=piece.start + offset, ids=ids)], False
            piece = piece.split(prefix_length)[1]
            if len(windows) == self.open_windows and windows[-1].room < piece.length:
                fullest = windows.pop(0)
                if fullest.room > self.max_padding:
                    head, piece = piece.split(fullest.room)
                    fullest.pieces.append(head)
                yield fullest.pieces, False
            best_idx = bisect_left(windows, piece.length, key=by_free_space)
            window = (
                windows.pop(best_idx)
                if best_idx < len(windows)
                else _Window(self.capacity, [])
            )
            window.pieces.append(piece)
            window.room -= piece.length
            if window.room:
                insort(windows, window, key=by_free_space)
            else:
                yield window.pieces, False
        yield from (
            (window.pieces, window.room > self.max_padding) for window in windows
        )

    def merge(self, leftovers: list[Piece]) -> Iterator[list[Piece]]:
        """Repack leftover pieces, longest first, then concatenate any sequences that are still underfilled.

        A remainder shorter than a full sequence is split into power-of-two lengths, which need no padding.
        """
        pending = []
        for pieces, is_leftover in self.pack(
            sorted(leftovers, key=lambda piece: -piece.length)
        ):
            if is_leftover:
                pending += pieces
            else:
                yield pieces
        remaining_tokens = sum(piece.length for piece in pending)
        while remaining_tokens:
            free_space = (
                self.capacity
                if remaining_tokens >= self.capacity
                else 1 << remaining_tokens.bit_length() - 1
            )
            remaining_tokens -= free_space
            sequence = []
            while free_space:
                head, tail = (piece := pending.pop()).split(
                    min(free_space, piece.length)
                )
                sequence.append(head)
                free_space -= head.length
                pending += [tail] if tail.length else []
            yield sequence


def pack_documents(
    docs: DataFrame,
    encoder: TokenEncoder,
    packer: BestFitPacker = BestFitPacker(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents and pack them into training sequences, returning one row per piece.

    Each row has the document id, the piece's `start` and `length` within a document of `doc_tokens` tokens, its
    `sequence_id` and `offset` within that sequence, and `token_ids` as little-endian unsigned 32-bit values.

    Every input row is treated as a document, including duplicates and rows with a null id. A null or empty text
    encodes to just the end-of-document token, and a long text spans as many sequences as it needs. Ties between
    windows with equal free space go to the older one. Other columns are ignored, and empty input gives empty output.

    Partitions are packed independently, so only leftovers are shuffled. The grouping of pieces depends on the
    partitioning, and is checkpointed to keep it stable across retries.
    """
    texts = docs.select(
        col(id_column).alias("doc_id"), col(text_column).cast("string").alias("text")
    )
    schema = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_PIECES_DDL}"
    get_encoder = cache_per_worker(docs.sparkSession, encoder)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_types = set()

        def encode_documents() -> Iterator[Piece]:
            for batch in batches:
                id_types.add(batch["doc_id"].type)
                for doc_id, ids in zip(
                    batch["doc_id"].to_pylist(), get_encoder().encode(batch["text"])
                ):
                    yield Piece(doc_id, 0, len(ids) // _ID_BYTES, ids)

        partition_id = TaskContext.get().partitionId()
        counter = count()
        for chunk in batched(packer.pack(encode_documents()), _SEQUENCES_PER_BATCH):
            # Leftovers get a negative sequence id, which is the grouping key for the merge step.
            merge_key = -1 - partition_id // _PARTITIONS_PER_MERGE
            sequences = [
                (
                    merge_key if is_leftover else (partition_id << 33) + next(counter),
                    pieces,
                )
                for pieces, is_leftover in chunk
            ]
            yield pa.record_batch(_columns(sequences, *id_types))

    def merge_leftovers(batch: pa.RecordBatch) -> Columns:
        pieces = [
            Piece(*row)
            for row in zip(
                *(batch[name].to_pylist() for name in (*Piece._fields[:3], "token_ids"))
            )
        ]
        pieces.sort(key=lambda piece: (piece.ids, piece.start, str(piece.doc_id)))
        first_sequence_id = (-1 - batch["sequence_id"][0].as_py() << 33) + 2**32
        return _columns(
            enumerate(packer.merge(pieces), first_sequence_id), batch["doc_id"].type
        )

    packed = settle(texts.mapInArrow(pack_partition, schema))
    merged = for_each_group(
        packed.filter("sequence_id < 0"), ["sequence_id"], merge_leftovers, schema
    )
    return (
        packed.filter("sequence_id >= 0")
        .union(merged)
        .withColumnRenamed("doc_id", id_column)
    )


def _columns(
    sequences: Iterable[tuple[int, list[Piece]]], id_type: pa.DataType
) -> Columns:
    rows = []
    for sequence_id, pieces in sequences:
        offset = 0
        for piece in pieces:
            rows.append(
                (
                    piece.doc_id,
                    piece.start,
                    piece.length,
                    piece.doc_tokens,
                    sequence_id,
                    offset,
                    piece.ids,
                )
            )
            offset += piece.length
    names = [
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    ]
    types = [id_type, *[pa.int64()] * 5, pa.binary()]
    return {
        name: pa.array(values, dtype)
        for name, dtype, values in zip(names, types, zip(*rows))
    }
