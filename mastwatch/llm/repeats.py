"""Distributed duplicate-key detection for workloads that generate several entries per word of a corpus.

Most keys are unique, and as Spark rows they would be several times larger than the corpus. Instead, tasks pack them
into one compressed block per hash bucket, Spark shuffles the blocks, and each bucket is searched in memory. The
duplicates are then shuffled to their owner's bucket in the same way.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64

from mastwatch.llm.frames import Columns, for_each_group
from mastwatch.llm.words import lengths_to_offsets, mix64, combine_hashes

_ENTRIES_PER_BUCKET = 1_000_000
_ENTRIES_PER_CHUNK = 100_000
_BUCKETS_PER_TASK = 4
_FAN_OUT = 512
_PREFILTER_BITS = 21
# Block kinds: entries still to be checked, confirmed duplicates, or one witness (marker entry) per duplicated key.
_UNDECIDED, _REPEATED, _WITNESS = range(3)
_BLOCK_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "kind": pa.int32(),
        "entries": pa.int64(),
        "packed": pa.binary(),
    }
)
_BLOCK_DDL = "bucket long, kind int, entries long, packed binary"

# A uint64 array of shape (3, n) with one column per entry: its key, its owner, and its slot within the owner.
Entries = np.ndarray
_EMPTY_ENTRIES = np.zeros((3, 0), np.uint64)


def make_entries(keys: np.ndarray, owners: np.ndarray, slots: np.ndarray) -> Entries:
    return np.stack([keys, owners, slots], dtype=np.uint64, casting="unsafe")


def find_duplicate_entries(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Iterator[Entries]],
    expected_entries: int,
    copies_count: bool,
) -> DataFrame:
    """Find the entries extracted from `df` whose key is duplicated. Returns one row per `owner`, with `keys` and `slots`.

    Fully identical entries are listed once, and count as duplicates of each other only if `copies_count` is true.
    `expected_entries` is an estimate that is only used to size the buckets.

    Hot keys do not cause skew: if a key is duplicated within a task's chunk, a single witness is sent to the key's
    bucket and the entries themselves are partitioned by owner. Routing therefore depends on which entries share a
    chunk, so a retried task must read `df` in the same order, as it does from a scan, a checkpoint or a sort.
    """
    n_levels = max(
        1, math.ceil(math.log(1 + expected_entries // _ENTRIES_PER_BUCKET, _FAN_OUT))
    )
    fan_out = math.ceil((1 + expected_entries // _ENTRIES_PER_BUCKET) ** (1 / n_levels))
    n_partitions = fan_out**n_levels // _BUCKETS_PER_TASK

    def bucket_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(
            entries for batch in batches for entries in extract_entries(batch)
        ):
            yield _blocks(
                _classify_entries(chunk, _EMPTY_ENTRIES, _EMPTY_ENTRIES, copies_count),
                fan_out,
            )

    def find_bucket_duplicates(blocks: pa.RecordBatch) -> Columns:
        witness_keys = np.hstack(_unpack_blocks(blocks, _WITNESS))[0]
        undecided = _unpack_blocks(blocks, _UNDECIDED)
        keys = np.concatenate([part[0] for part in undecided])
        keys.sort()
        is_candidate = _build_prefilter(
            np.concatenate([witness_keys, keys[1:][keys[1:] == keys[:-1]]])
        )
        unique, duplicates = _split_unique_and_duplicates(
            np.hstack([part[:, is_candidate(part[0])] for part in undecided]),
            copies_count,
        )
        all_duplicates = np.hstack(
            [
                *_unpack_blocks(blocks, _REPEATED),
                duplicates,
                unique[:, np.isin(unique[0], witness_keys)],
            ]
        )
        return _columns(
            _blocks([_EMPTY_ENTRIES, all_duplicates, _EMPTY_ENTRIES], fan_out)
        )

    def group_by_owner(blocks: pa.RecordBatch) -> Columns:
        duplicates = _deduplicate_entries(np.hstack(_unpack_blocks(blocks, _REPEATED)))
        keys, owners, slots = duplicates[
            :, np.lexsort((duplicates[2], duplicates[1]))
        ].astype(np.int64)
        unique_owners, counts = np.unique(owners.view(np.uint64), return_counts=True)
        offsets = pa.array(lengths_to_offsets(counts), pa.int32())
        list_columns = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in (("keys", keys), ("slots", slots))
        }
        return {"owner": unique_owners.view(np.int64), **list_columns}

    def route_blocks(blocks: DataFrame) -> DataFrame:
        """Route blocks to their final buckets, using a multi-stage shuffle when there are many buckets.

        A single stage would then produce blocks of about one entry each. Every stage also reclassifies its entries,
        which deduplicates the witnesses of hot keys.
        """
        for level in range(1, n_levels):
            salt = pmod(
                xxhash64(spark_partition_id()), lit(fan_out ** (n_levels - level))
            )
            refine = partial(
                _refine_blocks,
                buckets=fan_out ** (level + 1),
                copies_count=copies_count,
            )
            salted = blocks.withColumn("portion", salt)
            blocks = for_each_group(
                salted, ["bucket", "portion"], refine, _BLOCK_DDL, n_partitions
            )
        return blocks

    duplicate_blocks = for_each_group(
        route_blocks(df.mapInArrow(bucket_entries, _BLOCK_DDL)),
        ["bucket"],
        find_bucket_duplicates,
        _BLOCK_DDL,
        n_partitions,
    )
    return for_each_group(
        route_blocks(duplicate_blocks),
        ["bucket"],
        group_by_owner,
        "owner long, keys array<long>, slots array<long>",
        n_partitions,
    )


def _iter_chunks(parts: Iterator[Entries]) -> Iterator[Entries]:
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += part.shape[1]
        if size >= _ENTRIES_PER_CHUNK:
            chunk, buffer, size = np.hstack(buffer), [], 0
            yield chunk
    if size:
        yield np.hstack(buffer)


def _classify_entries(
    undecided: Entries,
    known_duplicates: Entries,
    witnesses: Entries,
    copies_count: bool,
) -> list[Entries]:
    """Detect local duplicates in `undecided` and return the updated undecided, duplicate and witness entries."""
    unique, duplicates = _split_unique_and_duplicates(undecided, copies_count)
    keys = np.union1d(witnesses[0], duplicates[0])
    return [
        unique,
        np.hstack([_deduplicate_entries(known_duplicates), duplicates]),
        make_entries(keys, np.zeros_like(keys), np.zeros_like(keys)),
    ]


def _split_unique_and_duplicates(
    entries: Entries, copies_count: bool
) -> tuple[Entries, Entries]:
    """Split the distinct entries into those with a locally unique key and those with a duplicated key."""
    is_duplicate = _duplicate_mask(entries[0])
    unique = entries[:, ~is_duplicate]
    duplicates = _deduplicate_entries(entries[:, is_duplicate])
    if copies_count:
        return unique, duplicates
    is_duplicate = _duplicate_mask(duplicates[0])
    return (
        np.hstack([unique, duplicates[:, ~is_duplicate]]),
        duplicates[:, is_duplicate],
    )


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ties = np.flatnonzero(np.diff(keys[order]) == 0)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[ties]] = is_duplicate[order[ties + 1]] = True
    return is_duplicate


def _deduplicate_entries(entries: Entries) -> Entries:
    _, first_indices = np.unique(
        combine_hashes(combine_hashes(entries[0], entries[1]), entries[2]),
        return_index=True,
    )
    return entries[:, np.sort(first_indices)]


def _build_prefilter(keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build an approximate membership test for `keys`, with no false negatives and few false positives."""
    bitmap = np.zeros(2**_PREFILTER_BITS, bool)
    bitmap[keys % np.uint64(len(bitmap))] = True
    return lambda probe_keys: bitmap[probe_keys % np.uint64(len(bitmap))]


def _blocks(entries_by_kind: list[Entries], buckets: int) -> pa.RecordBatch:
    """Pack entries into compressed blocks, bucketing confirmed duplicates by owner and the other kinds by key."""
    rows = []
    for kind, entries in enumerate(entries_by_kind):
        bucket_ids = (
            mix64(entries[int(kind == _REPEATED)]) % np.uint64(buckets)
        ).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        unique_bucket_ids, starts = np.unique(bucket_ids[order], return_index=True)
        for bucket_id, indices in zip(
            unique_bucket_ids.tolist(), np.split(order, starts[1:])
        ):
            rows.append(
                (
                    bucket_id,
                    kind,
                    len(indices),
                    pa.compress(
                        entries.take(indices, axis=1).tobytes(), "zstd", asbytes=True
                    ),
                )
            )
    return pa.record_batch(
        list(zip(*rows)) or [[]] * len(_BLOCK_SCHEMA), schema=_BLOCK_SCHEMA
    )


def _refine_blocks(blocks: pa.RecordBatch, buckets: int, copies_count: bool) -> Columns:
    entries_by_kind = (
        np.hstack(_unpack_blocks(blocks, kind))
        for kind in (_UNDECIDED, _REPEATED, _WITNESS)
    )
    return _columns(_blocks(_classify_entries(*entries_by_kind, copies_count), buckets))


def _columns(batch: pa.RecordBatch) -> Columns:
    return dict(zip(batch.column_names, batch.columns))


def _unpack_blocks(blocks: pa.RecordBatch, kind: int) -> list[Entries]:
    parts = [_EMPTY_ENTRIES]
    sizes = blocks["entries"].to_pylist()
    packed = blocks["packed"]
    for row in np.flatnonzero(blocks["kind"].to_numpy() == kind).tolist():
        unpacked = pa.decompress(
            packed[row].as_buffer(), 3 * 8 * sizes[row], "zstd", asbytes=True
        )
        parts.append(np.frombuffer(unpacked, np.uint64).reshape(3, -1))
    return parts
