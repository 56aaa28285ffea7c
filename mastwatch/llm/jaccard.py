"""Exact Jaccard similarity self-join on word shingles using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Similar sets have a small Hamming distance. Shingles are hashed into enough partitions that at least one contains
no more than `tolerance` differences, and each partition is split into `parts` parts. A set emits one signature per
combination of `parts - tolerance` parts of a partition, so two similar sets in the same size band share a signature.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    element_at,
    inline,
    isnull,
    lit,
    row_number,
    shiftright,
    struct,
)

from mastwatch.llm.frames import join_lookup, temp_column_name, row_key, settle
from mastwatch.llm.repeats import Entries, make_entries, find_duplicate_entries
from mastwatch.llm.verification import JaccardVerifier
from mastwatch.llm.words import (
    TokenizedTexts,
    to_binary_array,
    lengths_to_offsets,
    ascii_lowercase_table,
    mix64,
    combine_hashes,
    concat_ranges,
    slices,
    segment_sums,
    window_hashes,
)

_BAND_GROWTH = 1.5
# Bit offsets of the band and slack fields packed into a slot.
_BAND_BIT, _SLACK_BIT = 30, 36
# Estimated number of shingles per signature shared with another set. Only used for sizing.
_SHINGLES_PER_SHARED = 10
# Extra partitions let a set skip its most frequent signatures, such as those produced by boilerplate.
_PARTITION_HEADROOM = 1.25


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme that matches sets of `width`-word shingles with a Jaccard similarity of at least `percent` %.

    `parts` and `tolerance` tune signature generation and `block_rows` tunes verification; none affects the result.
    """

    width: int = 5
    percent: int = 80
    parts: int = 3
    tolerance: int = 1
    block_rows: int = 500

    def __post_init__(self):
        if (
            self.width < 1
            or not 0 < self.percent <= 100
            or not 0 <= self.tolerance < self.parts
        ):
            raise ValueError(
                "Needs width >= 1, 0 < percent <= 100 and 0 <= tolerance < parts."
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes as one flat array, along with the per-text offsets."""
        tokens = TokenizedTexts(texts, ascii_lowercase_table())
        hashes = tokens.hashes()
        shingles = window_hashes(hashes, self.width)
        for n_words in range(1, self.width):
            starts = tokens.bounds[:-1][tokens.counts == n_words]
            shingles[starts] = hashes[starts]
            for i in range(1, n_words):
                shingles[starts] = combine_hashes(shingles[starts], hashes[starts + i])
        counts = np.where(
            tokens.counts > 0, np.maximum(tokens.counts - self.width + 1, 1), 0
        )
        shingles = shingles[concat_ranges(tokens.bounds[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_distinct = np.ones(len(shingles), bool)
        is_distinct[1:] = shingles[1:] != shingles[:-1]
        is_distinct[offsets[:-1][counts > 0]] = True
        return shingles[is_distinct], lengths_to_offsets(
            segment_sums(is_distinct, offsets)
        )

    def max_distance(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between a set of `size` shingles and a match at least as large."""
        return size * (100 - self.percent) // self.percent

    def signatures(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[Entries]:
        """Yield each set's signatures for its own size band and every lower band that could contain a match.

        A slot encodes the signature's partition and band, plus the slack: the number of differences that the band's
        partitions can absorb beyond the set's maximum distance.
        """
        sizes = np.diff(offsets)
        set_hashes = _hash_sets(shingles, offsets)
        min_match_size = -(-sizes * self.percent // 100)
        for band, (low, high) in enumerate(_size_bands(sizes.max(initial=0))):
            distance = self.max_distance(np.minimum(sizes, high))
            set_idx = np.flatnonzero(
                (sizes >= low) & (min_match_size <= high) & (distance > 0)
            )
            if not len(set_idx):
                continue
            n_partitions = math.ceil(
                _PARTITION_HEADROOM
                * (self.max_distance(high) + 1)
                / (self.tolerance + 1)
            )
            band_shingles = shingles[concat_ranges(offsets[set_idx], sizes[set_idx])]
            n_buckets = n_partitions * self.parts
            bucket = np.repeat(np.arange(len(set_idx)) * n_buckets, sizes[set_idx]) + (
                band_shingles % np.uint64(n_buckets)
            ).astype(np.int64)
            part_hashes = np.zeros(len(set_idx) * n_buckets, np.uint64)
            np.add.at(part_hashes, bucket, mix64(band_shingles))
            part_hashes = part_hashes.reshape(len(set_idx), n_partitions, self.parts)
            subsets = list(combinations(range(self.parts), self.parts - self.tolerance))
            projections = np.stack(
                [part_hashes[:, :, subset].sum(axis=2) for subset in subsets], axis=2
            )
            salts = (band << 40) + np.arange(
                n_partitions * len(subsets), dtype=np.uint64
            ).reshape(n_partitions, -1)
            slack = n_partitions * (self.tolerance + 1) - distance[set_idx]
            slots = (
                (slack[:, None] << _SLACK_BIT)
                | (band << _BAND_BIT)
                | np.arange(n_partitions)
            )
            keys = combine_hashes(mix64(salts), projections).ravel()
            yield make_entries(
                keys,
                np.repeat(set_hashes[set_idx], salts.size),
                np.repeat(slots.ravel(), len(subsets)),
            )

    def differences_to_spoil(self) -> list[int]:
        """Return the minimum number of differences in a partition needed to change 0, 1, 2, ... of its signatures."""
        total = math.comb(self.parts, self.tolerance)
        unchanged = [
            math.comb(self.parts - n_diffs, self.tolerance - n_diffs)
            for n_diffs in range(self.tolerance + 1)
        ] + [0]
        return [
            sum(total - n_unchanged < n_changed for n_unchanged in unchanged)
            for n_changed in range(total + 1)
        ]


def near_duplicates(
    docs: DataFrame,
    scheme: PartEnum = PartEnum(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the smallest id in the connected component) and `is_first` to every row.

    ASCII letters are lowercased. A text shorter than the shingle width forms a single shingle. A null or blank text
    has no shingles, matches nothing and forms its own component. Matching uses only the full text: duplicate rows
    and ids are all returned, and null ids sort last. `is_first` flags the row with the smallest id in each
    component, along with its exact duplicates. Other columns pass through unless they share a name with an added
    column. Empty input gives empty output. Shingles and sets are identified by 64-bit hashes.
    """
    key = row_key(id_column, text_column)
    texts = docs.select(
        key.alias("key"),
        col(id_column).alias("id"),
        col(text_column).cast("string").alias("text"),
    )
    summaries = settle(_summarise_shingle_sets(texts, scheme))
    n_rows, n_shingles = summaries.agg(
        count("*"), coalesce(F.sum("size"), lit(0))
    ).first()
    distinct_sets = summaries.groupBy("owner").agg(
        F.min("size").alias("size"), F.min("key").alias("key")
    )

    candidates = settle(
        _candidate_groups(texts, scheme, n_shingles).join(distinct_sets, "owner"),
        n_shingles // _SHINGLES_PER_SHARED,
    )
    candidate_texts = texts.join(
        candidates.select("key", "owner").distinct(), "key"
    ).dropDuplicates(["key"])
    n_candidate_shingles = candidates.agg(F.sum("size")).first()[0] or 0
    candidate_sets = settle(
        candidate_texts.select("owner", _shingles(scheme, "text").alias("shingles")),
        n_candidate_shingles,
    )
    labels = (
        JaccardVerifier(candidate_sets, scheme.percent, scheme.block_rows)
        .components(candidates)
        .toDF("owner", "component")
    )

    labelled = join_lookup(
        summaries.distinct(), col("owner"), labels, spread_by=col("key")
    )
    labelled = labelled.withColumn("component", coalesce("component", "owner"))
    labelled = settle(
        labelled.withColumn("order", struct(isnull("id").alias("last"), "id", "key")),
        n_rows,
    )
    representatives = labelled.groupBy("component").agg(F.min("order").alias("first"))
    annotations = join_lookup(
        labelled, col("component"), representatives, spread_by=col("key")
    ).select(
        "key",
        col("size").alias("n_shingles"),
        col("first.id").alias("component_id"),
        (col("first.key") == col("key")).alias("is_first"),
    )
    return join_lookup(docs, key, annotations)


def drop_near_duplicates(
    docs: DataFrame,
    scheme: PartEnum = PartEnum(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each `near_duplicates` component, preserving the columns of `docs`."""
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    representatives = near_duplicates(texts, scheme, "id", "text").filter("is_first")
    key_column = temp_column_name()
    keyed = docs.withColumn(key_column, row_key(id_column, text_column))
    return (
        keyed.join(
            representatives.select(row_key("id", "text").alias(key_column)),
            key_column,
            "semi",
        )
        .dropDuplicates([key_column])
        .drop(key_column)
    )


def _size_bands(max_size: int) -> Iterator[tuple[int, int]]:
    low = 1
    while low <= max_size:
        high = math.floor(low * _BAND_GROWTH)
        yield low, high
        low = high + 1


def _hash_sets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return mix64(segment_sums(mix64(shingles), offsets))


def _summarise_shingle_sets(texts: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return the `size` and hash (`owner`) of each row's shingle set. Empty sets use the row key to stay distinct."""

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[row_slice] for row_slice in slices(batch["text"])):
                shingles, offsets = scheme.shingle_sets(chunk["text"])
                owner = np.where(
                    np.diff(offsets),
                    _hash_sets(shingles, offsets).view(np.int64),
                    chunk["key"].to_numpy(),
                )
                yield pa.record_batch(
                    {
                        "key": chunk["key"],
                        "id": chunk["id"],
                        "owner": owner,
                        "size": np.diff(offsets),
                    }
                )

    return texts.mapInArrow(
        summarise_batches,
        f"key long, id {texts.schema['id'].dataType.simpleString()}, owner long, size long",
    )


def _shingles(scheme: PartEnum, column: str) -> Column:
    @arrow_udf("binary")
    def encode_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            scheme.shingle_sets(texts[row_slice]) for row_slice in slices(texts)
        )
        return pa.concat_arrays(
            [to_binary_array(hashes, 8 * offsets) for hashes, offsets in shingle_sets]
        ).cast(pa.binary())

    return encode_shingles(column)


def _candidate_groups(texts: DataFrame, scheme: PartEnum, n_shingles: int) -> DataFrame:
    """Return `group` and `owner` (set hash) rows such that every pair of matching sets shares a group.

    Uses prefix filtering. With signatures ordered rarest first, the first one shared by two matching sets lies in
    the prefix of each where the allowed differences could have changed all rarer signatures. The rest are pruned,
    which for most sets removes every shared signature. Signatures with the same minimum owner are merged into one
    group, so near-duplicates are not compared once per signature.
    """

    def generate_signatures(batch: pa.RecordBatch) -> Iterator[Entries]:
        for row_slice in slices(batch["text"]):
            yield from scheme.signatures(*scheme.shingle_sets(batch["text"][row_slice]))

    shared = settle(
        find_duplicate_entries(
            texts.select("text"), generate_signatures, n_shingles, copies_count=False
        ),
        n_shingles // _SHINGLES_PER_SHARED,
    )
    # Skip sets with too few shared signatures to exhaust their slack, since all of them would be pruned.
    min_diffs = scheme.differences_to_spoil()[::-1]
    costs = [higher - lower for higher, lower in zip(min_diffs, min_diffs[1:])]
    shared = shared.filter(
        F.size("slots") * max(costs) >= shiftright(array_min("slots"), _SLACK_BIT)
    )
    entries = shared.select("owner", inline(arrays_zip("keys", "slots"))).toDF(
        "owner", "signature", "slot"
    )
    frequencies = entries.groupBy("signature").agg(
        count("*").alias("holders"), F.min("owner").alias("group")
    )
    # Spark only splits skewed signatures in this join if the aggregate is checkpointed first.
    with_frequency = entries.join(
        settle(frequencies, n_shingles // _SHINGLES_PER_SHARED), "signature"
    ).repartition("owner")

    frequency_desc = [desc("holders"), desc("signature")]
    rank = row_number().over(
        Window.partitionBy("owner", "slot").orderBy(*frequency_desc)
    )
    cost = element_at(lit(costs), rank)
    band_window = Window.partitionBy("owner", shiftright("slot", _BAND_BIT)).orderBy(
        *frequency_desc
    )
    cumulative_cost = F.sum("cost").over(
        band_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_costs = with_frequency.withColumn("cost", cost).withColumn(
        "absorbed", cumulative_cost
    )
    return (
        with_costs.filter(col("absorbed") >= shiftright("slot", _SLACK_BIT))
        .select("group", "owner")
        .distinct()
    )
