"""Token alignment between two tokenizers over a corpus, for cross-tokenizer model distillation.

Both tokenisations cover the same bytes. Token boundaries common to both split a text into *groups*, and two tokens
with overlapping byte ranges form a *link*. The span between consecutive token ends lies within exactly one token on
each side, so a full outer join on end offsets yields one row per link. This runs on Arrow arrays within each task.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    monotonically_increasing_id,
)

from mastwatch.llm.frames import cache_per_worker, settle
from mastwatch.llm.tokenizer_pair import TokenizerPair, packed, unpack_token_ids
from mastwatch.llm.words import slices, segment_sums
from mastwatch.operators.skew import broadcast_limit

_SIDES = ("a", "b")
_METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
# Large enough to amortise the cost of a word cache lookup.
_ENCODED_BATCH_BYTES = 2**22
_MAX_PARTIAL_COUNTS = 2**20
_BYTES_PER_PAIR = 17


@dataclass(frozen=True)
class Alignment:
    """The results of `align_tokenizers`.

    `documents` has one row per input row: the id, `n_a`, `n_b`, `n_groups`, `n_links`, `n_best` (links whose pair
    `is_best`), `count_sum` (the sum of its links' pair counts), and `groups` formatted as `a1,a2|b1;a3|b2,b3`.
    `groups` has one row per group: the id, `start` and `end` (byte offsets into the space-prefixed text), `a_ids`
    and `b_ids`.
    `pairs` has the link `count` per `a_id` and `b_id`. `is_best` marks the pairs with the highest count per `b_id`.
    """

    documents: DataFrame
    groups: DataFrame
    pairs: DataFrame


class TokenLinks:
    """The ordered links for a batch of texts. Links of text `i` span indices `bounds[i]` to `bounds[i + 1]`."""

    def __init__(
        self, ids: dict[str, pa.LargeListArray], token_lengths: dict[str, pa.Array]
    ):
        a, b = (
            _token_end_offsets(ids[side], token_lengths[side], side) for side in _SIDES
        )
        joined = a.join(b, "document_end", join_type="full outer", use_threads=False)
        self.ids = ids
        self.cuts = _to_record_batch(joined).sort_by("document_end")
        self.bounds = self._bounds_in(self.cuts["document_end"])

    def pairs(self) -> pa.Array:
        """Pack each link's two token ids into an int64, backfilling the side that has no token end at that offset."""
        return _pack_int32_pair(
            *(pc.fill_null_backward(self.cuts[side]) for side in _SIDES)
        )

    def groups(self) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return each group's `document_end` and token ids `a` and `b`, plus the offset of each text's first group."""
        group_ends = pc.indices_nonzero(
            pc.and_(*(self.cuts[side].is_valid() for side in _SIDES))
        )
        columns = {"document_end": self.cuts["document_end"].take(group_ends)}
        for side in _SIDES:
            token_offsets = pc.cumulative_sum(
                self.cuts[side].is_valid().cast(pa.int64())
            ).take(group_ends)
            columns[side] = pa.LargeListArray.from_arrays(
                _prepend_zero(token_offsets), self.ids[side].values
            )
        return pa.record_batch(columns), self._bounds_in(columns["document_end"])

    def _bounds_in(self, document_ends: pa.Array) -> np.ndarray:
        return np.searchsorted(
            document_ends.to_numpy(), np.arange(len(self.ids["a"]) + 1) << 32
        )


# Splits batches of encoded rows into chunks and yields each chunk with its links.
_Linker = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, TokenLinks]]
]


def align_tokenizers(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Alignment:
    """Align both tokenisations of each text, without truncation, and count linked token id pairs across the corpus.

    A text that is null, empty or not encoded losslessly by both tokenizers gets zero metrics and '' for its groups.
    Every row is counted and returned, including duplicates and rows with a null id. Tied pairs are all marked best.
    Other columns are ignored, and empty input gives empty output.

    Texts are encoded once and materialised in the shared directory. The most frequent pairs are broadcast, up to
    `spark.mastwatch.broadcastBytes`. Counts for the remaining pairs come from a join, which then has no hot keys.
    """
    texts = docs.select(
        col(id_column).alias("id"), col(text_column).cast("string").alias("text")
    )
    linker = _make_linker(tokenizers)
    id_ddl = f"id {texts.schema['id'].dataType.simpleString()}"
    encoded = _encode_texts(texts, tokenizers, id_ddl)
    pairs = _count_token_pairs(encoded, linker)
    is_frequent = col("count") >= (min_count := _min_broadcast_count(pairs))
    documents = _compute_document_metrics(
        encoded,
        linker,
        pairs.filter(is_frequent),
        max(map(len, tokenizers.entries.values())),
        id_ddl,
    )
    if min_count > 1:
        documents = _add_rare_link_metrics(documents, pairs.filter(~is_frequent))
    return Alignment(
        documents.select(col("id").alias(id_column), *_METRIC_COLUMNS, "groups"),
        _build_alignment_groups(encoded, linker, id_ddl).withColumnRenamed(
            "id", id_column
        ),
        pairs.selectExpr(
            "int(pair >> 32) AS a_id",
            "int(pair & 4294967295) AS b_id",
            "count",
            "is_best",
        ),
    )


def _encode_texts(
    texts: DataFrame, tokenizers: TokenizerPair, id_ddl: str
) -> DataFrame:
    """Tokenise each text, returning a unique `row` key, the `id` and the packed token ids `a` and `b`."""
    get_tokenizers = cache_per_worker(texts.sparkSession, tokenizers)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in slices(batch["text"], _ENCODED_BATCH_BYTES)
            ):
                ids = get_tokenizers().encode(chunk["text"])
                yield pa.record_batch(
                    {"id": chunk["id"]} | {side: packed(ids[side]) for side in _SIDES}
                )
                # Arrow's memory pool would otherwise retain hundreds of megabytes of temporary buffers per worker.
                pa.default_memory_pool().release_unused()

    encoded = texts.mapInArrow(encode_partition, f"{id_ddl}, a binary, b binary")
    return settle(encoded.withColumn("row", monotonically_increasing_id()))


def _make_linker(tokenizers: TokenizerPair) -> _Linker:
    token_lengths = {
        side: pc.binary_length(vocab) for side, vocab in tokenizers.entries.items()
    }
    id_type = tokenizers.id_type

    def link_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, TokenLinks]]:
        for batch in filter(len, batches):
            for chunk in (batch[row_slice] for row_slice in slices(batch["a"])):
                yield chunk, TokenLinks(
                    {side: unpack_token_ids(chunk[side], id_type) for side in _SIDES},
                    token_lengths,
                )

    return link_batches


def _count_token_pairs(encoded: DataFrame, linker: _Linker) -> DataFrame:
    """Return each linked `pair` with its `count` and `is_best`. Map-side aggregation avoids skew on common pairs."""

    def merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(partial_counts)
            .group_by("pair", use_threads=False)
            .aggregate([("count_all", "sum")])
        )
        return sums.rename_columns({"count_all_sum": "n"}).to_batches()

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for _, links in linker(batches):
            grouped = pa.table({"pair": links.pairs()}).group_by(
                "pair", use_threads=False
            )
            partial_counts.append(grouped.aggregate([([], "count_all")]))
            if sum(map(len, partial_counts)) > _MAX_PARTIAL_COUNTS:
                yield from merge_counts(partial_counts)
                partial_counts = []
        if partial_counts:
            yield from merge_counts(partial_counts)

    totals = (
        encoded.select(*_SIDES)
        .mapInArrow(count_pairs, "pair long, n long")
        .groupBy("pair")
        .agg(F.sum("n").alias("n"))
    )
    # Window partitions are bounded: a token id has at most one row per entry of the other vocabulary.
    is_best_expr = "n = max(n) OVER (PARTITION BY pair & 4294967295) AS is_best"
    return settle(totals.selectExpr("pair", "n AS count", is_best_expr))


def _min_broadcast_count(pairs: DataFrame) -> int:
    """Return the smallest power of two such that all pairs with at least that count fit in the broadcast limit."""
    capacity = broadcast_limit(pairs.sparkSession) // _BYTES_PER_PAIR
    for bit_length, n_pairs in sorted(
        pairs.groupBy(length(F.bin("count"))).count().collect(), reverse=True
    ):
        if (capacity := capacity - n_pairs) < 0:
            return 2**bit_length
    return 1


def _compute_document_metrics(
    encoded: DataFrame,
    linker: _Linker,
    frequent_pairs: DataFrame,
    vocab_size: int,
    id_ddl: str,
) -> DataFrame:
    """Compute per-document metrics from the broadcast `frequent_pairs`, listing unmatched links' pairs in `rare`."""
    broadcast_pairs = encoded.sparkSession.sparkContext.broadcast(
        _to_record_batch(frequent_pairs.toArrow()).sort_by("pair")
    )

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Append a sentinel greater than any pair so that the binary search always returns a valid index.
        lookup_keys, counts, is_best = (
            np.append(
                broadcast_pairs.value[name].to_numpy(zero_copy_only=False), sentinel
            )
            for name, sentinel in (
                ("pair", np.iinfo(np.int64).max),
                ("count", 0),
                ("is_best", False),
            )
        )
        id_strings = pa.array(np.arange(vocab_size)).cast(pa.large_string())
        for chunk, links in linker(batches):
            pairs, (groups, group_bounds) = (
                links.pairs().dictionary_encode(),
                links.groups(),
            )
            unique_pairs = pairs.dictionary.to_numpy()
            pair_idx = pairs.indices.to_numpy()
            lookup_idx = np.searchsorted(lookup_keys, unique_pairs)
            lookup_idx = np.where(
                lookup_keys[lookup_idx] == unique_pairs, lookup_idx, -1
            )[pair_idx]
            rare_idx = np.flatnonzero(lookup_idx < 0)
            yield pa.record_batch(
                {
                    "row": chunk["row"],
                    "id": chunk["id"],
                    **{
                        f"n_{side}": pc.list_value_length(links.ids[side])
                        for side in _SIDES
                    },
                    "n_groups": np.diff(group_bounds),
                    "n_links": np.diff(links.bounds),
                    "n_best": segment_sums(is_best[lookup_idx], links.bounds),
                    "count_sum": segment_sums(counts[lookup_idx], links.bounds),
                    "groups": _format_groups(groups, group_bounds, id_strings),
                    "rare": pa.ListArray.from_arrays(
                        np.searchsorted(rare_idx, links.bounds),
                        unique_pairs[pair_idx[rare_idx]],
                    ),
                }
            )

    metrics_ddl = ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
    return encoded.mapInArrow(
        compute_metrics,
        f"row long, {id_ddl}, {metrics_ddl}, groups string, rare array<long>",
    )


def _add_rare_link_metrics(documents: DataFrame, rare_pairs: DataFrame) -> DataFrame:
    links = documents.select("row", explode("rare").alias("pair")).join(
        rare_pairs, "pair"
    )
    rare_metrics = links.groupBy("row").agg(
        count_if("is_best").alias("rare_n_best"), F.sum("count").alias("rare_count_sum")
    )
    return documents.join(rare_metrics, "row", "left").withColumns(
        {
            name: col(name) + coalesce(f"rare_{name}", lit(0))
            for name in ("n_best", "count_sum")
        }
    )


def _build_alignment_groups(
    encoded: DataFrame, linker: _Linker, id_ddl: str
) -> DataFrame:
    def extract_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, links in linker(batches):
            groups, bounds = links.groups()
            doc_idx, end = np.divmod(groups["document_end"].to_numpy(), 2**32)
            start = np.where(np.arange(len(end)) == bounds[doc_idx], 0, np.roll(end, 1))
            ids = {
                f"{side}_ids": groups[side].cast(pa.list_(pa.int32()))
                for side in _SIDES
            }
            yield pa.record_batch(
                {"id": chunk["id"].take(doc_idx), "start": start, "end": end, **ids}
            )

    return encoded.mapInArrow(
        extract_groups,
        f"{id_ddl}, start long, end long, a_ids array<int>, b_ids array<int>",
    )


def _token_end_offsets(
    ids: pa.LargeListArray, token_lengths: pa.Array, side: str
) -> pa.Table:
    """Return one row per token with the join key `document_end`, which packs its document index and end offset."""
    tokens = pc.list_flatten(ids)
    doc_idx = pc.list_parent_indices(ids)
    cumulative_bytes = pc.cumulative_sum(token_lengths.take(tokens))
    doc_starts = _prepend_zero(cumulative_bytes).take(ids.offsets)
    end_offsets = pc.subtract(cumulative_bytes, doc_starts.take(doc_idx))
    return pa.table(
        {"document_end": _pack_int32_pair(doc_idx, end_offsets), side: tokens}
    )


def _format_groups(
    groups: pa.RecordBatch, bounds: np.ndarray, id_strings: pa.Array
) -> pa.Array:
    comma, pipe, semicolon = (
        pa.scalar(delimiter, id_strings.type) for delimiter in ",|;"
    )
    sides = (
        pc.binary_join(
            pa.LargeListArray.from_arrays(
                groups[side].offsets, id_strings.take(groups[side].values)
            ),
            comma,
        )
        for side in _SIDES
    )
    groups_per_text = pa.LargeListArray.from_arrays(
        bounds, pc.binary_join_element_wise(*sides, pipe)
    )
    return pc.binary_join(groups_per_text, semicolon).cast(pa.string())


def _pack_int32_pair(high: pa.Array, low: pa.Array) -> pa.Array:
    return pc.bit_wise_or(
        pc.shift_left(high.cast(pa.int64()), 32), low.cast(pa.int64())
    )


def _prepend_zero(values: pa.Array) -> pa.Array:
    return pa.concat_arrays([pa.array([0], values.type), values])


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )
