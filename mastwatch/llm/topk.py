"""Exact top-k search by integer inner product, over a bit-sliced index that Spark builds and searches in blocks."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    coalesce,
    col,
    desc,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from mastwatch.llm.bitslices import SlicedIndex
from mastwatch.llm.frames import Columns, for_each_group
from mastwatch.operators.skew import top_n_per_key

_BLOCK_DDL = "block int, ids binary, lows binary, values binary"
# Queries are searched in batches whose bit slices total about this many 64-bit words, so they fit in the CPU cache.
_WORDS_PER_BATCH = 2**17
# When sizing blocks, shorter vectors count as this length, since they produce just as much output.
_MIN_WEIGHT = 64


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: float = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = 2**21,
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query, as `query_id`, `rank`, the id column and `score`.

    Each component x is quantised to floor(scale * x), and the score is the inner product of the quantised vectors.
    Ties are broken by the smaller id, and a query never matches its own id. Zero and empty vectors are included, and
    shorter vectors are zero-padded. Rows with a null id or vector, or a null or non-finite component, are dropped.
    Rows are deduplicated by integer id, keeping the vector that sorts first. Other columns are ignored. If either
    input is empty, so is the result. A quantised component or returned score that overflows 64 bits raises an error,
    as in Spark's own arithmetic.

    Both inputs are hash-partitioned by id into blocks of about `block_values` components, so duplicate vectors cause
    no skew. Each candidate block is bit-sliced once, and that compact index is searched by every query block.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = candidates.sparkSession

    def encode_query_block(batch: pa.RecordBatch) -> Columns:
        parts = [
            (ids, np.zeros(codes.shape[1], np.int64), codes)
            for ids, codes in _quantise_vectors(batch, scale)
        ]
        return _build_block_rows(batch, parts)

    def build_index_block(batch: pa.RecordBatch) -> Columns:
        indexes = [
            SlicedIndex.of(ids, codes) for ids, codes in _quantise_vectors(batch, scale)
        ]
        return _build_block_rows(
            batch, [(index.ids, index.lows, index.slices) for index in indexes]
        )

    def search_block_pair(batch: pa.RecordBatch) -> Columns | None:
        query_rows = batch.filter(batch["is_query"])
        index_rows = batch.filter(pc.invert(batch["is_query"]))
        results = [
            matches
            for index in map(_load_index, index_rows.to_pylist())
            for block in query_rows.to_pylist()
            for matches in _search_index(
                index, _decode_int64(block["ids"]), _decode_int64(block["values"]), k
            )
        ]
        return (
            dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*results))))
            if results
            else None
        )

    query_blocks, n_query_blocks = _blocks(
        queries, id_column, vector_column, block_values, at_least=1
    )
    cores_per_query_block = math.ceil(
        spark.sparkContext.defaultParallelism / n_query_blocks
    )
    candidate_blocks, n_candidate_blocks = _blocks(
        candidates,
        id_column,
        vector_column,
        block_values,
        at_least=cores_per_query_block,
    )
    weights_df = for_each_group(
        query_blocks, ["block"], encode_query_block, _BLOCK_DDL, n_query_blocks
    ).selectExpr(
        "*",
        "true AS is_query",
        "block AS row",
        f"explode(sequence(0, {n_candidate_blocks - 1})) AS column",
    )
    index_df = for_each_group(
        candidate_blocks, ["block"], build_index_block, _BLOCK_DDL, n_candidate_blocks
    ).selectExpr(
        "*",
        "false AS is_query",
        f"explode(sequence(0, {n_query_blocks - 1})) AS row",
        "block AS column",
    )
    local_top_k = for_each_group(
        weights_df.union(index_df),
        ["row", "column"],
        search_block_pair,
        "query_id long, id long, score long",
        n_query_blocks * n_candidate_blocks,
    )
    global_top_k = top_n_per_key(
        local_top_k, ["query_id"], [desc("score"), asc("id")], k, position="rank"
    )
    return global_top_k.select(
        "query_id", col("rank").cast("int"), col("id").alias(id_column), "score"
    )


def _blocks(
    df: DataFrame, id_column: str, vector_column: str, block_values: int, at_least: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated rows as `id`, `vector` and `block`, along with the number of blocks."""
    vectors_df = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    n_values = (
        vectors_df.agg(F.sum(greatest(array_size("vector"), lit(_MIN_WEIGHT)))).first()[
            0
        ]
        or 0
    )
    n_blocks = max(at_least, math.ceil(n_values / block_values))
    is_finite = forall(
        "vector", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    deduplicated_df = (
        vectors_df.filter(isnotnull("id") & is_finite)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    return (
        deduplicated_df.withColumn(
            "block", pmod(xxhash64("id"), lit(n_blocks)).cast("int")
        ),
        n_blocks,
    )


def _quantise_vectors(
    batch: pa.RecordBatch, scale: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and quantised vectors, grouped by vector length."""
    lengths = pc.list_value_length(batch["vector"]).to_numpy()
    for length in np.unique(lengths):
        group = batch.filter(lengths == length)
        codes = np.floor(
            scale * group["vector"].flatten().to_numpy().astype(np.float64)
        )
        if np.abs(codes).max(initial=0) >= 2**63:
            raise OverflowError(
                f"A component times {scale} doesn't fit in 64 bits. Choose a smaller scale."
            )
        codes = (
            codes.reshape(len(group), length) if length else np.zeros((len(group), 1))
        )
        yield group["id"].to_numpy(), codes.astype(np.int64)


def _build_block_rows(
    batch: pa.RecordBatch, parts: list[tuple[np.ndarray, ...]]
) -> Columns:
    ids, lows, values = (
        [array.tobytes() for array in column] for column in zip(*parts)
    )
    return {
        "block": pa.repeat(batch["block"][0], len(parts)),
        "ids": ids,
        "lows": lows,
        "values": values,
    }


def _decode_int64(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64)


def _load_index(block: dict) -> SlicedIndex:
    ids = _decode_int64(block["ids"])
    lows = _decode_int64(block["lows"])
    return SlicedIndex(
        ids,
        lows,
        np.frombuffer(block["values"], np.uint64).reshape(
            -1, len(lows), -(-len(ids) // 64)
        ),
    )


def _search_index(
    index: SlicedIndex, query_ids: np.ndarray, codes: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    _, n_dims, n_words = index.slices.shape
    codes = codes.reshape(len(query_ids), -1)[:, :n_dims]
    batch_size = max(1, _WORDS_PER_BATCH // (n_dims * n_words))
    for chunk in (
        slice(start, start + batch_size)
        for start in range(0, len(query_ids), batch_size)
    ):
        weights = np.pad(codes[chunk], ((0, 0), (0, n_dims - codes.shape[1])))
        query_idx, candidate_ids, scores = index.top(weights, query_ids[chunk], k)
        yield query_ids[chunk][query_idx], candidate_ids, scores
