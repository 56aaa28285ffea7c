"""Exact nearest-neighbour search by inner product, using a block matrix join on int8 codes with error bounds.

Only the quantised codes are replicated to every pair of query and candidate blocks. The original vectors are shuffled
afterwards for rescoring: each candidate once, and each query only to the few blocks with shortlisted candidates.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
)

from mastwatch.llm.frames import Columns, for_each_group, settle
from mastwatch.llm.vectors import is_valid_vector, vectors_to_matrix
from mastwatch.operators.skew import lookup_join

_VALUES_PER_BATCH = 2**20
# Shorter vectors count as this length when sizing blocks, since their top-k heaps are no smaller.
_MIN_WEIGHT = 64
_ROUNDING_TOLERANCE = 1e-12
# Near-duplicates all survive pruning. Above this many candidates per requested neighbour, rescore the whole block.
_SHORTLIST_PER_NEIGHBOUR = 16
_ENCODED_BLOCK_DDL = "length int, block int, ids binary, codes binary, measures binary"


@dataclass(frozen=True)
class Quantised:
    """Vectors approximated as `scale` times int8 `codes`, with their L2 quantisation `error` and original `norm`."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray
    norm: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        scale = np.abs(vectors).max(axis=1) / 127
        codes = np.rint(vectors / scale[:, None]).astype(np.int8)
        error = np.linalg.norm(vectors - codes * scale[:, None], axis=1)
        return cls(codes, scale, error, np.linalg.norm(vectors, axis=1))

    def tiles(
        self, other: "Quantised"
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield row slices with Cauchy-Schwarz lower and upper bounds on their inner products with `other`."""
        # Integer matrix multiplication is slow in NumPy, and these float types represent the integer sums exactly.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        other_codes = other.codes.astype(dtype).T
        other_terms = np.stack([other.error, other.norm])
        self_terms = np.column_stack(
            [self.norm + self.error, self.error + _ROUNDING_TOLERANCE * self.norm]
        )
        for rows in _batch_slices(len(self.codes), len(other.codes)):
            estimate = (self.codes[rows].astype(dtype) @ other_codes) * np.outer(
                self.scale[rows], other.scale
            )
            margin = self_terms[rows] @ other_terms
            yield rows, estimate - margin, estimate + margin


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = 2**22,
) -> DataFrame:
    """Return up to `k` top candidates per query by inner product, as `query_id`, `rank`, `id_column` and `score`.

    Scores are summed left to right in double precision from the original components, and ties are broken by the
    smaller id. A query never matches its own id or a vector of a different length. Rows with a null id or an invalid
    vector are dropped, and rows sharing an integer id are deduplicated by keeping the vector that sorts first.
    Other columns are ignored. If either input is empty, the result is empty.

    Both inputs are hashed into blocks of about `block_values` components, and each task processes one pair of blocks.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_df, n_query_blocks = _blocks(
        queries, id_column, vector_column, block_values, at_least=1
    )
    cores_per_query_block = math.ceil(
        candidates.sparkSession.sparkContext.defaultParallelism / n_query_blocks
    )
    candidate_df, n_candidate_blocks = _blocks(
        candidates,
        id_column,
        vector_column,
        block_values,
        at_least=cores_per_query_block,
    )

    def build_shortlists(block_pair: pa.RecordBatch) -> Columns | None:
        if len(block_pair) < 2:
            return None
        (candidate_ids, candidate_vectors), (query_ids, query_vectors) = map(
            _decode_block, block_pair.sort_by("is_query").to_pylist()
        )
        shortlists = [
            _shortlist_candidates(candidate_ids != query_id, *bounds, k)
            for rows, lower, upper in query_vectors.tiles(candidate_vectors)
            for query_id, *bounds in zip(query_ids[rows], lower, upper)
        ]
        top_lower_bounds, max_upper_bounds, survivors = zip(*shortlists)
        return {
            "id": query_ids,
            "block": pa.repeat(block_pair["column"][0], len(shortlists)),
            "surest": pa.array(top_lower_bounds, pa.list_(pa.float64())),
            "hope": np.array(max_upper_bounds),
            "survivors": pa.array(survivors, pa.list_(pa.int32())),
        }

    def prune_blocks(batch: pa.RecordBatch) -> Columns:
        retained = batch.filter(
            ~(
                batch["hope"].to_numpy()
                < _kth_largest(batch["surest"].flatten().to_numpy(), k)
            )
        )
        return {name: retained[name] for name in ("id", "block", "survivors")}

    def merge_top_k(batch: pa.RecordBatch) -> Columns | None:
        sorted_runs = map(zip, batch["scores"].to_pylist(), batch["ids"].to_pylist())
        top_k = list(
            islice(heapq.merge(*sorted_runs, key=lambda pair: (-pair[0], pair[1])), k)
        )
        if not top_k:
            return None
        scores, ids = map(np.array, zip(*top_k))
        ranks = np.arange(1, len(top_k) + 1, dtype=np.int32)
        return {
            "query_id": pa.repeat(batch["query_id"][0], len(top_k)),
            "rank": ranks,
            "id": ids,
            "score": scores,
        }

    query_blocks = for_each_group(
        query_df, ["length", "block"], _encode_block, _ENCODED_BLOCK_DDL, n_query_blocks
    ).selectExpr(
        "*",
        "true AS is_query",
        "block AS row",
        f"explode(sequence(0, {n_candidate_blocks - 1})) AS column",
    )
    candidate_blocks = for_each_group(
        candidate_df,
        ["length", "block"],
        _encode_block,
        _ENCODED_BLOCK_DDL,
        n_candidate_blocks,
    ).selectExpr(
        "*",
        "false AS is_query",
        f"explode(sequence(0, {n_query_blocks - 1})) AS row",
        "block AS column",
    )
    n_block_pairs = n_query_blocks * n_candidate_blocks
    shortlist_schema = (
        "id long, block int, surest array<double>, hope double, survivors array<int>"
    )
    shortlist_df = for_each_group(
        query_blocks.union(candidate_blocks),
        ["length", "row", "column"],
        build_shortlists,
        shortlist_schema,
        n_block_pairs,
    )
    pruned = for_each_group(
        shortlist_df,
        ["id"],
        prune_blocks,
        "id long, block int, survivors array<int>",
        n_block_pairs,
    )
    rescored = _rescore_candidates(
        settle(pruned.join(query_df.drop("block"), "id")), candidate_df, k, block_values
    )
    merged = for_each_group(
        rescored,
        ["query_id"],
        merge_top_k,
        "query_id long, rank int, id long, score double",
        n_query_blocks,
    )
    return merged.withColumnRenamed("id", id_column)


def _blocks(
    df: DataFrame, id_column: str, vector_column: str, block_values: int, at_least: int
) -> tuple[DataFrame, int]:
    vectors = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    vectors = (
        vectors.filter(isnotnull("id") & is_valid_vector(col("vector")))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    vectors = settle(vectors.withColumn("length", size("vector")))
    n_values = vectors.agg(F.sum(greatest("length", lit(_MIN_WEIGHT)))).first()[0] or 1
    n_blocks = max(at_least, math.ceil(n_values / block_values))
    return (
        vectors.withColumn("block", pmod(xxhash64("id"), lit(n_blocks)).cast("int")),
        n_blocks,
    )


def _encode_block(block: pa.RecordBatch) -> Columns:
    """Quantise a block and serialise it into a single row, with vectors sorted by id."""
    block = block.sort_by("id")
    chunks = [
        Quantised.of(vectors_to_matrix(block["vector"][rows]))
        for rows in _batch_slices(len(block), block["length"][0].as_py())
    ]
    codes = np.vstack([chunk.codes for chunk in chunks])
    stats = np.hstack([[chunk.scale, chunk.error, chunk.norm] for chunk in chunks])
    arrays = {"ids": block["id"].to_numpy(), "codes": codes, "measures": stats}
    return {"length": block["length"][:1], "block": block["block"][:1]} | {
        name: [values.tobytes()] for name, values in arrays.items()
    }


def _decode_block(block: dict) -> tuple[np.ndarray, Quantised]:
    codes = np.frombuffer(block["codes"], np.int8).reshape(-1, block["length"])
    return np.frombuffer(block["ids"], np.int64), Quantised(
        codes, *np.frombuffer(block["measures"]).reshape(3, -1)
    )


def _shortlist_candidates(
    is_eligible: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int
):
    """Return a query's top `k` lower bounds in a block, its maximum upper bound, and the surviving candidate indices.

    A candidate survives pruning if its upper bound reaches the k-th largest lower bound. The indices are None if
    too many survive, in which case the whole block is rescored.
    """
    lower = lower[is_eligible & ~np.isnan(lower)]
    top_lower_bounds = np.partition(lower, -k)[-k:].copy() if len(lower) > k else lower
    survivors = np.flatnonzero(
        is_eligible & ~(upper < _kth_largest(top_lower_bounds, k))
    ).astype(np.int32)
    within_limit = len(survivors) <= _SHORTLIST_PER_NEIGHBOUR * k
    return (
        top_lower_bounds,
        upper[survivors].max(initial=-np.inf),
        survivors if within_limit else None,
    )


def _rescore_candidates(
    requests: DataFrame, candidates: DataFrame, k: int, block_values: int
) -> DataFrame:
    """Return the exact top-k `scores` and `ids` per query and block. Hot blocks are replicated across shards."""

    def score_shard(batch: pa.RecordBatch) -> Columns:
        queries = batch.filter(batch["is_query"])
        block = batch.filter(pc.invert(batch["is_query"])).sort_by("id")
        ids = block["id"].to_numpy()
        vectors = vectors_to_matrix(block["vector"])
        results = []
        for query_id, query, shortlist in zip(
            queries["id"].to_numpy(),
            vectors_to_matrix(queries["vector"]),
            queries["survivors"],
        ):
            indices = (
                shortlist.values.to_numpy()
                if shortlist.is_valid
                else np.flatnonzero(ids != query_id)
            )
            scores = _inner_products(query, vectors, indices)
            order = np.argsort(-scores, kind="stable")[:k]
            results.append((scores[order], ids[indices[order]]))
        scores, ids = zip(*results)
        columns = {
            "scores": pa.array(scores, pa.list_(pa.float64())),
            "ids": pa.array(ids, pa.list_(pa.int64())),
        }
        return {"query_id": queries["id"], **columns}

    join_keys = ["length", "block"]
    weight = greatest("length", lit(_MIN_WEIGHT))
    shard_counts = settle(
        requests.groupBy(*join_keys).agg(
            ceil(F.sum(weight) / block_values).alias("shards")
        )
    )
    sharded_queries = lookup_join(requests, shard_counts, join_keys).selectExpr(
        "*", "true AS is_query", "pmod(hash(id), shards) AS shard"
    )
    replicated_candidates = lookup_join(candidates, shard_counts, join_keys).selectExpr(
        "*", "false AS is_query", "explode(sequence(0, shards - 1)) AS shard"
    )
    combined = sharded_queries.unionByName(
        replicated_candidates, allowMissingColumns=True
    )
    n_tasks = shard_counts.agg(F.sum("shards")).first()[0] or 1
    return for_each_group(
        combined,
        [*join_keys, "shard"],
        score_shard,
        "query_id long, scores array<double>, ids array<long>",
        n_tasks,
    )


def _inner_products(
    query: np.ndarray, vectors: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Compute inner products with a fixed summation order, so that identical vectors score the same in any block."""
    scores = np.zeros(len(indices))
    for rows in _batch_slices(len(indices), len(query)):
        scores[rows] = np.cumsum(query * vectors[indices[rows]], axis=1)[:, -1]
    return scores


def _kth_largest(values: np.ndarray, k: int) -> float:
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


def _batch_slices(n_rows: int, values_per_row: int) -> Iterator[slice]:
    batch_size = max(1, _VALUES_PER_BATCH // values_per_row)
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))
