"""Connected components, computed locally within a task or distributed over an edge DataFrame."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from mastwatch.llm.frames import settle

_CELLS_PER_CHUNK = 2**21


def roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given the edges (left, right)."""
    root = np.arange(num_nodes)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    return root


def intersection_counts(
    num_sets: int, set_ids: np.ndarray, members: np.ndarray
) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes, given distinct (set id, member) pairs.

    The diagonal counts only members that also appear in another set.
    """
    _, column, member_counts = np.unique(
        members, return_inverse=True, return_counts=True
    )
    is_shared = member_counts[column] > 1
    set_ids = set_ids[is_shared]
    column = (np.cumsum(member_counts > 1) - 1)[column[is_shared]]
    num_columns = int((member_counts > 1).sum())
    chunk_width = max(1, _CELLS_PER_CHUNK // num_sets)
    counts = np.zeros((num_sets, num_sets), np.int32)
    for start in range(0, num_columns, chunk_width):
        in_chunk = (column >= start) & (column < start + chunk_width)
        incidence = np.zeros(
            (num_sets, min(chunk_width, num_columns - start)), np.float32
        )
        incidence[set_ids[in_chunk], column[in_chunk] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts


def connected_components(
    edges_df: DataFrame, estimated_rows: int | None = None
) -> DataFrame:
    """Return each connected `node` with its `component`, identified by one of the component's nodes.

    `edges_df` has two long columns. `estimated_rows` is its approximate row count, if known.

    Each iteration merges every node into the lowest-ranked of itself and its neighbours, until no edges remain.
    Ranking alternates between node value, which collapses stars in one step, and a reseeded hash, which shortens
    chains by a constant fraction. Only aggregations and plain joins are used, so Spark can split skewed nodes.
    """
    mappings = []
    edges_df = settle(_to_undirected_edges(edges_df), estimated_rows)
    while num_edges := edges_df.count():
        symmetric_df = edges_df.union(edges_df.select("b", "a"))
        rank = (
            (lambda name: xxhash64(name, lit(len(mappings))))
            if len(mappings) % 2
            else col
        )
        min_neighbours_df = symmetric_df.groupBy("a").agg(
            min_by("b", rank("b")).alias("b")
        )
        representative = when(rank("b") < rank("a"), col("b")).otherwise(col("a"))
        mapping_df = settle(
            min_neighbours_df.select(
                col("a").alias("node"), representative.alias("component")
            ),
            num_edges,
        )
        mappings.append(mapping_df)
        relabelled_df = edges_df.join(mapping_df.toDF("a", "new_a"), "a").join(
            mapping_df.toDF("b", "new_b"), "b"
        )
        edges_df = settle(
            _to_undirected_edges(relabelled_df.select("new_a", "new_b")), num_edges
        )
    labels_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        joined_df = mapping_df.join(
            labels_df.toDF("component", "final"), "component", "left"
        )
        labels_df = joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels_df


def _to_undirected_edges(edges_df: DataFrame) -> DataFrame:
    pairs_df = edges_df.toDF("a", "b").filter("a != b")
    return pairs_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
