"""Near-duplicate detection for embeddings using spherical-cap filters (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a random direction, and a vector passes it if their inner product exceeds a threshold. Similar vectors
share many filters, while dissimilar ones share almost none. The directions form product codes, so the filters that
a vector passes can be list-decoded without testing every filter.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from mastwatch.llm.components import connected_components, intersection_counts, roots
from mastwatch.llm.frames import Columns, join_lookup, for_each_group, row_key, settle
from mastwatch.llm.vectors import is_valid_vector, vectors_to_matrix, normalise_rows
from mastwatch.llm.words import lengths_to_offsets
from mastwatch.operators.skew import rows_per_task

# Filters in one code share codewords, so their misses are correlated. Many codes with few filters each are cheapest.
_FILTERS_PER_CODE = 1
_VECTORS_PER_FILTER = 8
_MAX_CAP_FRACTION = 1e-3
_MAX_SUBCODE_LENGTH = 1024
_TRIAL_PAIRS = 2000
_ROWS_PER_BATCH = 256
# A filter is very unlikely to contain this many vectors by chance.
_HOT_FILTER_THRESHOLD = 6 * _VECTORS_PER_FILTER
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ProductCodes:
    """A set of `codes` independent product codes. Each direction sums one of `size` Gaussian codewords from each of
    `factors` subcodes, so its inner product with any unit vector is normally distributed in any dimension.
    """

    factors: int
    size: int
    level: float
    codes: int
    seed: int

    @classmethod
    def design(
        cls, num_vectors: int, cosine: float, recall: float, seed: int = 0
    ) -> "ProductCodes":
        """Size the caps so each filter holds only a few of `num_vectors`, and use enough codes to find a pair at
        exactly `cosine` with probability `recall`. The per-code collision probability is estimated by simulation.
        """
        num_directions = _FILTERS_PER_CODE / min(
            _MAX_CAP_FRACTION, _VECTORS_PER_FILTER / max(num_vectors, 1)
        )
        factors = max(2, math.ceil(math.log(num_directions, _MAX_SUBCODE_LENGTH)))
        size = math.ceil(num_directions ** (1 / factors))
        threshold = -NormalDist().inv_cdf(
            _FILTERS_PER_CODE / size**factors
        ) * math.sqrt(factors)
        code = cls(factors, size, threshold, 1, seed)
        base, noise = np.random.default_rng(seed).standard_normal(
            (2, factors, _TRIAL_PAIRS, size)
        )
        decoded = (
            code.decode(products)
            for products in (base, cosine * base + math.sqrt(1 - cosine**2) * noise)
        )
        collisions = np.intersect1d(
            *(filter_ids * _TRIAL_PAIRS + pair_ids for pair_ids, filter_ids in decoded)
        )
        collision_prob = max(1, len(np.unique(collisions % _TRIAL_PAIRS))) / (
            _TRIAL_PAIRS + 1
        )
        return replace(
            code, codes=math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        )

    def decode(self, products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (vector, direction) index pairs whose inner product reaches `level`.

        `products` is indexed by subcode, vector and codeword. A codeword prefix is pruned as soon as even the best
        remaining codewords cannot bring it up to the threshold.
        """
        vector_idx = np.arange(products.shape[1])
        direction = np.zeros_like(vector_idx)
        prefix_sums = np.zeros(len(vector_idx))
        max_products = products.max(axis=2)
        for factor, subcode in enumerate(products):
            sums = prefix_sums[:, None] + subcode[vector_idx]
            prefix, codeword = np.nonzero(
                sums + max_products[factor + 1 :].sum(axis=0)[vector_idx, None]
                >= self.level
            )
            vector_idx = vector_idx[prefix]
            direction = direction[prefix] * self.size + codeword
            prefix_sums = sums[prefix, codeword]
        return vector_idx, direction

    def passed(
        self, unit_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (row indices, filter ids) covering every filter that each unit vector passes."""
        for code in range(self.codes):
            codewords = np.random.default_rng([self.seed, code]).standard_normal(
                (self.factors, unit_vectors.shape[1], self.size)
            )
            for start in range(0, len(unit_vectors), _ROWS_PER_BATCH):
                row, direction = self.decode(
                    unit_vectors[start : start + _ROWS_PER_BATCH] @ codewords
                )
                yield start + row, direction * self.codes + code

    def filters(self, vectors: pa.Array) -> pa.Array:
        """Return the list of filter ids that each vector passes. All vectors must be valid."""
        lengths = vectors.value_lengths().to_numpy()
        matches = [np.zeros((2, 0), np.int64)]
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            matches += [
                (rows[row], filter_ids)
                for row, filter_ids in self.passed(
                    normalise_rows(vectors_to_matrix(vectors.take(rows)))
                )
            ]
        rows, filter_ids = np.hstack(matches)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(vectors)))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), filter_ids[np.argsort(rows, kind="stable")]
        )


def find_near_duplicate_vectors(
    df: DataFrame,
    cosine: float = 0.93,
    within: str | None = None,
    recall: float = 0.995,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Add `n_links` (number of directly linked rows), `component_id` (smallest id in the component) and `kept`.

    Two rows are linked only if their double-precision cosine similarity is at least `cosine` and, if `within` is
    set, they have the same non-null value in that column. A pair exactly at the threshold is found with probability
    `recall`, more similar pairs with higher probability, and identical vectors always. Filters with more than
    `block_rows` vectors are compared in tiles of that size.

    Invalid vectors and vectors of different lengths are never linked. Links do not depend on ids: duplicate rows
    link to each other, and a null id is never treated as the smallest or marked as kept. Other columns are
    preserved unless they share a name with an output column. Empty input returns an empty DataFrame.
    """
    if not 0 < cosine <= 1 or not 0 < recall < 1:
        raise ValueError("Needs 0 < cosine <= 1 and 0 < recall < 1.")
    vector = col(vector_column)
    scope = col(within) if within else lit(0)
    is_eligible = is_valid_vector(vector) & scope.isNotNull()
    node_key = when(is_eligible, xxhash64(scope, vector))
    eligible_df = df.filter(is_eligible).select(
        node_key.alias("node"),
        xxhash64(scope, F.size(vector)).alias("scope"),
        vector.alias("vector"),
        col(id_column).alias("id"),
    )
    points_df = settle(
        eligible_df.groupBy("node", "scope").agg(
            count("*").alias("weight"),
            F.min("id").alias("id"),
            first("vector").alias("vector"),
        )
    )
    max_scope_size, num_points = (
        value or 0
        for value in points_df.groupBy("scope")
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    codes = ProductCodes.design(max_scope_size, cosine, recall, seed)
    entries = num_points * codes.codes * _FILTERS_PER_CODE
    points_df = _assign_balls(_assign_filters(points_df, codes), cosine, entries)
    links_df = settle(
        _verify_candidate_pairs(points_df, cosine, block_rows, entries).union(
            _count_intra_ball_links(points_df, num_points)
        ),
        entries,
    )

    components_df = connected_components(links_df.select("node", "root"), num_points)
    degrees_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    labelled_df = points_df.join(components_df, "node", "left").join(
        degrees_df, "node", "left"
    )
    n_links = col("weight") - 1 + coalesce("links", lit(0))
    labelled_df = settle(
        labelled_df.select(
            "node",
            "id",
            n_links.alias("n_links"),
            coalesce("component", "node").alias("component"),
        ),
        num_points,
    )
    min_ids_df = labelled_df.groupBy("component").agg(F.min("id").alias("component_id"))
    results_df = labelled_df.join(settle(min_ids_df, num_points), "component").select(
        "node", "n_links", "component_id"
    )

    # Ineligible rows get per-row join keys that match nothing, which avoids skew on a null key.
    joined_df = join_lookup(
        df,
        coalesce(node_key, row_key(id_column, vector_column)),
        results_df,
        col(id_column),
    )
    component_id = coalesce("component_id", id_column)
    return joined_df.withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": component_id,
            "kept": coalesce(col(id_column) == component_id, lit(False)),
        }
    )


def _assign_filters(points_df: DataFrame, codes: ProductCodes) -> DataFrame:
    """Add a `filters` column with the filters each point passes, hashed with its scope to keep scopes separate."""

    @arrow_udf("array<long>")
    def decode_filters(vectors: pa.Array) -> pa.Array:
        return codes.filters(vectors)

    scoped_filters = transform(
        "filters", lambda filter_id: xxhash64("scope", filter_id)
    )
    return settle(
        points_df.withColumn("filters", decode_filters("vector")).withColumn(
            "filters", scoped_filters
        )
    )


def _assign_balls(points_df: DataFrame, cosine: float, entries: int) -> DataFrame:
    """Add `ball`: the smallest node of the point's largest hot filter if it is within half the threshold angle,
    otherwise the point itself. All points in a ball are linked, so dense clusters need no pairwise comparison.
    """

    @arrow_udf("boolean")
    def is_near_centre(vectors: pa.Array, centres: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        is_near = np.zeros(len(vectors), bool)
        for rows in (
            np.flatnonzero(lengths == length) for length in np.unique(lengths)
        ):
            unit_vectors, unit_centres = (
                normalise_rows(vectors_to_matrix(array.take(rows)))
                for array in (vectors, centres)
            )
            is_near[rows] = (unit_vectors * unit_centres).sum(axis=1) > math.sqrt(
                (1 + cosine) / 2
            ) + _ROUNDING_TOLERANCE
        return pa.array(is_near)

    memberships_df = points_df.select("node", explode("filters").alias("filter"))
    hot_filters_df = memberships_df.groupBy("filter").agg(
        expr("struct(count(*) AS size, min(node) AS first) AS crowd")
    )
    hot_filters_df = settle(
        hot_filters_df.filter(col("crowd.size") > _HOT_FILTER_THRESHOLD), entries
    )
    if hot_filters_df.isEmpty():
        return points_df.withColumn("ball", col("node"))
    candidates_df = settle(
        memberships_df.join(hot_filters_df, "filter")
        .groupBy("node")
        .agg(F.max("crowd")["first"].alias("ball")),
        entries,
    )
    centres_df = points_df.select(
        col("node").alias("ball"), col("vector").alias("centre")
    )
    in_ball_df = (
        candidates_df.join(points_df, "node")
        .join(centres_df, "ball")
        .filter(is_near_centre("vector", "centre"))
    )
    assigned_df = points_df.join(
        settle(in_ball_df.select("node", "ball"), entries), "node", "left"
    )
    return settle(assigned_df.withColumn("ball", coalesce("ball", "node")), entries)


def _count_intra_ball_links(points_df: DataFrame, num_points: int) -> DataFrame:
    balls_df = points_df.groupBy("ball").agg(
        F.sum("weight").alias("total"), count("*").alias("points")
    )
    return points_df.join(
        settle(balls_df.filter("points > 1"), num_points), "ball"
    ).selectExpr("node", "ball", "total - weight")


def _verify_candidate_pairs(
    points_df: DataFrame, cosine: float, block_rows: int, entries: int
) -> DataFrame:
    """Return, per tile and linked `node`, its weighted count of `links` to other balls and its union-find `root`.

    A pair is counted only in the first filter it shares, so counts can be summed without materialising the pairs.
    Blocks of a filter's largest ball are compared only with blocks outside that ball. Aggregates are checkpointed
    before joining, because Spark only applies skew-join splitting to a hot filter in that case.
    """

    def compare_tile(tile: pa.RecordBatch) -> Columns | None:
        if (
            len(tile) > _HOT_FILTER_THRESHOLD
            and len(tile)
            in np.unique_counts(tile["earlier"].flatten().to_numpy()).counts
        ):
            return None
        unit_vectors = normalise_rows(vectors_to_matrix(tile["vector"]))
        is_match = np.triu(unit_vectors @ unit_vectors.T >= cosine, 1)
        if not is_match.any():
            return None
        row_indices = np.repeat(
            np.arange(len(tile)), tile["earlier"].value_lengths().to_numpy()
        )
        earlier_filters = tile["earlier"].flatten().to_numpy()
        block = tile["block"].to_numpy()
        ball = tile["ball"].to_numpy()
        is_match &= (ball[:, None] != ball) & (
            intersection_counts(len(tile), row_indices, earlier_filters) == 0
        )
        if tile["low"][0] != tile["high"][0]:
            is_match &= block[:, None] != block
        left, right = np.nonzero(is_match)
        nodes = tile["node"].to_numpy()
        weights = tile["weight"].to_numpy()
        link_counts = np.bincount(left, weights[right], len(tile)) + np.bincount(
            right, weights[left], len(tile)
        )
        linked_rows = np.flatnonzero(link_counts)
        root = roots(len(tile), left, right)
        return {
            "node": nodes[linked_rows],
            "root": nodes[root[linked_rows]],
            "links": link_counts[linked_rows].astype(np.int64),
        }

    memberships_df = points_df.select(
        "node", "ball", explode("filters").alias("filter")
    )
    main_ball = F.max(
        when(col("count") > _HOT_FILTER_THRESHOLD, struct("count", "ball"))
    )
    filter_sizes_df = (
        memberships_df.groupBy("filter", "ball")
        .count()
        .groupBy("filter")
        .agg(
            F.sum("count").alias("size"),
            count("*").alias("balls"),
            main_ball.alias("main"),
        )
    )
    num_main_blocks = ceil(col("main.count") / block_rows)
    num_other_blocks = ceil((col("size") - zeroifnull("main.count")) / block_rows)
    in_main_ball = col("ball") == col("main.ball")
    num_paired_blocks = when(in_main_ball, num_other_blocks).otherwise(
        num_other_blocks + zeroifnull(num_main_blocks)
    )
    block_pairs_df = memberships_df.join(
        settle(filter_sizes_df.filter("balls > 1"), entries), "filter"
    ).select(
        "node",
        "filter",
        when(in_main_ball, num_other_blocks + pmod("node", num_main_blocks))
        .otherwise(pmod("node", num_other_blocks))
        .alias("block"),
        explode(sequence(lit(0), num_paired_blocks - 1)).alias("other"),
    )
    tiles_df = block_pairs_df.join(points_df, "node").select(
        "filter",
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
        *("block", "node", "ball", "weight", "vector"),
        F.filter("filters", lambda filter_id: filter_id < col("filter")).alias(
            "earlier"
        ),
    )
    min_tasks = entries // rows_per_task(points_df.sparkSession)
    return for_each_group(
        tiles_df,
        ["filter", "low", "high"],
        compare_tile,
        "node long, root long, links long",
        min_tasks,
    )
