"""Personalised PageRank with an error bound, implemented purely in Spark SQL expressions.

Each iteration sets a node's rank to its seed value plus the contributions from the previous ranks. Edges are
shuffled once into adjacency lists that keep their partitioning, so each iteration shuffles only the ranks.
"""

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from mastwatch.llm.frames import settle
from mastwatch.operators.skew import broadcast_limit, rows_per_task
from mastwatch.session import checkpoint, setting

_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"
_ADJACENCY_LIST_KEY = ["walk", "node", "part"]
_LISTS_PER_TASK = 20
_BYTES_PER_HUB = 32
_ITERATIONS_PER_CHECK = 4
# For three consecutive iterations, each one's contribution to the (previous, latest) rank deltas.
_RANK_DELTA_EXPRS = (("-rank", "0D"), ("rank", "-rank"), ("0D", "rank"))


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Return the `rank` and `is_seed` flag of every `node` reachable from a seed of its `walk`.

    `edges` must hold distinct (walk, node, next node) rows and `seeds` distinct (walk, node) rows, without nulls.
    Each walk is an independent graph, and there should be only a few. Seeds start at rank 1, and each node splits
    `damping` times its rank evenly across its outgoing edges. The L1 error per walk is less than `tolerance`.
    """
    seeds = settle(seeds.toDF("walk", "node").withColumn("rank", lit(1.0)))
    if not (n_edges := edges.count()) or not (n_seeds := seeds.count()):
        return seeds.withColumn("is_seed", lit(True))
    update_ranks = _make_iteration(
        edges.toDF("walk", "node", "next"), seeds, n_edges, damping
    )
    recent = [seeds]
    for iteration in count(1):
        recent = [*recent[-2:], update_ranks(recent[-1])]
        # This worst-case bound holds for any graph, even when rounding error masks convergence.
        if n_seeds * damping ** (iteration + 1) / (1 - damping) < tolerance:
            tail_factor = lit(1.0)
            break
        if (
            iteration % _ITERATIONS_PER_CHECK == 0
            and (tail_factor := _extrapolation_factor(recent, damping, tolerance))
            is not None
        ):
            break
    terms = [
        (seeds, 0.0, True),
        (recent[-2], 1 - tail_factor, False),
        (recent[-1], tail_factor, False),
    ]
    scaled = (
        df.select("walk", "node", col("rank") * factor, lit(is_seed))
        for df, factor, is_seed in terms
    )
    by_node = (
        reduce(DataFrame.union, scaled)
        .toDF("walk", "node", "rank", "is_seed")
        .groupBy("walk", "node")
    )
    return by_node.agg(F.sum("rank").alias("rank"), bool_or("is_seed").alias("is_seed"))


def _make_iteration(
    edges: DataFrame, seeds: DataFrame, size: int, damping: float
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that runs one PageRank iteration.

    To avoid skew, a hub's edges are salted across several adjacency lists and its rank is replicated to each.
    """
    spark = edges.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism, size // rows_per_task(spark)
    )
    edges_per_list = max(1, rows_per_task(spark) // _LISTS_PER_TASK)
    node_hash = xxhash64("walk", "node")
    degrees = settle(edges.groupBy("walk", "node").count(), size)
    hubs = degrees.filter(col("count") > edges_per_list).groupBy(node_hash.alias("hub"))
    hubs = settle(
        hubs.agg(ceil(F.sum("count") / edges_per_list).alias("parts")),
        size // edges_per_list,
    )
    if hubs.count() * _BYTES_PER_HUB <= broadcast_limit(spark):
        hubs = broadcast(hubs)
    n_salts = coalesce("parts", lit(1))
    all_salts = explode(sequence(lit(0), n_salts - 1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            df.join(hubs, node_hash == col("hub"), "left")
            .withColumn("part", salt)
            .drop("hub", "parts")
        )
        return salted.repartition(n_partitions, *_ADJACENCY_LIST_KEY)

    grouped_edges = (
        salt_and_repartition(edges, pmod(xxhash64("next"), n_salts))
        .groupBy(*_ADJACENCY_LIST_KEY)
        .agg(collect_list("next").alias("nexts"))
    )
    # Disable AQE: checkpointing an adaptive plan loses its output partitioning and sort order.
    with setting(spark, _AQE_ENABLED_CONF, "false"):
        adjacency_lists = checkpoint(
            grouped_edges.join(
                salt_and_repartition(degrees, all_salts).hint("merge"),
                _ADJACENCY_LIST_KEY,
            )
        )

    def update_ranks(ranks: DataFrame) -> DataFrame:
        joined = adjacency_lists.join(
            salt_and_repartition(ranks, all_salts).hint("merge"), _ADJACENCY_LIST_KEY
        )
        contributions = joined.select(
            "walk", explode("nexts"), damping * col("rank") / col("count")
        )
        return settle(
            seeds.union(contributions)
            .groupBy("walk", "node")
            .agg(F.sum("rank").alias("rank")),
            size,
        )

    return update_ranks


def _extrapolation_factor(
    recent: list[DataFrame], damping: float, tolerance: float
) -> Column | None:
    """Return the factor that scales the latest rank delta to include all future deltas, or None if not converged.

    `recent` holds the ranks of the last three iterations. Deltas soon decay by a constant ratio per iteration, so
    the remainder is a geometric series. Any deviation from that series decays by at least `damping` per iteration,
    which bounds the error. A ratio of 0 simply truncates the series, and is used when it gives the tighter bound.
    """
    signed_ranks = (
        df.selectExpr("walk", "node", *exprs)
        for df, exprs in zip(recent, _RANK_DELTA_EXPRS)
    )
    deltas = reduce(DataFrame.union, signed_ranks).toDF("walk", "node", "old", "new")
    totals = deltas.groupBy("walk").agg(F.sum("old"), F.abs(F.sum("new"))).collect()
    ratios = {
        walk: min(new_delta / old_delta, damping)
        for walk, old_delta, new_delta in totals
        if old_delta > 0
    }
    node_deviations = deltas.groupBy("walk", "node").agg(
        F.sum(col("new") - _lookup_by_walk(ratios) * col("old")).alias("change")
    )
    walk_deviations = dict(
        node_deviations.groupBy("walk").agg(F.sum(F.abs("change"))).collect()
    )
    factors = {}
    for walk, _, new_delta in totals:
        factor = 1 / (1 - ratios.get(walk, 0))
        residual, factors[walk] = min(
            (new_delta, 1.0), (walk_deviations[walk] * factor, factor)
        )
        if residual * damping / (1 - damping) >= tolerance:
            return None
    return _lookup_by_walk(factors)


def _lookup_by_walk(values: dict[str, float]) -> Column:
    return coalesce(
        *(when(col("walk") == walk, value) for walk, value in values.items()), lit(0.0)
    )
