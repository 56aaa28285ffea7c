"""Mix possibly overlapping data sources to target weights using minimum-cost flow."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_min,
    array_repeat,
    array_sort,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType

from mastwatch.llm.components import connected_components
from mastwatch.llm.flow import min_cost_max_flow
from mastwatch.llm.frames import (
    Columns,
    for_each_group,
    temp_column_name,
    row_key,
    settle,
)
from mastwatch.llm.words import word_counts
from mastwatch.operators.skew import lookup_join, rows_per_task, with_running_totals

_DOCUMENTS_PER_BIN = 512
_DRAW_RANGE = 2**62
_PLAN_COLUMN_TYPES = {
    "pattern": pa.string(),
    "flow": pa.int64(),
    "epochs": pa.int32(),
    "rest": pa.int64(),
    "bins": pa.int64(),
    "takers": pa.list_(pa.struct({"source": pa.string(), "up_to": pa.int64()})),
    "quotas": pa.list_(
        pa.struct(
            {"source": pa.string(), "source_size": pa.int64(), "target": pa.float64()}
        )
    ),
}

WeightFunction = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for `mix_sources`.

    `weights` maps a source and its zero-based position (code point order, nulls last) to a weight, which is rounded
    to twelve decimal places. Null and negative weights count as zero.

    The word budget is `share` times the corpus size, and no document appears more than `max_epochs` times. The
    repetition cost increases in `cost_steps` steps per epoch. The number of sources is unlimited, but sources
    connected by shared documents are solved in a single task, which is limited to `max_patterns` membership patterns.
    """

    weights: WeightFunction
    share: float = 1.0
    max_epochs: int = 3
    cost_steps: int = 8
    max_patterns: int = 100_000
    seed: int = 0


def cyclic_weights(*values: float) -> WeightFunction:
    return lambda _, position: get(
        lit(list(map(float, values))), (position % len(values)).cast("int")
    )


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a weight function that looks up sources by name, defaulting to zero."""
    return lambda source, _: coalesce(
        *(
            when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ),
        lit(0.0),
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    source_column: str = "source",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `size` (word count), `copies` (occurrences in the mix), `taken_for` (the source each copy is attributed
    to) and `quotas` (`source`, `source_size` and `target` for each of the row's sources) to every row.

    `source_column` holds a source or an array of sources. Null is treated as a regular source, while a row with an
    empty or null array has no source and is never sampled. Documents are never split, regardless of length: each gets
    one copy per full epoch of its membership pattern, and seeded sampling fills the remainder. The result is
    independent of partitioning.

    A null or blank text has size 0 and is never sampled. Rows with the same id and text are all counted and are
    sampled together. Ids may be null. Other columns pass through unless they share a name with an added column.
    Empty input gives empty output.
    """
    sources = _source_membership(docs, source_column)
    size = arrow_udf(word_counts, "long")(col(text_column).cast("string"))
    sample_key = pmod(
        xxhash64(lit(config.seed), row_key(id_column, text_column)), lit(_DRAW_RANGE)
    )
    doc_stats = settle(
        docs.select(
            sources.alias("sources"), size.alias("size"), sample_key.alias("draw")
        )
    )
    plan = _build_mix_plan(doc_stats, config)
    sampling_plan = plan.join(_sample_partial_epoch(doc_stats, plan), "pattern", "left")

    doc_column = temp_column_name()
    pattern_column = temp_column_name()
    plan_column = temp_column_name()
    rows = docs.withColumn(
        doc_column, struct(size.alias("size"), sample_key.alias("draw"))
    ).withColumn(pattern_column, to_json(sources))
    sampling_plan = sampling_plan.select(
        col("pattern").alias(pattern_column), struct("*").alias(plan_column)
    )
    rows = lookup_join(rows, sampling_plan, [pattern_column], "left")
    doc = col(doc_column)
    doc_plan = col(plan_column)
    bin_id = pmod(doc["draw"], doc_plan["bins"])
    is_selected = (
        array_contains(doc_plan["picked"], doc["draw"]) != doc_plan["picks_out"]
    )
    in_partial_epoch = (bin_id < doc_plan["last_bin"]) | (
        (bin_id == doc_plan["last_bin"]) & is_selected
    )
    is_eligible = (doc["size"] > 0) & doc_plan.isNotNull()
    copies = when(
        is_eligible,
        doc_plan["epochs"] + coalesce(in_partial_epoch, lit(False)).cast("int"),
    ).otherwise(0)

    def assign_source(copy_index: Column) -> Column:
        word_offset = pmod(
            xxhash64(doc["draw"], copy_index), greatest(doc_plan["flow"], lit(1))
        )
        return get(
            F.filter(
                doc_plan["takers"], lambda allocation: allocation["up_to"] > word_offset
            ),
            0,
        )["source"]

    new_columns = {
        "size": doc["size"],
        "copies": copies,
        "taken_for": transform(
            array_repeat(lit(0), copies),
            lambda _, copy_index: assign_source(copy_index),
        ),
        "quotas": coalesce(doc_plan["quotas"], array()),
    }
    return rows.withColumns(new_columns).drop(doc_column, pattern_column, plan_column)


def compute_source_targets(
    sizes: DataFrame, budget: float, config: MixConfig
) -> DataFrame:
    """Return each `source` and `source_size` with its `target`, a weighted share of the `budget` in words.

    Uses water-filling: each source is capped at `max_epochs` times its size, and the excess is redistributed by
    weight. The uncapped sources are those with the highest capacity per unit weight, and all get the same number of
    words per unit weight. The correct split between capped and uncapped sources is the one that maximises that number.
    """
    sizes = settle(sizes.select("source", "source_size", lit(1).alias("n")))
    n_sources = sizes.count()
    fits_in_task = n_sources <= rows_per_task(sizes.sparkSession)
    numbered = with_running_totals(
        sizes, [], [asc_nulls_last("source")], ["n"], fits_in_task
    )
    # Use decimals so that sums do not depend on the order of addition.
    weight = greatest(config.weights(col("source"), col("n_so_far") - 1), lit(0)).cast(
        "decimal(28, 12)"
    )
    cap = col("source_size") * config.max_epochs
    weighted = numbered.select(
        "source", "source_size", weight.alias("weight"), cap.alias("cap")
    )

    by_cap_ratio = weighted.where("weight > 0").groupBy(
        expr("cap / double(weight)").alias("room")
    )
    levels = by_cap_ratio.agg(
        F.sum("cap").alias("cap"), F.sum("weight").alias("weight")
    )
    splits = with_running_totals(
        levels, [], [desc("room")], ["cap", "weight"], fits_in_task
    ).select(
        (float(budget) - expr("cap_total - cap_so_far")).alias("words"),
        expr("double(weight_so_far) AS weight"),
    )
    uncapped_words, uncapped_weight = splits.orderBy(
        desc(expr("words / weight")), "weight"
    ).first() or (0.0, 1.0)
    target = least(
        col("cap").cast("double"),
        uncapped_words * (col("weight").cast("double") / uncapped_weight),
    )
    return settle(
        weighted.select("source", "source_size", target.alias("target")), n_sources
    )


def _source_membership(docs: DataFrame, column: str) -> Column:
    if isinstance(docs.select(column).schema[0].dataType, ArrayType):
        sources = coalesce(
            col(column).cast("array<string>"), array().cast("array<string>")
        )
        return array_sort(array_distinct(sources))
    return array(col(column).cast("string"))


def _build_mix_plan(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Return each `pattern`'s `flow` in words, its full `epochs` and remainder (`rest`), and its source allocations.

    Words can only flow between sources connected by shared documents, so each connected component is solved separately.
    """
    patterns = settle(
        doc_stats.groupBy("sources").agg(
            F.sum("size").alias("words"), count("*").alias("documents")
        )
    )
    total_words, n_members, max_sources = patterns.agg(
        F.sum("words"), F.sum(F.size("sources")), F.max(F.size("sources"))
    ).first()
    members = patterns.select(
        to_json("sources").alias("pattern"),
        get("sources", 0).alias("first_source"),
        "words",
        "documents",
        posexplode("sources").alias("place", "source"),
    )
    sizes = members.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = compute_source_targets(
        sizes, config.share * (total_words or 0), config
    ).withColumnRenamed("source", "aimed")
    members = members.join(targets, expr("source <=> aimed")).withColumn(
        "group", row_key("source")
    )
    if (max_sources or 0) > 1:
        members = _assign_source_groups(members, n_members, config.max_patterns)
    max_epochs = config.max_epochs
    cost_steps = config.cost_steps
    plan = for_each_group(
        members.drop("aimed", "first_source"),
        ["group"],
        lambda group: _solve_group_flow(group, max_epochs, cost_steps),
        from_arrow_schema(pa.schema(_PLAN_COLUMN_TYPES)).toDDL(),
        (n_members or 0) // rows_per_task(doc_stats.sparkSession),
    )
    return settle(plan, n_members)


def _assign_source_groups(
    members: DataFrame, n_members: int, max_patterns: int
) -> DataFrame:
    """Assign the same `group` to sources connected by shared documents, and check that each group fits in a task."""
    components = connected_components(
        members.select(row_key("first_source"), "group"), n_members
    ).toDF("group", "merged")
    merged = members.join(settle(components, n_members), "group", "left").withColumn(
        "group", coalesce("merged", "group")
    )
    merged = settle(merged.drop("merged"), n_members)
    if (
        not merged.where("place = 0")
        .groupBy("group")
        .count()
        .where(col("count") > max_patterns)
        .isEmpty()
    ):
        raise ValueError(
            f"Some sources overlap in over {max_patterns} combinations; raise max_patterns."
        )
    return merged


def _solve_group_flow(
    group: pa.RecordBatch, max_epochs: int, cost_steps: int
) -> Columns:
    """Compute the mix plan for one group, given one row per (pattern, source) pair."""
    members = sorted(group.to_pylist(), key=itemgetter("pattern", "place"))
    patterns = [list(sources) for _, sources in groupby(members, itemgetter("pattern"))]
    supplies = [
        ([member["source"] for member in pattern], pattern[0]["words"])
        for pattern in patterns
    ]
    flows = min_cost_max_flow(
        supplies,
        {member["source"]: round(member["target"]) for member in members},
        max_epochs,
        cost_steps,
    )
    rows = [
        (
            pattern[0]["pattern"],
            sum(flow.values()),
            *divmod(sum(flow.values()), pattern[0]["words"] or 1),
            max(1, pattern[0]["documents"] // _DOCUMENTS_PER_BIN),
            list(zip(flow, accumulate(flow.values()))),
            list(map(itemgetter("source", "source_size", "target"), pattern)),
        )
        for pattern, flow in zip(patterns, flows)
    ]
    return dict(
        zip(_PLAN_COLUMN_TYPES, pa.array(rows, pa.struct(_PLAN_COLUMN_TYPES)).flatten())
    )


def _sample_partial_epoch(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    """Select the documents that fill each pattern's remainder (`rest`): all those in bins before `last_bin`, plus
    those `picked` from that bin. If `picks_out` is set, `picked` lists the documents to exclude instead.

    Each pattern is hashed into bins of a few hundred documents, so only the last bin is scanned row by row. The scan
    greedily picks every document that fits, then adds the smallest remaining one if that gets closer to the target.
    If more than half of the bin is needed, it picks exclusions instead, so that small documents remain to fill the gap.
    """
    remainders = plan.where("rest > 0").select("pattern", "rest", "bins")
    rows = lookup_join(
        doc_stats.where("size > 0").withColumn("pattern", to_json("sources")),
        remainders,
        ["pattern"],
    )
    rows = rows.withColumn("last_bin", pmod("draw", "bins"))
    bins = settle(
        rows.groupBy("pattern", "rest", "last_bin").agg(F.sum("size").alias("words"))
    )
    running_totals = with_running_totals(
        bins, ["pattern"], [col("last_bin")], ["words"]
    )
    last_bins = running_totals.withColumn(
        "left", expr("rest - words_so_far + words")
    ).where("left > 0 AND left <= words")
    last_bins = last_bins.selectExpr(
        "pattern",
        "last_bin",
        "2 * left > words AS picks_out",
        "least(left, words - left) AS left",
    )
    last_bin_rows = lookup_join(rows, last_bins, ["pattern", "last_bin"])
    sizes_by_key = last_bin_rows.groupBy(*last_bins.columns, "draw").agg(
        F.sum("size").alias("size")
    )
    docs_by_bin = sizes_by_key.groupBy(*last_bins.columns).agg(
        array_sort(collect_list(struct("draw", "size"))).alias("docs")
    )

    def add_if_fits(acc: Column, doc: Column) -> Column:
        updated = struct(
            (acc["left"] - doc["size"]).alias("left"),
            array_append(acc["picked"], doc["draw"]).alias("picked"),
        )
        return when(doc["size"] <= acc["left"], updated).otherwise(acc)

    initial = struct("left", array().cast("array<long>").alias("picked"))
    packed = docs_by_bin.withColumn("fit", aggregate("docs", initial, add_if_fits))
    unpicked = F.filter("docs", lambda doc: ~array_contains("fit.picked", doc["draw"]))
    smallest = array_min(
        transform(
            unpicked,
            lambda doc: struct(doc["size"].alias("size"), doc["draw"].alias("draw")),
        )
    )
    adjusted_picks = when(
        smallest["size"] < 2 * col("fit.left"),
        array_append("fit.picked", smallest["draw"]),
    )
    return packed.select(
        "pattern",
        "last_bin",
        "picks_out",
        coalesce(adjusted_picks, "fit.picked").alias("picked"),
    )
