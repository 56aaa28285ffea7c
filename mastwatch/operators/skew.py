"""Window and join operations that tolerate data skew.

A factory-default cell name or a capital's governorate can account for a third of a table. Plain
aggregations are unaffected, since they combine on the map side. Windows and joins shuffle all rows of a
key to one task, so these functions check sizes first and split hot keys across tasks.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from mastwatch.session import checkpoint

ROWS_PER_TASK_CONF = "spark.mastwatch.rowsPerTask"
BROADCAST_BYTES_CONF = "spark.mastwatch.broadcastBytes"

# Approximate size of a narrow row in Parquet.
_BYTES_PER_ROW = 8
_BYTES_PER_SPLIT = 128 * 2**20
_BYTES_PER_PARSING_TASK = 32 * 2**20
# Any key outside the 1,000 largest holds less than 0.1% of the rows.
_MAX_SALTED_KEYS = 1000
# Largest n for which Spark applies a top-n filter before the shuffle.
_MAP_SIDE_LIMIT = 1000


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key that a single task should process."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, "200000"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 * 2**20)))


def task_count(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound work on small data, which Spark would coalesce into too few tasks."""
    return max(
        2 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. An unknown size is reported as a very large value."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_in_one_task(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` fits in a single task, in which case skew can be ignored."""
    return estimate_size_bytes(df) <= rows_per_task(df.sparkSession) * _BYTES_PER_ROW


def checkpoint_if_expensive(df: DataFrame) -> DataFrame:
    """Checkpoint `df` for reuse, unless it is small enough that recomputing it is cheaper."""
    return df if fits_in_one_task(df) else checkpoint(df)


def repartition_for_parsing(
    df: DataFrame, source_df: DataFrame, *partition_cols: str
) -> DataFrame:
    """Repartition `df` across all cores before expensive parsing, unless the scan of `source_df` is already parallel enough.

    In a small source, one big file would leave the other cores idle. A large source doesn't need the shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    source_bytes = 0 if source_df.isStreaming else estimate_size_bytes(source_df)
    if source_bytes >= 4 * num_cores * _BYTES_PER_SPLIT:
        return df
    return df.repartition(
        max(num_cores, source_bytes // _BYTES_PER_PARSING_TASK), *partition_cols
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int = 1,
    position: str | None = None,
) -> DataFrame:
    """Return the first `n` rows per key, optionally with a 1-based row number in the column named by `position`.

    For `n` up to `_MAP_SIDE_LIMIT`, each task keeps `n` rows per key before the shuffle, so hot keys add no cost.
    """
    if n <= _MAP_SIDE_LIMIT:
        numbered = df.withColumn(
            "_position", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        numbered = (
            with_row_number(df, keys, order_by)
            .drop("group_size")
            .withColumnRenamed("position", "_position")
        )
    top_rows = numbered.filter(col("_position") <= n)
    return (
        top_rows.withColumnRenamed("_position", position)
        if position
        else top_rows.drop("_position")
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a checkpointed DataFrame of the keys that exceed the per-task row limit."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("_size"))
    return checkpoint(
        key_counts.filter(col("_size") > rows_per_task(df.sparkSession)).drop("_size")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    weight_cols: Sequence[str],
    skip_skew_check: bool = False,
) -> DataFrame:
    """For each weight column `w`, add its running sum `w_so_far` and its total `w_total` per key.

    Rows that tie in `order_by` are summed in arbitrary order and stay in one task. Large inputs need an
    extra pass to detect hot keys; set `skip_skew_check` if every key is known to fit in a task.
    """
    num_slices = 1 if skip_skew_check else _required_slice_count(df, keys)
    if num_slices > 1:
        return _sliced_running_totals(df, keys, order_by, weight_cols, num_slices)
    key_window = Window.partitionBy(*keys)
    running_window = key_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {f"{w}_so_far": F.sum(w).over(running_window) for w in weight_cols}
    return df.withColumns(
        running_sums | {f"{w}_total": F.sum(w).over(key_window) for w in weight_cols}
    )


def _sliced_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    weight_cols: Sequence[str],
    num_slices: int,
) -> DataFrame:
    """Range-partition `df` and compute running totals per slice, starting from an offset row that sums the preceding slices."""
    sliced = checkpoint(
        df.repartitionByRange(num_slices, *keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(*(F.sum(w).alias(w) for w in weight_cols))
        .select(
            *keys,
            "_slice",
            lit(True).alias("_opening"),
            *(
                coalesce(F.sum(w).over(preceding_window), lit(0)).alias(w)
                for w in weight_cols
            ),
            *(F.sum(w).over(key_window).alias(f"{w}_total") for w in weight_cols),
        )
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        desc_nulls_last("_opening"), *order_by
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {f"{w}_so_far": F.sum(w).over(running_window) for w in weight_cols}
    totals = {
        f"{w}_total": first(f"{w}_total").over(running_window) for w in weight_cols
    }
    summed = sliced.unionByName(offsets, allowMissingColumns=True).withColumns(
        running_sums | totals
    )
    return summed.filter(isnull("_opening")).drop("_slice", "_opening")


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add each row's 1-based `position` within its key, and the key's `group_size`."""
    counted = with_running_totals(
        df.withColumn("_row", lit(1)), keys, order_by, ["_row"]
    )
    return counted.drop("_row").withColumnsRenamed(
        {"_row_so_far": "position", "_row_total": "group_size"}
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the descending rank of `value_col` within each key as `output_col`. Null values get a null rank.

    Ties share a rank and leave a gap. Only distinct values are sorted, so ties don't cause skew.
    """
    df = checkpoint_if_expensive(df)
    value_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_tied"))
    )
    ranks = with_running_totals(
        value_counts, keys, [desc(value_col)], ["_tied"]
    ).select(
        *keys,
        value_col,
        (col("_tied_so_far") - col("_tied") + 1).cast("int").alias(output_col),
    )
    return lookup_join(df, ranks, [*keys, value_col], "left")


def flag_top_fraction(
    df: DataFrame,
    keys: Sequence[str],
    flag_to_score: Mapping[str, str],
    tiebreak_col: str,
    one_in: int,
) -> DataFrame:
    """Flag the ceil(n / one_in) highest-scoring of each key's n rows. `flag_to_score` maps flag columns to score columns.

    Ties go to the lower `tiebreak_col`. To avoid fully sorting hot keys, each row is compared with its key's cut-off.
    """
    flagged = df
    if _required_slice_count(df, keys) == 1:
        key_window = Window.partitionBy(*keys)
        for flag_col, score_col in flag_to_score.items():
            row_index = (
                row_number()
                .over(key_window.orderBy(desc(score_col), tiebreak_col))
                .cast("long")
                - 1
            )
            flagged = flagged.withColumn(
                flag_col, row_index * one_in < count("*").over(key_window)
            )
        return flagged
    for flag_col, score_col in flag_to_score.items():
        meets_cutoff = expr(
            f"{score_col} > _score OR ({score_col} = _score AND {tiebreak_col} <= _tie)"
        )
        cutoffs = _compute_cutoffs(
            df.select(*keys, score_col, tiebreak_col),
            keys,
            score_col,
            tiebreak_col,
            one_in,
        )
        flagged = (
            lookup_join(flagged, cutoffs, keys)
            .withColumn(flag_col, meets_cutoff)
            .drop("_score", "_tie")
        )
    return flagged


def _compute_cutoffs(
    df: DataFrame, keys: Sequence[str], score_col: str, tiebreak_col: str, one_in: int
) -> DataFrame:
    """Return each key's last row to flag. An approximate percentile prunes to about twice the target fraction before sorting."""
    lower_bounds = df.groupBy(*keys).agg(
        ceil(count("*") / one_in).alias("_wanted"),
        percentile_approx(score_col, max(0.0, 1 - 2 / one_in), 10 * one_in).alias(
            "_floor"
        ),
    )
    candidates = checkpoint(
        lookup_join(df, lower_bounds, keys).filter(col(score_col) >= col("_floor"))
    )
    cutoff_rows = with_row_number(
        candidates, keys, [desc(score_col), asc(tiebreak_col)]
    ).filter("position = _wanted")
    return cutoff_rows.select(
        *keys, col(score_col).alias("_score"), col(tiebreak_col).alias("_tie")
    )


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `fact_df`, which may have hot keys, to `lookup_df`, which has few rows per key.

    The lookup is broadcast if its measured size is within `spark.mastwatch.broadcastBytes`. Otherwise
    the hottest keys are salted: their fact rows are spread over several tasks and their lookup rows are
    replicated for each salt. `how` must be an inner join or one of the left joins.
    """
    keys = list(keys)
    if fits_in_one_task(fact_df):
        return fact_df.join(lookup_df, keys, how)
    lookup_df = checkpoint(lookup_df)
    lookup_bytes = (
        lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if lookup_bytes <= broadcast_limit(fact_df.sparkSession):
        return fact_df.join(broadcast(lookup_df), keys, how)
    return _salted_join(fact_df, lookup_df, keys, how)


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    row_limit = rows_per_task(fact_df.sparkSession)
    # Hashes have a fixed size regardless of key length. Cast so that both sides hash the same types.
    key_hash = xxhash64(*(col(key).cast(fact_df.schema[key].dataType) for key in keys))
    key_counts = fact_df.groupBy(key_hash.alias("_key")).count()
    hot_keys = (
        key_counts.filter(col("count") > row_limit)
        .orderBy(desc("count"), "_key")
        .limit(_MAX_SALTED_KEYS)
    )
    hot_keys = checkpoint(
        hot_keys.select("_key", ceil(col("count") / row_limit).alias("_salts"))
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.withColumn("_key", key_hash).join(
            broadcast(hot_keys), "_key", "left"
        )
        return joined.drop("_key").fillna({"_salts": 1})

    # The salt is deterministic, so task retries are safe. Including the partition ID spreads out duplicate rows.
    hashable_cols = [
        name
        for name, dtype in fact_df.dtypes
        if "variant" not in dtype and "map<" not in dtype
    ]
    salt = pmod(xxhash64(spark_partition_id(), *hashable_cols), col("_salts"))
    salted_facts = with_salt_count(fact_df).withColumn("_salt", salt)
    replicated_lookup = with_salt_count(lookup_df).withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    return (
        salted_facts.drop("_salts")
        .join(replicated_lookup.drop("_salts").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _required_slice_count(df: DataFrame, keys: Sequence[str]) -> int:
    """Return 1 if every key fits in a task, otherwise the number of task-sized slices needed for all rows."""
    if fits_in_one_task(df):
        return 1
    row_limit = rows_per_task(df.sparkSession)
    max_key_rows, total_rows = (
        df.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    )
    return 1 if (max_key_rows or 0) <= row_limit else math.ceil(total_rows / row_limit)
