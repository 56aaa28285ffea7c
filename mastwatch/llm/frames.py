"""DataFrame utilities shared by multiple operators."""

import math
import pickle
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from mastwatch.operators.skew import estimate_size_bytes, rows_per_task, task_count
from mastwatch.session import checkpoint, setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RESULTS_PER_BATCH = 256
_ROWS_PER_BATCH = 50_000

Columns = Mapping[str, np.ndarray | pa.Array]


def settle(rows: DataFrame, estimated_rows: int | None = None) -> DataFrame:
    """Checkpoint `rows` to the shared directory and clean up the upstream shuffle files, which are no longer needed.

    `estimated_rows` is the approximate number of narrow rows processed by the final stage. It is used to coalesce
    small results, which would otherwise write one tiny file per shuffle partition.
    """
    spark = rows.sparkSession
    if estimated_rows is not None:
        rows = rows.coalesce(
            max(
                spark.sparkContext.defaultParallelism,
                estimated_rows // rows_per_task(spark),
            )
        )
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        checkpointed_df = checkpoint(rows.select("*"))
    if estimate_size_bytes(checkpointed_df) < 2**63:
        return checkpointed_df
    # A checkpoint inherits its plan's size estimate, which every join multiplies. After several iterations it would
    # have millions of digits and query planning would take minutes, so discard the estimate once it is meaningless.
    jdf = checkpointed_df._jdf
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def cache_per_worker[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Return a getter for the current Python worker's copy of `value`, whose state persists across tasks.

    A plain broadcast would require the value's class to be installed on the executors.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_worker_copy():
        if "copy" not in broadcast.value:
            broadcast.value["copy"] = pickle.loads(broadcast.value["pickled"])
        return broadcast.value["copy"]

    return get_worker_copy


def temp_column_name() -> str:
    """Return a unique column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def row_key(*columns: str) -> Column:
    """Return a 64-bit hash of `columns` that identifies a row by those values. Unlike an id, it is never null."""
    return xxhash64(*(expr for name in columns for expr in (isnull(name), col(name))))


def join_lookup(
    rows: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    spread_by: Column | None = None,
) -> DataFrame:
    """Left join `rows` to `lookup_df` on `join_key` and the lookup's first column, replacing same-named columns.

    Pass `spread_by` if the join key may be skewed. Keys are then counted, and any key with more than one task's
    share of the rows is salted by that column, with its lookup row replicated for each salt value.
    """
    key_col = temp_column_name()
    salt_col = temp_column_name()
    keyed_df = rows.withColumn(key_col, join_key)
    lookup_df = lookup_df.toDF(key_col, *lookup_df.columns[1:])
    value_cols = lookup_df.columns[1:]
    join_cols = [key_col]
    if spread_by is not None and (hot_keys := _hot_key_salt_counts(keyed_df, key_col)):
        salts_by_hash = create_map(
            *(lit(value).cast("long") for pair in hot_keys.items() for value in pair)
        )
        num_salts = coalesce(
            salts_by_hash[
                xxhash64(col(key_col).cast(keyed_df.schema[key_col].dataType))
            ],
            lit(1),
        )
        # The salt is deterministic, so task retries are safe. Including the partition id spreads duplicate rows.
        keyed_df = keyed_df.withColumn(
            salt_col, pmod(xxhash64(spread_by, spark_partition_id()), num_salts)
        )
        lookup_df = lookup_df.withColumn(
            salt_col, explode(sequence(lit(0), num_salts - 1))
        )
        join_cols = [key_col, salt_col]
    return (
        keyed_df.drop(*value_cols).join(lookup_df, join_cols, "left").drop(*join_cols)
    )


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive `struct` expression as top-level columns, replacing same-named columns.

    The struct is evaluated once even if a field is filtered later, as Spark can't push that predicate below `explode`.
    """
    struct_col = temp_column_name()
    with_struct_df = rows.withColumn(struct_col, explode(array(struct)))
    return with_struct_df.withColumns(
        {
            field: col(struct_col)[field]
            for field in with_struct_df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def for_each_group(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch], Columns | None],
    schema: str,
    least_tasks: int = 1,
) -> DataFrame:
    """Group `rows` by the integer columns `keys` and apply `function` to each group. The caller must bound group size.

    Unlike `applyInArrow`, this sends many groups to Python per batch, so millions of small groups stay cheap.
    `least_tasks` sets a minimum task count, so parallelism can scale with the data rather than the cluster size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, num_rows = [], 0
        for group in _iter_groups(batches, keys):
            if (columns := function(group)) is not None:
                results.append(pa.record_batch(dict(columns)))
                num_rows += results[-1].num_rows
            if len(results) >= _RESULTS_PER_BATCH or num_rows >= _ROWS_PER_BATCH:
                yield pa.concat_batches(results)
                results, num_rows = [], 0
        if results:
            yield pa.concat_batches(results)

    num_partitions = max(least_tasks, task_count(rows.sparkSession))
    return (
        rows.repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def _hot_key_salt_counts(rows: DataFrame, key_col: str) -> dict[int, int]:
    """Map each hot key's hash to the number of tasks its rows would fill. There are fewer hot keys than tasks."""
    num_tasks = task_count(rows.sparkSession)
    counts_df = rows.select(xxhash64(key_col).alias("hash")).rollup("hash").count()
    top_counts = dict(counts_df.orderBy(desc("count"), "hash").take(num_tasks + 1))
    avg_task_rows = math.ceil(top_counts.pop(None, 0) / num_tasks)
    return {
        key_hash: math.ceil(count / avg_task_rows)
        for key_hash, count in top_counts.items()
        if count > avg_task_rows
    }


def _iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    chunks, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.stack([batch[key].to_numpy() for key in keys], axis=1)
        boundaries = [
            0,
            *(
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            ).tolist(),
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            if (key := key_values[start].tolist()) != current_key and chunks:
                yield chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)
                chunks = []
            current_key = key
            chunks.append(batch[start:end])
    if chunks:
        yield pa.concat_batches(chunks)
