"""Compaction of the small files that incremental loads leave in a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    pmod,
    xxhash64,
)

from mastwatch.session import checkpoint
from mastwatch.sources.table import Partitions, Table

ROWS_PER_FILE = 100_000


def count_files_per_partition(table: Table) -> DataFrame:
    """Return `n_rows` and `n_files` for each partition without reading any data columns."""
    partition_col = table.partition_by or "partition"
    grouped = (
        table.read()
        .select(
            table.key.alias(partition_col), col("_metadata.file_path").alias("file")
        )
        .groupBy(partition_col)
    )
    return grouped.agg(
        count("*").alias("n_rows"), count_distinct("file").alias("n_files")
    )


def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> Partitions:
    """Rewrite only the partitions that have more files than `rows_per_file` requires, and return those partitions.

    Large partitions are salted across one task per output file. The table is updated only after the row counts are
    checked, and an interrupted compaction is safe to rerun. Replaced files are deleted if `table` wrote them in this
    run; files from earlier runs are listed in `table.superseded()` and left to the retention job.
    """
    table.refresh()
    partition_key = table.key
    target_file_count = ceil(col("n_rows") / rows_per_file)
    fragmented_df = count_files_per_partition(table).filter(
        col("n_files") > target_file_count
    )
    plan_df = checkpoint(
        fragmented_df.select(
            fragmented_df[0].alias("_partition"), target_file_count.alias("_files")
        )
    )
    # Safe to collect: there is only one row per partition, as in the catalog.
    files_per_partition = dict(plan_df.collect())
    if files_per_partition:
        source_df = table.read(files_per_partition)
        # Salt by source file and row index, which spreads duplicate rows too and is deterministic across task retries.
        salted_df = source_df.select(
            "*", xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place")
        )
        joined_df = salted_df.join(
            broadcast(plan_df), partition_key.eqNullSafe(col("_partition"))
        )
        repartitioned_df = joined_df.repartition(
            sum(files_per_partition.values()), partition_key, pmod("_place", "_files")
        )
        table.rewrite(repartitioned_df.select(*source_df.columns), files_per_partition)
    table.remove_own_superseded()
    return set(files_per_partition)
