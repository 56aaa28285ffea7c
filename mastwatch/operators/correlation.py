"""Compute pairwise correlations between all KPIs in a single scan."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, signum, split, when

from mastwatch.kernels.moments import PairwiseMoments
from mastwatch.schema import KPI_COLUMNS

_PARTIAL_STATS_DDL = "a int, b int, n bigint, mean_a double, mean_b double, squares_a double, squares_b double, products double"


def correlate(readings: DataFrame, columns: Sequence[str] = KPI_COLUMNS) -> DataFrame:
    """Compute the Pearson `correlation` of each column pair over the `n` rows where both values are finite.

    The result is null if either column is constant in those rows. One `corr` aggregate for each of the
    1,431 KPI pairs would exceed code generation limits. Instead, each task computes partial centred sums
    with matrix products, and Spark merges them per pair.
    """
    n_columns = len(columns)

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = PairwiseMoments(n_columns)
        for batch in batches:
            moments.add(
                np.column_stack(
                    [column.to_numpy(zero_copy_only=False) for column in batch.columns]
                )
            )
        yield pa.RecordBatch.from_pydict(moments.by_pair())

    partial_stats_df = readings.selectExpr(*columns).mapInArrow(
        compute_partial_stats, _PARTIAL_STATS_DDL
    )
    # Shift the partition means by their minimum so that a constant column yields exact zeros.
    pair_window = Window.partitionBy("a", "b")
    shifted_df = partial_stats_df.withColumns(
        {
            f"shift_{side}": col(f"mean_{side}")
            - F.min(when(col("n") > 0, col(f"mean_{side}"))).over(pair_window)
            for side in "ab"
        }
    )

    def merge_sums_sql(sum_column: str, left: str, right: str) -> str:
        """Build SQL that adds the within-partition sums and the correction for differing partition means."""
        a, b = f"shift_{left}", f"shift_{right}"
        return f"(sum({sum_column}) + sum(n * {a} * {b}) - try_divide(sum(n * {a}) * sum(n * {b}), sum(n)))"

    denominator = f"sqrt({merge_sums_sql('squares_a', 'a', 'a')}) * sqrt({merge_sums_sql('squares_b', 'b', 'b')})"
    correlations_df = shifted_df.groupBy("a", "b").agg(
        F.sum("n").alias("n"),
        expr(
            f"nanvl(try_divide({merge_sums_sql('products', 'a', 'b')}, {denominator}), NULL)"
        ).alias("r"),
    )
    column_names = split(lit(",".join(columns)), ",")
    return correlations_df.select(
        column_names[col("a")].alias("kpi_a"),
        column_names[col("b")].alias("kpi_b"),
        "n",
        when(F.abs("r") > 1, signum("r")).otherwise(col("r")).alias("correlation"),
    )
