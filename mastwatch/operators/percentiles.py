"""Exact medians and percentiles for groups of any size.

Spark's built-in `median` holds all values of a group in one task's memory. This module locates the target
ranks with a cumulative count in value order instead. A group too large to sort in one task is first
bucketed, keeping individual values only around those ranks.

The functions operate on weighted values: the keys, a `value` (null if missing), and a weight `n`, the
number of rows it represents.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, expr, isnotnull, lit

from mastwatch.functions.values import finite_or_null, not_null
from mastwatch.operators.skew import (
    fits_in_one_task,
    lookup_join,
    find_hot_keys,
    with_running_totals,
)
from mastwatch.session import checkpoint

# Log-scale buckets, 256 per power of two, so each is about 0.3% wide; the offset keeps tiny values apart from 0.
_BUCKET_SQL = (
    "coalesce(signum(value) * (floor(256 * log2(abs(value))) + 300000), value)"
)


def to_weighted_values(df: DataFrame, keys: Sequence[str], metric: str) -> DataFrame:
    """Convert each row to a weighted value of `metric` with weight 1."""
    return df.select(*keys, finite_or_null(metric).alias("value"), lit(1).alias("n"))


def merge_values(
    values: DataFrame, keys: Sequence[str], weight_cols: Sequence[str] = ("n",)
) -> DataFrame:
    """Sum the weights per key and distinct value. Loads have two decimals, so this shrinks a hot key on the map side."""
    return values.groupBy(*keys, "value").agg(
        *(F.sum(weight).alias(weight) for weight in weight_cols)
    )


def merge_values_by_bucket(
    values: DataFrame,
    keys: Sequence[str],
    weight_cols: Sequence[str],
    is_target_bucket: Column,
) -> DataFrame:
    """Aggregate like `merge_values`, but keep individual values only in the buckets that affect the result.

    The first scan sums the weights per bucket. `is_target_bucket` selects buckets using the columns added by
    `with_running_totals`, and a second scan fetches their values. Every other bucket collapses to a single
    value with its total weight, so running totals stay exact and the raw rows are never shuffled.
    """
    bucketed = values.withColumn("bucket", expr(_BUCKET_SQL))
    bucket_sums = bucketed.groupBy(*keys, "bucket").agg(
        F.min("value").alias("value"), *(F.sum(w).alias(w) for w in weight_cols)
    )
    running_totals = with_running_totals(
        checkpoint(bucket_sums), keys, [asc("value")], weight_cols
    )
    buckets = checkpoint(
        running_totals.withColumn(
            "decisive", coalesce(is_target_bucket & isnotnull("value"), lit(False))
        )
    )
    target_buckets = buckets.filter("decisive").select(*keys, "bucket")
    exact_values = merge_values(
        lookup_join(bucketed, target_buckets, [*keys, "bucket"], "left_semi"),
        keys,
        weight_cols,
    )
    return checkpoint(
        exact_values.unionByName(
            buckets.filter("NOT decisive").select(*keys, "value", *weight_cols)
        )
    )


def weighted_percentiles(
    values: DataFrame, keys: Sequence[str], percents: Mapping[str, float]
) -> DataFrame:
    """Return `n_rows`, `n_values` and one column per entry of `percents` for each key (null if it has no values).

    Percentiles interpolate linearly, so the median of an even count is the mean of the middle two.
    Large inputs are scanned several times; checkpoint them if they are expensive to recompute.
    """
    if not all(0 <= percent <= 100 for percent in percents.values()):
        raise ValueError(f"percentiles must be from 0 to 100, not {dict(percents)}")
    weight_cols = ["n", "n_valued"]
    values = values.withColumn(
        "n_valued", expr("CASE WHEN value IS NULL THEN 0 ELSE n END")
    )

    def compute_percentiles(df: DataFrame, all_keys_fit: bool = False) -> DataFrame:
        return (
            with_running_totals(df, keys, [asc("value")], ["n_valued"], all_keys_fit)
            .groupBy(*keys)
            .agg(
                expr("coalesce(sum(n), 0)").alias("n_rows"),
                expr("coalesce(sum(n_valued), 0)").alias("n_values"),
                *(
                    _interpolate_percentile(percent).alias(name)
                    for name, percent in percents.items()
                ),
            )
        )

    def compute_with_buckets(df: DataFrame) -> DataFrame:
        return compute_percentiles(
            merge_values_by_bucket(
                df,
                keys,
                weight_cols,
                expr(" OR ".join(map(_contains_percentile_sql, percents.values()))),
            )
        )

    if fits_in_one_task(values):
        return compute_percentiles(
            merge_values(values, keys, weight_cols), all_keys_fit=True
        )
    if not keys:
        return compute_with_buckets(values)
    hot_keys = find_hot_keys(values, keys)
    if hot_keys.isEmpty():
        return compute_percentiles(values, all_keys_fit=True)
    non_hot_percentiles = compute_percentiles(
        lookup_join(values, hot_keys, keys, "left_anti"), all_keys_fit=True
    )
    return non_hot_percentiles.unionByName(
        compute_with_buckets(lookup_join(values, hot_keys, keys, "left_semi"))
    )


def percentiles(
    df: DataFrame, keys: Sequence[str], metric: str, percents: Mapping[str, float]
) -> DataFrame:
    """Compute exact percentiles of the finite values of `metric` per key. Rows with a null key are dropped."""
    return weighted_percentiles(
        to_weighted_values(df.filter(not_null(*keys)), keys, metric), keys, percents
    )


def median_by_key(
    df: DataFrame, keys: Sequence[str], metric: str, output_col: str = "median"
) -> DataFrame:
    """Compute the exact median of `metric` per key, with `n_rows` and `n_values`."""
    return percentiles(df, keys, metric, {output_col: 50})


def _position(percent: float) -> str:
    """Return SQL for the percentile's 0-based index in a key's sorted values; fractional if it lies between two."""
    return f"(n_valued_total - 1) * {float(percent)}D / 100"


def _contains_percentile_sql(percent: float) -> str:
    position = _position(percent)
    return f"(n_valued_so_far > floor({position}) AND n_valued_so_far - n_valued <= ceil({position}))"


def _interpolate_percentile(percent: float) -> Column:
    position = _position(percent)
    lower = f"min(CASE WHEN n_valued_so_far > floor({position}) THEN value END)"
    upper = f"min(CASE WHEN n_valued_so_far > ceil({position}) THEN value END)"
    fraction = f"max({position} - floor({position}))"
    return expr(
        f"CASE WHEN {lower} = {upper} THEN {lower} ELSE {lower} * (1 - {fraction}) + {upper} * {fraction} END"
    )
