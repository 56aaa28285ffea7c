"""Bounded-memory approximate aggregations and sampling, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc_nulls_last,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from mastwatch.functions.dates import week_start
from mastwatch.functions.values import finite_or_null, is_finite, not_null
from mastwatch.operators.cleaning import (
    aggregate_by_day,
    filter_dated_readings,
    expand_to_network_level,
)
from mastwatch.operators.monitoring import COLOUR_BREAKS, LOAD_METRIC, with_other_row
from mastwatch.operators.skew import top_n_per_key, lookup_join
from mastwatch.session import checkpoint

# The rank error of an approximate median is at most 1/1000 of the group's values.
_MEDIAN_ACCURACY = 1000
# A KLL sketch of this size has a rank error of about 0.07%.
_KLL_K = 4096
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
_HLL_BITS = 14


def top_cells_approx(
    readings: DataFrame, n: int, metric: str = LOAD_METRIC
) -> DataFrame:
    """Return the top-`n` cells panel using approximate medians. Row counts are exact."""
    named_readings = readings.filter(not_null("cell_name"))
    agg_exprs = [
        count("*").alias("n_rows"),
        percentile_approx(finite_or_null(metric), 0.5, _MEDIAN_ACCURACY).alias(
            "median_load"
        ),
    ]
    order_by = [desc_nulls_last("median_load"), asc("cell_name")]
    # Approximate medians can change on recomputation, so checkpoint the top cells before the anti join.
    top_cells = checkpoint(
        top_n_per_key(
            named_readings.groupBy("cell_name").agg(*agg_exprs),
            [],
            order_by,
            n,
            position="rank",
        )
    )
    other_readings = lookup_join(
        named_readings.select("cell_name", metric),
        top_cells.select("cell_name"),
        ["cell_name"],
        "left_anti",
    )
    return with_other_row(top_cells, other_readings.agg(*agg_exprs), n)


def build_daily_load_sketches(
    readings: DataFrame, metric: str = LOAD_METRIC
) -> DataFrame:
    """Return the count `n` and a mergeable KLL `sketch` per governorate (including null) and day."""
    agg_exprs = [
        count("*").alias("n"),
        kll_sketch_agg_double(metric, _KLL_K).alias("sketch"),
    ]
    return aggregate_by_day(
        readings.filter(is_finite(metric)), ["governorate"], *agg_exprs
    )


def percentiles_from_sketches(
    daily_sketches: DataFrame, percents: Sequence[int] = COLOUR_BREAKS
) -> DataFrame:
    """Merge `daily_sketches` and estimate percentiles per governorate and network-wide (null governorate)."""
    merged = (
        expand_to_network_level(daily_sketches)
        .groupBy("governorate")
        .agg(
            F.sum("n").alias("n"),
            kll_merge_agg_double("sketch", _KLL_K).alias("sketch"),
        )
    )
    quantiles = kll_sketch_get_quantile_double(
        "sketch", array(*(lit(percent / 100) for percent in percents))
    )
    return merged.select(
        "governorate", "n", posexplode(quantiles).alias("index", "load")
    ).select(
        "governorate", lit(list(percents))[col("index")].alias("percent"), "n", "load"
    )


def active_cells_approx(readings: DataFrame) -> DataFrame:
    """Return weekly `n_rows` and approximate `n_cells` and `n_sites`, per governorate and network-wide (null governorate)."""

    def build_hll_sketch(column: str) -> Column:
        # Hash first so that the sketch also counts empty strings.
        return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_BITS)

    weekly_sketches = (
        filter_dated_readings(readings)
        .groupBy(week_start("day").alias("week"), "governorate")
        .agg(
            count("*").alias("n_rows"),
            build_hll_sketch("cell_name").alias("cells"),
            build_hll_sketch("enodeb_name").alias("sites"),
        )
    )
    return (
        expand_to_network_level(weekly_sketches)
        .groupBy("week", "governorate")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("cells")).alias("n_cells"),
            hll_sketch_estimate(hll_union_agg("sites")).alias("n_sites"),
        )
    )


def sample_per_key(
    readings: DataFrame, key: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to `size` rows per key uniformly. `weight` is the number of input rows each sampled row represents.

    The rows with the lowest hash of `seed` and `row_id` are selected, so the sample doesn't depend on
    input order or partitioning.
    """
    keyed_readings = readings.filter(not_null(key))
    sampled = top_n_per_key(
        keyed_readings, [key], [xxhash64(lit(seed), "row_id"), col("row_id")], size
    )
    weights = keyed_readings.groupBy(key).agg(
        (count("*") / least(count("*"), lit(size))).alias("weight")
    )
    return sampled.join(weights, key)
