"""Queries for the monitoring panels: the most loaded cells and the colour scale of the load map."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from mastwatch.functions.values import (
    round_for_comparison,
    finite_or_null,
    is_finite,
    not_null,
    population_std,
)
from mastwatch.operators.cleaning import filter_dated_readings
from mastwatch.operators.filters import Box, filter_bounding_box
from mastwatch.operators.percentiles import (
    percentiles,
    weighted_percentiles,
    to_weighted_values,
)
from mastwatch.operators.skew import top_n_per_key, lookup_join
from mastwatch.session import checkpoint

LOAD_METRIC = "prb_load_dl"
TOOLTIP_FIELDS = (
    "day",
    "cell_name",
    "enodeb_name",
    "dl_user_thrput_all",
    "prb_load_dl",
    "prb_load_ul",
)
COLOUR_BREAKS = (50, 75, 90, 95, 99)
SCALE_SIGMAS = 5.0


def weighted_cell_loads(
    readings: DataFrame, within: Sequence[str] = (), metric: str = LOAD_METRIC
) -> DataFrame:
    """Return cell loads as weighted values for `CellRanking`, dropping rows with a null cell name or group key."""
    keys = [*within, "cell_name"]
    return to_weighted_values(readings.filter(not_null(*keys)), keys, metric)


def median_loads(loads: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n_rows` and the exact `median_load` per key from the output of `weighted_cell_loads`."""
    return weighted_percentiles(loads, keys, {"median_load": 50}).drop("n_values")


def top_n_by_median(
    medians: DataFrame, n: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` rows of `median_loads` with their `rank`. Nulls sort last; cell name breaks ties."""
    sort_order = [
        round_for_comparison("median_load").desc_nulls_last(),
        asc("cell_name"),
    ]
    return top_n_per_key(medians, within, sort_order, n, position="rank")


class CellRanking:
    """Rank cells by exact median load, overall or `within` groups. Medians are computed once and reused for any `n`."""

    def __init__(self, loads: DataFrame, within: Sequence[str] = ()):
        self._within = list(within)
        self._loads = loads
        self._medians = checkpoint(median_loads(loads, [*within, "cell_name"]))

    def top(self, n: int) -> DataFrame:
        """Return the `n` cells with the highest medians, plus one `is_other` row if any cells remain.

        That row holds the median over the readings of all other cells, not a median of their medians.
        """
        top_medians = top_n_by_median(self._medians, n, self._within)
        keys = [*self._within, "cell_name"]
        if self._within:
            other_loads = lookup_join(
                self._loads, top_medians.select(*keys), keys, "left_anti"
            )
        else:
            # There are at most n names, so they can be collected without a size check.
            other_loads = self._loads.filter(
                ~col("cell_name").isin(
                    [row.cell_name for row in top_medians.select(*keys).collect()]
                )
            )
        return with_other_row(
            top_medians, median_loads(other_loads, self._within), n, self._within
        )


def with_other_row(
    top_medians: DataFrame, other_medians: DataFrame, n: int, within: Sequence[str] = ()
) -> DataFrame:
    """Build a top-`n` panel from the ranked cells, appending a row at rank n + 1 for any remaining cells."""
    other_rows = other_medians.filter(col("n_rows") > 0).withColumns(
        {"rank": lit(n + 1), "is_other": lit(True)}
    )
    panel = top_medians.withColumn("is_other", lit(False)).unionByName(
        other_rows, allowMissingColumns=True
    )
    return panel.select(
        *within,
        col("rank").cast("int"),
        "cell_name",
        "is_other",
        "n_rows",
        "median_load",
    )


def top_cells(
    readings: DataFrame, n: int, within: Sequence[str] = (), metric: str = LOAD_METRIC
) -> DataFrame:
    """Return the `n` cells with the highest median load, plus one aggregate row for the remaining cells."""
    return CellRanking(weighted_cell_loads(readings, within, metric), within).top(n)


def field_stats(
    readings: DataFrame, metric: str = LOAD_METRIC, sigmas: float = SCALE_SIGMAS
) -> DataFrame:
    """Return one row of summary statistics, including the colour scale bounds `lo` and `hi`.

    The scale spans the value range, clipped to `sigmas` standard deviations around the mean so that an
    outlier doesn't push all other values to the green end.
    """
    stats = readings.filter(is_finite(metric)).agg(
        count("*").alias("n"),
        F.min(metric).alias("min_load"),
        F.max(metric).alias("max_load"),
        avg(metric).alias("mean_load"),
        population_std(metric).alias("std_load"),
    )
    max_deviation = col("std_load") * sigmas
    is_constant = col("min_load") == col("max_load")
    centre = when(is_constant, col("min_load")).otherwise(col("mean_load"))
    return stats.withColumns(
        {
            "lo": greatest("min_load", centre - max_deviation),
            "hi": least("max_load", centre + max_deviation),
        }
    )


def field_percentiles(
    readings: DataFrame,
    metric: str = LOAD_METRIC,
    percents: Sequence[int] = COLOUR_BREAKS,
) -> DataFrame:
    """Return exact colour breaks: one row per `percent` with the value count `n` and the `load` at that percentile."""
    wide = percentiles(
        readings, [], metric, {f"p{percent}": percent for percent in percents}
    )
    breaks = [
        struct(lit(percent).alias("percent"), col(f"p{percent}").alias("load"))
        for percent in percents
    ]
    return wide.select(col("n_values").alias("n"), inline(array(*breaks))).select(
        "percent", "n", "load"
    )


def with_severity(
    df: DataFrame, scale_from: DataFrame, metric: str = LOAD_METRIC
) -> DataFrame:
    """Add `severity`: the load normalised from 0 (green) to 1 (red) on the colour scale of `scale_from`."""
    lo, hi = field_stats(scale_from, metric).select("lo", "hi").first()
    load = finite_or_null(metric)
    normalised_load = (
        lit(0.0)
        if lo == hi
        else least(greatest((load - lo) / (hi - lo), lit(0.0)), lit(1.0))
    )
    return df.withColumn("severity", when(load.isNotNull(), normalised_load))


def load_map(readings: DataFrame, box: Box) -> DataFrame:
    """Return the readings in the viewport with `lat`, `lon` and `severity`. Panning doesn't change the colours."""
    return with_severity(filter_bounding_box(readings, box), scale_from=readings)


def top_hits(readings: DataFrame, key: str = "cell_name", n: int = 1) -> DataFrame:
    """Return the latest `n` readings per key, ranked by `recency`. Within a day, the last received ranks first."""
    latest_first = [desc(name) for name in ("day", "received_at", "row_id")]
    return top_n_per_key(
        filter_dated_readings(readings, key), [key], latest_first, n, position="recency"
    )
