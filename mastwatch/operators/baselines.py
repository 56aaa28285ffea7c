"""Statistical baselines that need no training: explainable anomaly checks, and drift detection for stale models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    asc,
    col,
    expr,
    lit,
    posexplode,
    sort_array,
    try_divide,
    when,
)

from mastwatch.functions.values import round_for_comparison, finite_or_null, not_null
from mastwatch.operators.cleaning import filter_dated_readings
from mastwatch.operators.detection import (
    assemble_features,
    compute_feature_scaling,
    zscore_sql,
)
from mastwatch.operators.percentiles import merge_values, merge_values_by_bucket
from mastwatch.operators.series import daily_means, value_at_day_offset
from mastwatch.operators.skew import fits_in_one_task, lookup_join, with_running_totals
from mastwatch.schema import DETECTOR_FEATURES


def zscore_anomalies(
    readings: DataFrame,
    features: Sequence[str] = DETECTOR_FEATURES,
    threshold: float = 5.0,
) -> DataFrame:
    """Score each reading by its largest absolute z-score within its governorate, and name the `feature` responsible."""
    feature_rows = assemble_features(readings, features)
    scaling = compute_feature_scaling(feature_rows, len(features)).drop("n_readings")
    indexes = range(len(features))
    zscores = lookup_join(feature_rows, scaling, ["governorate"]).withColumns(
        {f"z{i}": F.abs(expr(zscore_sql(f"features[{i}]", i))) for i in indexes}
    )
    scored = zscores.withColumn("score", array_max(array(*(f"z{i}" for i in indexes))))
    # Only a z-score within 1e-6 of the maximum can tie with it, so skip rounding the others.
    top_feature_cases = " ".join(
        f"WHEN z{i} = score OR (score - z{i} < 2e-6 AND round(z{i}, 6) = round(score, 6)) THEN '{name}'"
        for i, name in enumerate(features)
    )
    return scored.select(
        "row_id",
        "governorate",
        "score",
        expr(f"CASE {top_feature_cases} END").alias("feature"),
        (
            (col("score") > threshold) & (round_for_comparison("score") > threshold)
        ).alias("is_anomaly"),
    )


def seasonal_anomalies(
    readings: DataFrame,
    key: str = "cell_name",
    metric: str = "avg_users",
    drop_ratio: float = 0.5,
    surge_ratio: float = 2.0,
) -> DataFrame:
    """Return the days on which a key's mean `y` dropped or surged relative to its `baseline`.

    The baseline is the median of the same weekday over the previous four weeks, at least three of which must have data.
    """
    previous_values = array(
        *(value_at_day_offset("y", key, -7 * weeks) for weeks in range(1, 5))
    )
    daily = daily_means(readings, key, metric).withColumn(
        "earlier", sort_array(array_compact(previous_values))
    )
    baseline = "CASE array_size(earlier) WHEN 3 THEN earlier[1] WHEN 4 THEN (earlier[1] + earlier[2]) / 2 END"
    with_baseline = daily.withColumn("baseline", expr(baseline)).filter("baseline > 0")
    with_baseline = with_baseline.withColumn("ratio", try_divide("y", "baseline"))
    kind = when(round_for_comparison("ratio") < drop_ratio, "drop").when(
        round_for_comparison("ratio") > surge_ratio, "surge"
    )
    return with_baseline.select(
        key, "day", "y", "baseline", "ratio", kind.alias("kind")
    ).filter(not_null("kind"))


def feature_drift(
    readings: DataFrame, since: date, features: Sequence[str] = DETECTOR_FEATURES
) -> DataFrame:
    """Measure drift per governorate and feature, comparing readings on or after `since` with earlier ones.

    `ks` is the exact Kolmogorov-Smirnov distance, or null if either period has no values.
    """
    keys = ["governorate", "index"]
    count_columns = ["training", "recent"]
    sum_columns = ["training_sum", "recent_sum"]
    unpivoted = filter_dated_readings(readings, "governorate").select(
        "governorate",
        (col("day") >= since).alias("is_recent"),
        posexplode(array(*features)).alias("index", "raw"),
    )
    values = unpivoted.withColumn("value", finite_or_null("raw")).selectExpr(
        *keys,
        "value",
        "CAST(value IS NOT NULL AND NOT is_recent AS int) AS training",
        "CAST(value IS NOT NULL AND is_recent AS int) AS recent",
        "CASE WHEN NOT is_recent THEN value END AS training_sum",
        "CASE WHEN is_recent THEN value END AS recent_sum",
    )

    def cdf_gap_sql(
        training: str = "training_so_far", recent: str = "recent_so_far"
    ) -> str:
        return f"abs(try_divide({training}, training_total) - try_divide({recent}, recent_total))"

    if fits_in_one_task(values):
        merged = merge_values(values, keys, count_columns + sum_columns)
    else:
        # Within a bucket, the CDF gap is largest when all of one period's values sort first. If that upper bound
        # doesn't exceed the largest gap at a bucket boundary, the order within the bucket can't affect the result.
        upper_bound = f"greatest({cdf_gap_sql(training='training_so_far - training')}, {cdf_gap_sql(recent='recent_so_far - recent')})"
        may_contain_max = expr(
            f"{upper_bound} > max({cdf_gap_sql()}) OVER (PARTITION BY {', '.join(keys)})"
        )
        merged = merge_values_by_bucket(
            values, keys, count_columns + sum_columns, may_contain_max
        )
    drift = (
        with_running_totals(merged, keys, [asc("value")], count_columns)
        .groupBy(*keys)
        .agg(
            F.sum("training").alias("n_training"),
            F.sum("recent").alias("n_recent"),
            try_divide(F.sum("training_sum"), F.sum("training")).alias("mean_training"),
            try_divide(F.sum("recent_sum"), F.sum("recent")).alias("mean_recent"),
            expr(f"max({cdf_gap_sql()})").alias("ks"),
        )
    )
    return drift.withColumn(
        "index", lit(list(features))[col("index")]
    ).withColumnRenamed("index", "feature")
