"""Unsupervised anomaly detection on readings, with separate models per governorate.

The data is skewed: one governorate can hold a third of all readings, too many for a single task. Training and
scoring both operate on arbitrary chunks of a governorate's rows, so results are independent of partitioning.
Models are broadcast unless they exceed the broadcast limit. In that case the rows are hash-partitioned into
shards of bounded size, and each shard is cogrouped with a copy of its governorate's models.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from mastwatch.functions.values import not_null, population_std
from mastwatch.kernels.autoencoder import Autoencoder
from mastwatch.kernels.batches import split_by_key, to_list_array, to_matrix, vector
from mastwatch.kernels.forest import IsolationForest
from mastwatch.kernels.settings import deserialize_settings, serialize_settings
from mastwatch.operators.percentiles import percentiles
from mastwatch.operators.skew import (
    broadcast_limit,
    flag_top_fraction,
    fits_in_one_task,
    lookup_join,
    rows_per_task,
    task_count,
)
from mastwatch.schema import DETECTOR_FEATURES
from mastwatch.session import checkpoint, run_concurrently

Detector = IsolationForest | Autoencoder
# Takes a chunk of one governorate's readings and that governorate's rows from the models table.
_ChunkFunction = Callable[[pa.Table, pa.Table], pa.Table]

DEFAULT_DETECTORS = (IsolationForest(), Autoencoder())
MIN_READINGS = 100
# Flag one in every N readings as anomalous.
FLAG_ONE_IN = 100

_DETECTOR_CLASSES = {
    detector_cls.name: detector_cls for detector_cls in (IsolationForest, Autoencoder)
}
_KEY = "governorate"
_MODEL_KEY = (_KEY, "model")
_SCALING_COLUMNS = ("n_readings", "mean", "std")
# The Python worker holds several copies of a shard in memory, so shards have fewer rows than a normal task.
_SHARDS_PER_TASK = 2


def assemble_features(
    readings: DataFrame, features: Sequence[str] = DETECTOR_FEATURES
) -> DataFrame:
    """Return `row_id`, `governorate` and a `features` array for readings with a governorate and all features finite."""
    is_complete = " AND ".join(
        [
            f"{_KEY} IS NOT NULL",
            *(f"abs({name}) < double('infinity')" for name in features),
        ]
    )
    return readings.where(is_complete).selectExpr(
        "row_id", _KEY, f"array({', '.join(features)}) AS features"
    )


def compute_feature_scaling(
    rows: DataFrame, n_features: int = len(DETECTOR_FEATURES)
) -> DataFrame:
    """Compute `n_readings` and the per-feature `mean` and `std` arrays for each governorate."""
    return rows.groupBy(_KEY).agg(*_scaling_aggregates(n_features))


def compute_feature_moments(
    rows: DataFrame, n_features: int = len(DETECTOR_FEATURES)
) -> DataFrame:
    """Compute the `compute_feature_scaling` statistics and the flattened `correlation` matrix in a single pass.

    Correlations involving a constant feature are 0.
    """
    pairs = (sorted((a, b)) for a in range(n_features) for b in range(n_features))
    covariances_sql = ", ".join(
        f"covar_pop(features[{a}], features[{b}])" for a, b in pairs
    )
    correlation_sql = f"nanvl(coalesce(try_divide(value, std[i DIV {n_features}] * std[i % {n_features}]), 0), 0)"
    moments = rows.groupBy(_KEY).agg(
        *_scaling_aggregates(n_features),
        expr(f"array({covariances_sql})").alias("correlation"),
    )
    return moments.withColumn(
        "correlation", expr(f"transform(correlation, (value, i) -> {correlation_sql})")
    )


def zscore_sql(value: str, index: int) -> str:
    """Build SQL for the z-score of `value`, using the `compute_feature_scaling` statistics of feature `index`.

    The z-score is 0 if the feature is constant or its statistics overflowed.
    """
    return f"nanvl(coalesce(try_divide({value} - mean[{index}], std[{index}]), 0), 0)"


def fit_detectors(
    rows: DataFrame,
    moments: DataFrame,
    detectors: Sequence[Detector] = DEFAULT_DETECTORS,
) -> DataFrame:
    """Fit all detectors concurrently for each governorate in `moments`, the output of `compute_feature_moments`.

    Return one row per governorate and `model` with its `settings`, `weights` and scaling statistics.
    Fitted models are checkpointed, so training runs only once.
    """

    def fit_detector(detector: Detector) -> DataFrame:
        fit_fn = (
            _fit_forests if isinstance(detector, IsolationForest) else _fit_autoencoders
        )
        metadata_columns = [
            lit(detector.name).alias("model"),
            lit(serialize_settings(detector)).alias("settings"),
        ]
        return fit_fn(rows, moments, detector).select(
            _KEY, *metadata_columns, "weights", *_SCALING_COLUMNS
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            rows.sparkSession,
            *(partial(fit_detector, detector) for detector in detectors),
        ),
    )


def score_readings(
    rows: DataFrame, models: DataFrame, reconstruct: bool = False
) -> DataFrame:
    """Compute each reading's `iforest` and `autoencoder` scores. Higher is more anomalous; null means no model.

    If `reconstruct` is true, also return the autoencoder's `reconstruction` of the standardised features.
    """
    models = models.select(*_MODEL_KEY, "settings", "mean", "std", "weights")
    score_fn = _make_group_scorer(reconstruct)
    schema = ", ".join(
        [
            "row_id bigint",
            f"{_KEY} string",
            *(f"{name} double" for name in _DETECTOR_CLASSES),
        ]
    )
    schema += ", reconstruction array<double>" if reconstruct else ""
    # A small input would run as one task, but traversing a hundred trees is expensive enough to use all cores.
    partitioned_df = (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, "row_id")
        if fits_in_one_task(rows)
        else rows
    )
    return _apply_with_models(
        partitioned_df,
        models,
        8 * array_size("weights") + octet_length("settings"),
        score_fn,
        schema,
    )


def flag_anomalies(
    scores: DataFrame, detector_names: Sequence[str], one_in: int = FLAG_ONE_IN
) -> DataFrame:
    """Add a `<name>_flag` per detector marking its top scores in each governorate. Unscored readings are dropped."""
    scored_df = checkpoint(scores.where(not_null(*detector_names)))
    return flag_top_fraction(
        scored_df,
        [_KEY],
        {f"{name}_flag": name for name in detector_names},
        "row_id",
        one_in,
    )


def explain_reconstructions(
    scored_df: DataFrame,
    readings: DataFrame,
    models: DataFrame,
    features: Sequence[str] = DETECTOR_FEATURES,
) -> DataFrame:
    """Find the `feature` with the largest reconstruction error for each reading scored with `reconstruct`.

    `value` is the measurement and `expected` is its reconstruction, both in the feature's original unit.
    `error_share` is the fraction of the score due to that feature. The columns of `readings` are joined in.
    """
    scaling = models.where(col("model") == Autoencoder.name).select(_KEY, "mean", "std")
    joined_df = lookup_join(
        scored_df.join(readings.drop(_KEY), "row_id"), scaling, [_KEY]
    )
    errors_sql = ", ".join(
        f"named_struct('squared', power({zscore_sql(name, i)} - reconstruction[{i}], 2), "
        f"'feature', '{name}', 'value', {name}, 'expected', mean[{i}] + std[{i}] * reconstruction[{i}])"
        for i, name in enumerate(features)
    )
    max_error_df = joined_df.withColumn(
        "worst", expr(f"array_max(array({errors_sql}))")
    ).select("*", "worst.*")
    error_share = try_divide("squared", col(Autoencoder.name) * len(features))
    return max_error_df.withColumn("error_share", error_share).drop(
        "worst", "squared", "mean", "std", "reconstruction"
    )


def unpivot_scores(scores: DataFrame) -> DataFrame:
    """Unpivot to one `score` row per reading and `model`. A reading with no scores keeps a single row with nulls."""
    map_entries = ", ".join(f"'{name}', {name}" for name in _DETECTOR_CLASSES)
    non_null_scores = (
        f"map_filter(map({map_entries}), (model, score) -> score IS NOT NULL)"
    )
    return scores.selectExpr(
        "row_id", _KEY, f"explode_outer({non_null_scores}) AS (model, score)"
    )


def with_thresholds(
    models: DataFrame,
    training_rows: DataFrame,
    percent: float = 100 - 100 / FLAG_ONE_IN,
) -> DataFrame:
    """Add each model's `threshold`, computed as an exact percentile of its training scores."""
    scores = unpivot_scores(checkpoint(score_readings(training_rows, models)))
    thresholds = percentiles(scores, _MODEL_KEY, "score", {"threshold": percent})
    return models.join(thresholds.select(*_MODEL_KEY, "threshold"), list(_MODEL_KEY))


def score_against_thresholds(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Score readings in `unpivot_scores` format and set `is_anomaly` where the score exceeds the model's `threshold`."""
    scores = unpivot_scores(score_readings(rows, models))
    joined_df = lookup_join(
        scores, models.select(*_MODEL_KEY, "threshold"), _MODEL_KEY, "left"
    )
    return joined_df.withColumn("is_anomaly", col("score") > col("threshold"))


def _scaling_aggregates(n_features: int) -> list[Column]:
    feature_columns = [expr(f"features[{index}]") for index in range(n_features)]
    return [
        count("*").alias("n_readings"),
        array(*map(avg, feature_columns)).alias("mean"),
        array(*map(population_std, feature_columns)).alias("std"),
    ]


def _make_group_scorer(reconstruct: bool) -> _ChunkFunction:
    """Return a function that scores one governorate's readings with its models.

    Like all task functions in this module, it is nested so that it is pickled by value rather than imported on executors.
    """

    def score_group(group: pa.Table, group_models: pa.Table) -> pa.Table:
        columns = {
            name: pa.nulls(len(group), pa.float64()) for name in _DETECTOR_CLASSES
        }
        if reconstruct:
            columns["reconstruction"] = pa.nulls(len(group), pa.list_(pa.float64()))
        for row_index, name in enumerate(
            group_models["model"].to_pylist() if len(group) else []
        ):
            detector = deserialize_settings(
                _DETECTOR_CLASSES[name], group_models["settings"][row_index].as_py()
            )
            weights, mean, std = (
                vector(group_models[column], row_index)
                for column in ("weights", "mean", "std")
            )
            columns[name], reconstructions = detector.score(
                weights, to_matrix(group["features"]), mean, std
            )
            if reconstruct and reconstructions is not None:
                columns["reconstruction"] = to_list_array(reconstructions)
        return pa.table({"row_id": group["row_id"], _KEY: group[_KEY], **columns})

    return score_group


def _apply_with_models(
    rows: DataFrame,
    models: DataFrame,
    model_row_bytes: Column,
    chunk_fn: _ChunkFunction,
    schema: str,
) -> DataFrame:
    """Apply `chunk_fn` to chunks of each governorate's rows. Broadcast `models` if their size, estimated from
    `model_row_bytes`, is within the broadcast limit; otherwise cogroup them with shards of the rows.
    """
    spark = rows.sparkSession
    if (
        models.agg(F.sum(model_row_bytes + octet_length(_KEY))).first()[0] or 0
    ) > broadcast_limit(spark):
        row_counts = checkpoint(rows.groupBy(_KEY).agg(count("*").alias("n_rows")))
        return _cogroup_by_shard(
            rows, row_counts, models.join(row_counts, _KEY)
        ).applyInArrow(chunk_fn, schema)
    broadcast_models = spark.sparkContext.broadcast(models.toArrow())

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        models_by_key = split_by_key(broadcast_models.value, _KEY)
        empty_models = broadcast_models.value.slice(0, 0)
        for batch in filter(len, batches):
            groups = split_by_key(pa.table(batch), _KEY)
            results = [
                chunk_fn(group, models_by_key.get(key, empty_models))
                for key, group in groups.items()
            ]
            yield from pa.concat_tables(results).combine_chunks().to_batches()

    return rows.mapInArrow(process_partition, schema)


def _fit_forests(
    rows: DataFrame, scaling: DataFrame, forest: IsolationForest
) -> DataFrame:
    """Fit one isolation forest per governorate.

    Each tree samples from all of the governorate's readings, but only candidates with a low random draw are shuffled.
    """

    def filter_sample_candidates(chunk: pa.Table, row_counts: pa.Table) -> pa.Table:
        if not len(chunk) or not len(row_counts):
            return chunk.select(["row_id", _KEY, "features"]).slice(0, 0)
        is_candidate = forest.may_be_drawn(
            chunk["row_id"].to_numpy(), row_counts["n_readings"][0].as_py()
        )
        return chunk.select(["row_id", _KEY, "features"]).filter(is_candidate)

    def fit_group(candidates: pa.Table) -> pa.Table:
        row_ids = candidates["row_id"].to_numpy()
        features = to_matrix(candidates["features"])
        order = np.lexsort([*features.T, row_ids])
        return pa.table(
            {
                _KEY: candidates[_KEY][:1],
                "weights": to_list_array(
                    forest.fit(row_ids[order], features[order])[None]
                ),
            }
        )

    schema = f"row_id bigint, {_KEY} string, features array<double>"
    candidates_df = _apply_with_models(
        rows,
        scaling.select(_KEY, "n_readings"),
        lit(8),
        filter_sample_candidates,
        schema,
    )
    groups = candidates_df.repartition(task_count(rows.sparkSession), _KEY).groupBy(
        _KEY
    )
    return checkpoint(
        groups.applyInArrow(fit_group, f"{_KEY} string, weights array<double>").join(
            scaling, _KEY
        )
    )


def _fit_autoencoders(
    rows: DataFrame, moments: DataFrame, network: Autoencoder
) -> DataFrame:
    """Train one autoencoder per governorate on all of its readings.

    In each round, chunks compute partial sums, Spark aggregates them, and each model takes one training step.
    State is checkpointed between rounds, so losing an executor costs at most one round.
    """

    def get_or_init_state(
        models: pa.Table | pa.RecordBatch, row_index: int = 0
    ) -> np.ndarray:
        is_initialized = models["state"][row_index].is_valid
        return (
            vector(models["state"], row_index)
            if is_initialized
            else network.start(vector(models["correlation"], row_index))
        )

    def compute_partial_sums(chunk: pa.Table, model: pa.Table) -> pa.Table:
        sums = np.zeros(0)
        if len(chunk) and len(model):
            scaling = vector(model["mean"]), vector(model["std"])
            sums = network.sums(
                get_or_init_state(model), to_matrix(chunk["features"]), *scaling
            )
        return pa.table(
            {_KEY: chunk[_KEY][:1], "sums": to_list_array(sums[None])[: len(chunk)]}
        )

    def update_models(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sums, n_features = to_matrix(pa.chunked_array([batch["sums"]])), len(
                batch["mean"][0]
            )
            states = np.array(
                [
                    network.advance(get_or_init_state(batch, i), sums[i], n_features)
                    for i in range(len(batch))
                ]
            )
            weights = np.array([network.weights_of(state) for state in states])
            base_batch = batch.drop_columns(["state", "sums"])
            yield base_batch.append_column(
                "state", to_list_array(states)
            ).append_column("weights", to_list_array(weights))

    models = moments.withColumn("state", lit(None).cast("array<double>"))
    schema = f"{models.schema.toNullable().toDDL()}, weights array<double>"
    columns = models.columns
    model_row_bytes = 8 * sum(
        zeroifnull(array_size(name)) for name in ("mean", "std", "correlation", "state")
    )
    if fits_in_one_task(rows):
        rows = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, _KEY)
    # Each chunk emits thousands of partial sums, so sort by key to get fewer, larger chunks.
    rows = rows.sortWithinPartitions(_KEY)
    for _ in range(network.rounds):
        totals_df = (
            _apply_with_models(
                rows,
                models.select(columns),
                model_row_bytes,
                compute_partial_sums,
                f"{_KEY} string, sums array<double>",
            )
            .select(_KEY, posexplode("sums").alias("index", "sum"))
            .groupBy(_KEY, "index")
            .agg(F.sum("sum").alias("sum"))
            .groupBy(_KEY)
            .agg(sort_array(collect_list(struct("index", "sum")))["sum"].alias("sums"))
        )
        models = checkpoint(
            models.select(columns)
            .join(totals_df, _KEY)
            .mapInArrow(update_models, schema)
        )
    return models


def _cogroup_by_shard(
    rows: DataFrame, row_counts: DataFrame, models: DataFrame
) -> PandasCogroupedOps:
    """Shard `rows` and cogroup each shard with a copy of its governorate's `models`.

    Both `row_counts` and `models` must have an `n_rows` column. Rows whose governorate is not in `row_counts` are dropped.
    """
    spark = rows.sparkSession
    n_shards = ceil(col("n_rows") * _SHARDS_PER_TASK / rows_per_task(spark))
    rows_with_counts = lookup_join(rows, row_counts.select(_KEY, "n_rows"), [_KEY])
    sharded_rows = rows_with_counts.select(
        *rows.columns, pmod(xxhash64("row_id"), n_shards).alias("shard")
    )
    replicated_models = models.withColumn(
        "shard", explode(sequence(lit(0), n_shards - 1))
    )
    # `toDF` assigns new attribute IDs, which avoids ambiguous columns when cogrouping DataFrames with shared lineage.
    left, right = (
        df.toDF(*df.columns)
        .repartition(task_count(spark), _KEY, "shard")
        .groupBy(_KEY, "shard")
        for df in (sharded_rows, replicated_models)
    )
    return left.cogroup(right)
