import math

import numpy as np
import pytest
from pyspark.sql.functions import desc

from mastwatch.jobs.experiments import anomaly_experiment
from mastwatch.jobs.training import train_detectors
from mastwatch.kernels.autoencoder import Autoencoder
from mastwatch.operators.baselines import zscore_anomalies
from mastwatch.operators.detection import (
    DEFAULT_DETECTORS,
    assemble_features,
    flag_anomalies,
    score_readings,
    unpivot_scores,
)
from mastwatch.operators.skew import ROWS_PER_TASK_CONF
from mastwatch.plans.anomalies import queries
from mastwatch.schema import DETECTOR_FEATURES
from mastwatch.sources.catalog import read_readings
from mastwatch.sources.table import Table
from mastwatch.sources.tracking import ExperimentTracker
from tests.conftest import LARGE_DATA_CONF, settings
from tests.support import (
    NAN,
    assert_same_rows,
    make_swiss_roll_features,
    data_dir,
    make_df,
    collect_sorted_rows,
)

FEATURES = list(DETECTOR_FEATURES)
DDL = "row_id bigint, governorate string, " + ", ".join(
    f"{name} double" for name in FEATURES
)


@pytest.fixture(scope="module")
def planted(spark):
    """Return a large governorate with anomalies injected in rows 0-4, a constant one, a tiny one, and invalid rows."""
    rng = np.random.default_rng(7)
    big_features = (
        50
        + rng.normal(size=(1500, 1)) * [9, 6, 3, -3, 0, 0]
        + rng.normal(size=(1500, 6))
    )
    big_features[:5] += np.eye(6)[1:] * 60 + [-30, 0, 0, 0, 0, 0]
    rows = [("Big", *features) for features in big_features.tolist()]
    rows += [("Same", *[1.0] * 6)] * 250 + [("Tiny", *[1.0] * 6)] * 99
    rows += [(None, *[1.0] * 6), ("Tiny", NAN, *[1.0] * 5), ("Big", *[1.0] * 5, None)]
    return make_df(spark, [(row_id, *row) for row_id, row in enumerate(rows)], DDL)


def standardise_features(spark):
    pdf = (
        read_readings(spark, data_dir("sf0.01"))
        .select("row_id", "governorate", *FEATURES)
        .toPandas()
    )
    pdf = pdf[
        pdf.governorate.notna() & np.isfinite(pdf[FEATURES]).all(axis=1)
    ].set_index("row_id")
    pdf = pdf.groupby("governorate").filter(lambda group: len(group) >= 100)
    return pdf.groupby("governorate")[FEATURES].transform(
        lambda values: (values - values.mean()) / values.std(ddof=0)
    )


def assert_top_percent_is_flagged(scored):
    for _, group in scored.reset_index().groupby("governorate"):
        flags = list(
            group.sort_values(["score", "row_id"], ascending=[False, True]).is_anomaly
        )
        assert flags == [
            rank < math.ceil(len(flags) / 100) for rank in range(len(flags))
        ]


@pytest.mark.parametrize(
    "query", [queries.anomaly_iforest, queries.anomaly_autoencoder]
)
def test_outliers_rank_in_top_percentiles_on_sample_data(spark, query):
    z = standardise_features(spark)
    scored = query(spark, data_dir("sf0.01")).toPandas().set_index("row_id")
    assert set(scored.index) == set(z.index) and scored.index.is_unique
    assert (
        scored.groupby("governorate")
        .score.rank(pct=True)[(z.abs() > 5).any(axis=1)]
        .mean()
        > 0.95
    )
    assert_top_percent_is_flagged(scored)
    if "reconstruction" not in scored:
        assert scored.score.between(0, 1, inclusive="right").all()
        return
    z = z.loc[scored.index]
    assert list(scored.score) == pytest.approx(
        list(((np.stack(scored.reconstruction) - z) ** 2).mean(axis=1))
    )
    for name, group in z.groupby(scored.governorate):
        pca_mse = np.linalg.eigvalsh(np.cov(group.T, ddof=0))[:4].sum() / 6
        assert scored.score[scored.governorate == name].mean() <= pca_mse + 0.15


def test_sharded_training_and_scoring_detect_anomalies_in_any_row_order(
    spark, planted, tmp_path
):
    def detect(readings_df, name):
        features_df = assemble_features(readings_df)
        models = train_detectors(features_df, DEFAULT_DETECTORS, str(tmp_path / name))
        return flag_anomalies(
            score_readings(features_df, models, reconstruct=True),
            ["iforest", "autoencoder"],
        )

    with settings(spark, {**LARGE_DATA_CONF, ROWS_PER_TASK_CONF: "1000"}):
        flags = detect(planted, "first").checkpoint()
        assert_same_rows(
            flags, detect(planted.orderBy(desc("row_id")).repartition(3), "second")
        )
    broadcast_scores = score_readings(
        assemble_features(planted),
        Table(spark, str(tmp_path / "first")).read(),
        reconstruct=True,
    )
    assert collect_sorted_rows(broadcast_scores.dropna()) == collect_sorted_rows(
        flags, *broadcast_scores.columns
    )
    flags = flags.toPandas().set_index("row_id")
    # An isolation forest scores readings outside its training sample's range the same as those at the boundary,
    # so it ranks anomalies less sharply.
    assert flags.autoencoder_flag[range(5)].all()
    for name in ("iforest", "autoencoder"):
        scored = flags.assign(score=flags[name], is_anomaly=flags[f"{name}_flag"])
        assert (
            scored.groupby("governorate").score.rank(pct=True)[range(5)].mean() > 0.95
        )
        assert len(scored) == 1750 and scored.is_anomaly[[1500, 1501, 1502]].all()
        assert scored[scored.governorate == "Same"].score.nunique() == 1
        assert_top_percent_is_flagged(scored)


@pytest.mark.parametrize(
    "query", [queries.anomaly_iforest, queries.anomaly_autoencoder]
)
def test_scores_and_flags_are_independent_of_rows_per_task(spark, query):
    unsharded = query(spark, data_dir("sf0.01")).toArrow()
    with settings(spark, {**LARGE_DATA_CONF, ROWS_PER_TASK_CONF: "400"}):
        assert_same_rows(query(spark, data_dir("sf0.01")), unsharded)


def test_autoencoder_outperforms_pca_on_nonlinear_data_regardless_of_sharding(
    spark, tmp_path
):
    features = make_swiss_roll_features(np.random.default_rng(3), 2000)
    features_df = assemble_features(
        make_df(
            spark,
            [(row_id, "G", *row) for row_id, row in enumerate(features.tolist())],
            DDL,
        )
    )

    def train_and_score(name, model=Autoencoder()):
        return score_readings(
            features_df, train_detectors(features_df, [model], str(tmp_path / name))
        ).toArrow()

    unsharded = train_and_score("whole")
    fixed_encoder = train_and_score("fixed", Autoencoder(rounds=1))
    with settings(spark, {**LARGE_DATA_CONF, ROWS_PER_TASK_CONF: "300"}):
        assert_same_rows(train_and_score("sharded"), unsharded)
    pca_mse = np.linalg.eigvalsh(np.corrcoef(features.T))[:4].sum() / 6
    assert (
        np.mean(unsharded["autoencoder"])
        < 0.6 * np.mean(fixed_encoder["autoencoder"])
        < 0.3 * pca_mse
    )


def test_anomaly_cause_is_feature_with_largest_reconstruction_error(spark):
    scored = (
        queries.anomaly_autoencoder(spark, data_dir("sf0.01"))
        .where("is_anomaly")
        .toPandas()
        .set_index("row_id")
    )
    causes = (
        queries.anomaly_causes(spark, data_dir("sf0.01"))
        .toPandas()
        .set_index("row_id")
        .loc[scored.index]
    )
    squared_errors = (
        standardise_features(spark).loc[scored.index] - np.stack(scored.reconstruction)
    ) ** 2
    assert list(causes.feature) == list(squared_errors.idxmax(axis=1))
    assert list(causes.error_share) == pytest.approx(
        list(squared_errors.max(axis=1) / squared_errors.sum(axis=1))
    )
    glitches = causes[causes.value == 655.35]
    assert (
        len(glitches) > 0
        and set(glitches.feature) == {"prb_load_dl"}
        and (glitches.expected < glitches.value).all()
    )


def test_numeric_overflow_does_not_flag_every_reading(spark):
    rows = [
        (row_id, "G", 1.7e308 * (row_id % 7 == 3), *[row_id % 2 + 0.0] * 5)
        for row_id in range(40)
    ]
    assert set(
        collect_sorted_rows(zscore_anomalies(make_df(spark, rows, DDL)), "is_anomaly")
    ) == {(False,)}


def test_experiment_logs_runs_saves_models_and_reports_results(
    spark, planted, tmp_path
):
    verdicts = anomaly_experiment(planted, str(tmp_path)).checkpoint()
    scored = verdicts.toPandas().set_index("row_id")
    assert len(scored) == 1750 and set(scored.verdict) == {
        "both",
        "forest",
        "autoencoder",
        "neither",
    }
    assert set(scored.verdict[range(5)]) <= {"both", "autoencoder"}
    for name in ("forest", "autoencoder"):
        assert_top_percent_is_flagged(
            scored.assign(
                score=scored[f"{name}_score"],
                is_anomaly=scored.verdict.isin(["both", name]),
            )
        )

    tracker = ExperimentTracker(spark, str(tmp_path / "tracking"))
    saved_models = Table(spark, str(tmp_path / "detectors")).read()
    flag_counts = tracker.summary().where("name = 'n_flagged'")
    assert (
        collect_sorted_rows(flag_counts, "governorate", "num_value")
        == [("Big", 15.0)] * 2 + [("Same", 3.0)] * 2
    )
    autoencoder_df = saved_models.where("governorate = 'Big' AND model = 'autoencoder'")
    expected = verdicts.where("governorate = 'Big'").selectExpr(
        "row_id", "autoencoder_score AS score"
    )
    assert_same_rows(
        tracker.scores_of(autoencoder_df.first().run_id).select("row_id", "score"),
        expected,
    )
    assert_same_rows(
        unpivot_scores(score_readings(assemble_features(planted), autoencoder_df))
        .dropna()
        .select("row_id", "score"),
        expected,
    )
    assert collect_sorted_rows(
        Table(spark, str(tmp_path / "skipped")).read(), "governorate", "reason"
    ) == [("Tiny", "only 99 of the 100 readings needed")]
