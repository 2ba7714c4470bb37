"""Test model training against dense NumPy reference solvers and holdout data."""

import itertools
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.mllib.classification import SVMWithSGD
from pyspark.mllib.regression import LabeledPoint
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dockcast.model import groups, sampling, vectors
from dockcast.model.linear import SHARED_TERMS
from dockcast.operators.observations import OBSERVATION_KEY, labelled
from dockcast.plans import ingest, observations, observations_sql, training, weather
from dockcast.plans.dataset import Dataset
from dockcast.sources.schemas import MODEL_MEASURES, SCORE_COLUMNS
from tests import samples
from tests.compare import assert_same_rows, to_sorted_rows, run_sql


def load_observations(data_dir: str) -> pd.DataFrame:
    return run_sql(data_dir, observations_sql.WEATHER_OBSERVATIONS).to_pandas()


def with_label(df: pd.DataFrame, count_column: str = "bikes_available") -> pd.DataFrame:
    valid_df = df[df[count_column] >= 0]
    return valid_df.assign(label=(valid_df[count_column] == 0).astype(int))


def standardize_features(df: pd.DataFrame, reference_df: pd.DataFrame) -> pd.DataFrame:
    measures = list(MODEL_MEASURES)
    centre = pd.Series(
        {
            **reference_df[measures].mean(),
            "visibility": 10,
            "precip_intensity": 0,
            "wind_speed": 0,
        }
    )
    z_scores = (
        (df[measures] - centre).abs() / reference_df[measures].std().replace(0, np.inf)
    ).set_axis(SCORE_COLUMNS, axis=1)
    return df.assign(**z_scores, day_of_week=[day.weekday() for day in df.local_date])


def training_rows(data_dir: str, count_column: str = "bikes_available") -> pd.DataFrame:
    df = load_observations(data_dir)
    return with_label(standardize_features(df, df), count_column)


def split(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    df = with_label(load_observations(data_dir))
    is_train = df.local_date < df.local_date.max() - timedelta(6)
    return standardize_features(df[is_train], df[is_train]), standardize_features(
        df[~is_train], df[is_train]
    )


def build_design_matrix(df: pd.DataFrame, station_ids) -> np.ndarray:
    """Build a matrix of one-hot stations, absolute z-scores, one-hot weekdays and a trailing intercept column."""
    station_one_hot = df.station_id.to_numpy()[:, None] == np.array(station_ids)
    return np.column_stack(
        [
            station_one_hot,
            df[SCORE_COLUMNS],
            np.eye(7)[df.day_of_week],
            np.ones(len(df)),
        ]
    )


def compute_hinge_loss(weights, features, labels, penalty) -> float:
    losses = np.maximum(0, 1 - (2 * labels - 1) * (features @ weights))
    return (
        losses[labels == 1].mean()
        + losses[labels == 0].mean()
        + penalty * weights[:-1] @ weights[:-1]
    ) / 2


def compute_min_hinge_loss(features, labels, penalty) -> float:
    """Return the minimum regularized hinge loss, fitting all weights jointly by iteratively reweighted least squares."""
    signed_features = features * (2 * labels - 1)[:, None]
    sample_weights = 0.5 / np.bincount(labels)[labels]
    ridge = np.diag(np.r_[np.full(features.shape[1] - 1, penalty), 0])
    weights = np.zeros(features.shape[1])
    for _ in range(80):
        abs_residuals = np.maximum(np.abs(1 - signed_features @ weights), 1e-4)
        irls_weights = sample_weights / (2 * abs_residuals)
        hessian = signed_features.T @ (signed_features * irls_weights[:, None]) + ridge
        weights = np.linalg.solve(
            hessian, signed_features.T @ (irls_weights * (1 + abs_residuals))
        )
    return compute_hinge_loss(weights, features, labels, penalty)


def run_gradient_descent(df: pd.DataFrame) -> tuple[np.ndarray, int]:
    features = build_design_matrix(df, range(100))
    labels = df.label.to_numpy()
    sign = 2 * labels - 1
    sample_weights = np.where(labels == 1, 1, min(1, labels.sum() / (1 - labels).sum()))
    weights = np.eye(114)[113]
    for step in range(1, 101):
        gradient = (
            -(sample_weights * sign * (sign * (features @ weights) < 1))
            @ features
            / sample_weights.sum()
        )
        update = -(0.01 * weights + gradient) / np.sqrt(step)
        weights = weights + update
        if np.linalg.norm(update) < 0.001 * max(1, np.linalg.norm(weights)):
            break
    return weights, step


def assert_near_min_loss(weights_df: pd.DataFrame, train_df: pd.DataFrame) -> None:
    station_weights = weights_df[weights_df.term == "station"].sort_values("station_id")
    shared_weights = weights_df[weights_df.station_id.isna()].set_index("term").weight
    assert list(station_weights.station_id) == sorted(set(train_df.station_id))
    assert sorted(shared_weights.index) == sorted(SHARED_TERMS)
    loss_args = (
        build_design_matrix(train_df, station_weights.station_id),
        train_df.label.to_numpy(),
        1 / max(100, len(station_weights)),
    )
    loss = compute_hinge_loss(
        np.r_[station_weights.weight, shared_weights[[*SHARED_TERMS[1:], "intercept"]]],
        *loss_args,
    )
    assert loss == pytest.approx(compute_min_hinge_loss(*loss_args), rel=0.0101)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def to_weight_vector(weights_df) -> np.ndarray:
    rows = weights_df.orderBy("feature_index").collect()
    assert [row.feature_index for row in rows] == list(range(114))
    return np.array([row.weight for row in rows])


@pytest.fixture
def one_class_dir(inputs):
    day = datetime(2013, 10, 1)
    return inputs(
        station_listings=[samples.make_station_listing(1)],
        status_readings=[(1, 3, 3, f"{day}", "201402")],
        weather_docs=[
            (
                "2013-10-01/weather_Cove.json",
                samples.make_weather_document(
                    [samples.make_hourly_entry(samples.to_epoch_seconds(day))]
                ),
            )
        ],
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
def test_gradient_descent_matches_numpy_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    weights, steps = run_gradient_descent(training_rows(data_dir))
    expected = [(index, weight, steps) for index, weight in enumerate(weights.tolist())]
    assert_same_rows(training.svm_descent_weights(spark, data_dir), expected)


def test_gradient_descent_matches_mllib(spark, tiny_dir):
    train_df = sampling.downsample_negatives(
        labelled(
            observations.fit_and_scale(Dataset(spark, tiny_dir).observations())[0]
        ),
        1,
    )
    points = [
        LabeledPoint(row.label, row.features.toArray())
        for row in vectors.with_ml_features(train_df).collect()
    ]
    mllib_model = SVMWithSGD.train(
        spark.sparkContext.parallelize(points, 1), intercept=True
    )
    weights = vectors.to_vector(
        vectors.train_svm(train_df, solver="descent"), vectors.STATION_SLOTS
    )
    assert weights == pytest.approx(
        np.r_[mllib_model.weights.toArray(), mllib_model.intercept], abs=1e-9
    )


@pytest.mark.parametrize(
    ("folder", "solver"),
    [("small_dir", "newton"), ("tiny_dir", "newton"), ("tiny_dir", "linear_svc")],
)
def test_downsampled_model_loss_is_comparable_to_full_batch_descent(
    spark, request, out_dir, folder, solver
):
    data_dir = request.getfixturevalue(folder)
    weights = to_weight_vector(
        training.train_empty_model(spark, data_dir, out_dir, solver=solver)
    )
    train_df = training_rows(data_dir)
    features = build_design_matrix(train_df, range(100))
    labels = train_df.label.to_numpy()
    max_loss = (1.02 + labels.sum() ** -0.5) * compute_hinge_loss(
        run_gradient_descent(train_df)[0], features, labels, 0.01
    )
    assert compute_hinge_loss(weights, features, labels, 0.01) <= max_loss
    assert not weights[~features.any(axis=0)].any()

    report = spark.read.parquet(f"{out_dir}/reports/training").first()
    assert (report.positive_count, report.negative_count) == (
        labels.sum(),
        len(labels) - labels.sum(),
    )
    sample_df = train_df.merge(
        observations.balanced_training_rows(spark, data_dir).toPandas()[OBSERVATION_KEY]
    )
    assert report.training_rows == len(sample_df)
    assert report.training_error == pytest.approx(
        (
            (build_design_matrix(sample_df, range(100)) @ weights > 0)
            != sample_df.label
        ).mean()
    )
    assert (
        spark.read.csv(f"{out_dir}/exports/training_set", header=True).count()
        == report.total_count
    )


def test_training_can_be_limited_to_a_date_range(spark, tiny_dir, out_dir):
    ingest.ingest_hourly_status(spark, tiny_dir, out_dir)
    weather.ingest_weather_history(spark, tiny_dir, out_dir)
    training.train_from_curated(
        spark, out_dir, first_date=date(2013, 10, 20), last_date=date(2013, 11, 2)
    )
    in_date_range = load_observations(tiny_dir).local_date.between(
        date(2013, 10, 20), date(2013, 11, 2)
    )
    assert (
        spark.read.parquet(f"{out_dir}/reports/training").first().total_count
        == in_date_range.sum()
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("job", "count_column"),
    [
        (training.train_all_stations_model, "bikes_available"),
        (training.train_no_docks_model, "docks_available"),
    ],
)
def test_per_station_models_are_near_min_loss(
    spark, request, folder, job, count_column
):
    data_dir = request.getfixturevalue(folder)
    assert_near_min_loss(
        job(spark, data_dir).toPandas(), training_rows(data_dir, count_column)
    )


def assert_each_city_near_min_loss(weights_df: pd.DataFrame, data_dir: str) -> None:
    city_dfs = {
        city: df
        for city, df in training_rows(data_dir).groupby("city")
        if df.label.nunique() == 2
    }
    assert set(weights_df.city) == set(city_dfs)
    for city, df in city_dfs.items():
        assert_near_min_loss(weights_df[weights_df.city == city], df)


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_per_city_models_are_near_min_loss(spark, request, out_dir, folder):
    data_dir = request.getfixturevalue(folder)
    assert_each_city_near_min_loss(
        training.train_city_models(spark, data_dir, out_dir).toPandas(), data_dir
    )
    with pytest.raises(ValueError, match="more than one model"):
        Dataset(spark, data_dir).model(f"{out_dir}/models/no_bikes_by_city")


def test_city_models_split_across_tasks_are_near_min_loss(
    spark, small_dir, no_broadcast
):
    train_df = labelled(
        observations.fit_and_scale(Dataset(spark, small_dir).observations())[0]
    )
    assert_each_city_near_min_loss(
        groups.fit_per_group(train_df, "city", block_rows=3000).toPandas(), small_dir
    )


def test_fit_per_group_uses_bounded_worker_memory(spark, monkeypatch):
    def report_allocated_bytes(payload, state):
        return [("bytes_held", None, float(pa.total_allocated_bytes()))]

    monkeypatch.setattr(groups, "_fit_alone", report_allocated_bytes)
    monkeypatch.setattr(groups, "task_count", lambda rows, block_count: 1)
    score_exprs = [f"id / 1e6 AS {name}" for name in SCORE_COLUMNS]
    base_exprs = [
        "string(id DIV 10000) AS city",
        "id DIV 1000 AS station_id",
        "id % 2 AS label",
        "0 AS day_of_week",
    ]
    original_conf = spark.conf.getAll
    allocated_bytes = (
        groups.fit_per_group(
            spark.range(600_000).selectExpr(*base_exprs, *score_exprs), "city"
        )
        .toPandas()
        .weight
    )
    assert len(allocated_bytes) == 60 and allocated_bytes.max() < 20 << 20
    assert spark.conf.getAll == original_conf


def test_fit_per_group_handles_degenerate_data(spark):
    rng = np.random.default_rng(2)
    city_pairs = []
    for city_index, (size, shift, outlier) in enumerate(
        itertools.product([2, 5, 200], [0, 1e4, 1e6], [1, 2000])
    ):
        df = pd.DataFrame(np.abs(rng.standard_normal((size, 6))), columns=SCORE_COLUMNS)
        df.loc[0, "z_precipitation"] = outlier
        station_ids = np.arange(size) % 4
        df = df.assign(
            city=str(city_index),
            station_id=station_ids,
            label=station_ids % 2,
            day_of_week=0,
        )
        city_pairs.append((df, df.assign(z_visibility=df.z_visibility + shift)))
    weights_df = groups.fit_per_group(
        spark.createDataFrame(pd.concat([pair[1] for pair in city_pairs])), "city"
    ).toPandas()
    for original_df, shifted_df in city_pairs:
        city_weights = (
            weights_df[weights_df.city == shifted_df.city[0]]
            .sort_values("station_id")
            .set_index("term")
        )
        weights = city_weights.weight[
            ["station", *SHARED_TERMS[1:], "intercept"]
        ].to_numpy()
        station_ids = sorted(set(shifted_df.station_id))
        labels = shifted_df.label.to_numpy()
        min_loss = compute_min_hinge_loss(
            build_design_matrix(original_df, station_ids), labels, 0.01
        )
        assert (
            compute_hinge_loss(
                weights, build_design_matrix(shifted_df, station_ids), labels, 0.01
            )
            <= 1.0101 * min_loss
        )


@pytest.mark.parametrize("block_rows", [groups.GROUP_BLOCK_ROWS, 4])
def test_fit_failure_is_isolated_to_one_city(spark, caplog, block_rows):
    base_df = pd.DataFrame(np.ones((8, 6)), columns=SCORE_COLUMNS).assign(
        station_id=[0, 1] * 4, label=[0, 1] * 4
    )
    train_df = pd.concat(
        [base_df.assign(city="Cove"), base_df.assign(city="Dune", z_visibility=1e300)]
    ).assign(day_of_week=0)
    weights_df = groups.fit_per_group(
        spark.createDataFrame(train_df), "city", block_rows
    ).toPandas()
    assert (
        set(weights_df.city) == {"Cove", "Dune"}
        and np.isfinite(weights_df.weight).all()
    )
    assert weights_df.query("city == 'Cove' and station_id == 1").weight.item() > 0.9
    assert "['Dune']" in caplog.text


def test_holdout_auc_beats_station_baseline(spark, small_dir, out_dir):
    train_df, holdout_df = split(small_dir)
    result = training.holdout_empty_predictions(spark, small_dir, out_dir).toPandas()
    assert (
        len(result)
        == len(holdout_df)
        == len(result.merge(holdout_df, on=[*OBSERVATION_KEY, "label"]))
    )
    assert (result.prediction == (result.margin > 0)).all()
    baseline = result.station_id.map(
        train_df.groupby("station_id").label.mean()
    ).fillna(train_df.label.mean())
    auc = area_under_roc(result.margin, result.label)
    assert auc > area_under_roc(baseline, result.label)

    report = spark.read.parquet(f"{out_dir}/reports/holdout").first()
    assert report.area_under_roc == pytest.approx(auc)
    assert report.precision == pytest.approx(
        result[result.prediction == 1].label.mean()
    )
    assert report.recall == pytest.approx(result[result.label == 1].prediction.mean())


def test_holdout_log_loss_beats_station_baseline(spark, small_dir, out_dir):
    def log_loss(probability):
        return -np.log(np.where(result.label == 1, probability, 1 - probability)).mean()

    train_df, holdout_df = split(small_dir)
    result = training.empty_probability_model(spark, small_dir, out_dir).toPandas()
    assert len(result) == len(holdout_df)
    assert result.empty_probability.between(0, 1, inclusive="neither").all()
    labels_by_station = train_df.groupby("station_id").label
    baseline = result.station_id.map(
        (labels_by_station.sum() + 1) / (labels_by_station.count() + 2)
    ).fillna(0.5)
    assert log_loss(result.empty_probability) < 0.95 * log_loss(baseline)
    calibration_df = spark.read.parquet(f"{out_dir}/reports/calibration").toPandas()
    assert calibration_df.observation_count.sum() == len(result)
    assert calibration_df.predicted_share.between(
        calibration_df.band_from, calibration_df.band_to
    ).all()


@pytest.mark.parametrize(
    ("job", "estimate"),
    [
        (training.holdout_empty_predictions, "margin"),
        (training.empty_probability_model, "empty_probability"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, inputs, awkward_dir, job, estimate
):
    def get_predictions(data_dir):
        return (
            job(spark, data_dir)
            .select("station_id", "local_date", "local_time", F.round(estimate, 7))
            .distinct()
        )

    def flip_holdout_label(station_id, bikes, docks, timestamp, tag):
        has_holdout_label = (
            "2014" in (timestamp or "") and bikes is not None and bikes >= 0
        )
        return (
            station_id,
            int(bikes == 0) if has_holdout_label else bikes,
            docks,
            timestamp,
            tag,
        )

    tables = samples.generate_edge_case_tables()
    tables["status_readings"] = [
        flip_holdout_label(*reading) for reading in tables["status_readings"]
    ]
    assert_same_rows(get_predictions(inputs(**tables)), get_predictions(awkward_dir))


def test_penalty_search_saves_model_with_lowest_holdout_error(
    spark, small_dir, out_dir
):
    train_df, holdout_df = split(small_dir)
    trials = training.penalty_search(spark, small_dir, out_dir).collect()
    station_ids = sorted(set(train_df.station_id))
    train_data = build_design_matrix(train_df, station_ids), train_df.label.to_numpy()
    assert [trial.penalty_exponent for trial in trials] == [-1, -2, -3, -4]
    for trial in trials:
        assert (trial.training_rows, trial.holdout_rows) == (
            len(train_df),
            len(holdout_df),
        )
        min_loss = compute_min_hinge_loss(*train_data, 10.0**trial.penalty_exponent)
        assert trial.training_cost == pytest.approx(min_loss, rel=0.0101)

    (best_trial,) = [trial for trial in trials if trial.chosen]
    assert best_trial == min(trials, key=lambda trial: trial.holdout_error)
    model = Dataset(spark, small_dir).model(f"{out_dir}/models/no_bikes_tuned")
    station_weights = dict(model.station_weights.collect())
    weights = np.array(
        [
            *map(station_weights.get, station_ids),
            *map(model.term, [*SHARED_TERMS[1:], "intercept"]),
        ]
    )
    assert compute_hinge_loss(
        weights, *train_data, 10.0**best_trial.penalty_exponent
    ) == pytest.approx(best_trial.training_cost)
    is_misclassified = holdout_df.label != (
        build_design_matrix(holdout_df, station_ids) @ weights > 0
    )
    assert is_misclassified.groupby(holdout_df.label).mean().mean() == pytest.approx(
        best_trial.holdout_error
    )


@pytest.mark.parametrize("folder", ["one_class_dir", "empty_dir"])
@pytest.mark.parametrize(
    "job",
    [
        training.svm_descent_weights,
        training.train_all_stations_model,
        training.train_no_docks_model,
        training.train_city_models,
        training.holdout_empty_predictions,
        training.penalty_search,
        training.empty_probability_model,
    ],
)
def test_training_returns_no_rows_without_both_classes(spark, request, folder, job):
    assert job(spark, request.getfixturevalue(folder)).collect() == []


def test_downsampling_keeps_positives_and_is_uniform_and_deterministic(
    spark, small_dir
):
    sample_df = observations.balanced_training_rows(spark, small_dir)
    full_pdf = with_label(load_observations(small_dir))
    sample_pdf = sample_df.toPandas()
    assert len(sample_pdf) == len(sample_pdf.drop_duplicates().merge(full_pdf))
    assert sample_pdf.label.sum() == full_pdf.label.sum()
    sampling_rate = full_pdf.label.sum() / (full_pdf.label == 0).sum()
    for key in ["label", "station_id", "local_date"]:
        expected = full_pdf[full_pdf.label == 0].groupby(key).size() * sampling_rate
        deviation = expected.sub(
            sample_pdf[sample_pdf.label == 0].groupby(key).size(), fill_value=0
        ).abs()
        assert (deviation < 5 * expected**0.5 + 3).all()

    repartitioned_df = (
        labelled(Dataset(spark, small_dir).observations())
        .select(*sample_df.columns)
        .repartition(3, "city")
    )
    assert_same_rows(sampling.downsample_negatives(repartitioned_df, 42), sample_df)
    assert to_sorted_rows(
        sampling.downsample_negatives(repartitioned_df, 43)
    ) != to_sorted_rows(sample_df)


def test_downsampling_keeps_all_rows_when_positives_are_the_majority(spark, tiny_dir):
    df = labelled(Dataset(spark, tiny_dir).observations()).withColumn(
        "label", 1 - col("label")
    )
    assert sampling.downsample_negatives(df, 1).count() == df.count()
