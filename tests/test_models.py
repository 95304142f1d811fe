"""Tests that the models beat simple baselines on held-out weeks, avoid data leakage, and handle low-quality data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tests.comparison import (
    assert_rows_equal,
    max_partition_share,
    collect_rows,
    run_sql,
)
from tests.made_up import FAILURES_SCHEMA, ORDERS_SCHEMA, READINGS_SCHEMA, at, table
from wellwarden import schemas
from wellwarden.models import (
    anomalies,
    diagnosis,
    failure_risk,
    flow,
    regimes,
    repair_time,
)
from wellwarden.queries import predictions
from wellwarden.queries.inputs import NOW, Inputs
from wellwarden.queries.layers_sql import (
    FAILURE_LOG_SQL,
    FAILURES_SQL,
    ORDERS_SQL,
    READINGS_SQL,
    elapsed_sql,
)

CUTOFF = predictions.TRAINING_END
RATE = "production_rate_bbl_hr"

NEXT_FAILURE_SQL = f"""
    SELECT d.asset_id, event_date, {elapsed_sql("event_date + INTERVAL 1 DAY", "min(failure_ts)", 3600)} AS actual_hours
    FROM (SELECT DISTINCT asset_id, event_ts::DATE AS event_date FROM ({READINGS_SQL}) WHERE event_ts >= '2025-04-01') d
    LEFT JOIN ({FAILURES_SQL}) f ON f.asset_id = d.asset_id AND failure_ts >= event_date + 1
    GROUP BY d.asset_id, event_date"""
RUNNING_SQL = f"FROM ({READINGS_SQL}) WHERE status = 'RUNNING'"
TYPED_FAILURES_SQL = f"""
    SELECT asset_id, failure_ts, min(failure_type) AS logged_type FROM ({FAILURE_LOG_SQL})
    WHERE asset_id IS NOT NULL AND failure_ts IS NOT NULL GROUP BY ALL"""

# Model name -> (prediction column, validity check, reference SQL for the remaining columns).
MODELS = {
    "failure_risk_forecast": (
        "risk",
        lambda risk: risk.between(0, 1),
        f"SELECT asset_id, event_date, coalesce(actual_hours < 24, false) FROM ({NEXT_FAILURE_SQL})",
    ),
    "remaining_useful_life": (
        "predicted_hours",
        lambda hours: np.isfinite(hours) & (hours >= 0),
        NEXT_FAILURE_SQL,
    ),
    "failure_type_diagnosis": (
        "predicted_type",
        pd.notna,
        f"""FROM ({TYPED_FAILURES_SQL}) f WHERE failure_ts >= '2025-04-01' AND EXISTS (
                FROM ({RUNNING_SQL}) r
                WHERE r.asset_id = f.asset_id AND event_ts < failure_ts AND event_ts >= failure_ts - INTERVAL 1 DAY)""",
    ),
    "repair_duration_estimate": (
        "predicted_minutes",
        lambda minutes: np.isfinite(minutes) & (minutes > 0),
        f"SELECT * EXCLUDE (end_ts) FROM ({ORDERS_SQL}) WHERE start_ts >= '2025-04-01'",
    ),
    "virtual_flow_meter": (
        "estimated_rate",
        np.isfinite,
        f"""SELECT asset_id, event_ts, {RATE} {RUNNING_SQL} QUALIFY event_ts >= '2025-04-01'
            AND count({RATE}) FILTER (event_ts < '2025-04-01') OVER (PARTITION BY asset_id) > 0""",
    ),
    "production_forecast": (
        "forecast_rate",
        lambda rate: np.isfinite(rate) & (rate >= 0),
        f"""WITH days AS (SELECT asset_id, event_ts::DATE AS day, avg({RATE}) AS rate FROM ({READINGS_SQL})
                          WHERE {RATE} IS NOT NULL GROUP BY ALL),
            known AS (SELECT asset_id, arg_max(rate, day) AS last_rate FROM days WHERE day < '2025-04-10' GROUP BY ALL)
            SELECT asset_id, day, rate, last_rate
            FROM (SELECT *, DATE '2025-04-10' + unnest(range(7))::INT AS day FROM known)
            LEFT JOIN days USING (asset_id, day)""",
    ),
    "operating_regimes": (
        "regime",
        lambda regime: regime.between(0, 5),
        f"SELECT asset_id, event_ts FROM ({READINGS_SQL}) WHERE {' + '.join(schemas.SENSORS)} IS NOT NULL",
    ),
}


def to_pandas(df):
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def relative_mae(actual, predicted, baseline):
    return (predicted - actual).abs().mean() / (baseline - actual).abs().mean()


@pytest.fixture(scope="module")
def large_fleet(data_root):
    return str(data_root / "sf0.1")


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
@pytest.mark.parametrize("name", MODELS)
def test_model_returns_expected_rows_with_valid_predictions(
    spark, request, name, dataset
):
    data_dir = request.getfixturevalue(dataset)
    prediction_col, is_valid, reference_sql = MODELS[name]
    result = getattr(predictions, name)(spark, data_dir)
    assert_rows_equal(
        result.drop(prediction_col), run_sql(reference_sql, data_dir).fetchall()
    )
    assert is_valid(result.toArrow()[prediction_col].to_pandas()).all()


def test_failure_risk_meets_minimum_auc(spark, large_fleet):
    scores = to_pandas(predictions.failure_risk_forecast(spark, large_fleet))
    failed = scores.failed_next_day
    auc = (scores.risk.rank()[failed].mean() - (failed.sum() + 1) / 2) / (~failed).sum()
    assert auc >= 0.68


def test_remaining_life_correlates_with_actual_hours(spark, large_fleet):
    estimates = to_pandas(
        predictions.remaining_useful_life(spark, large_fleet)
    ).dropna()
    assert estimates.predicted_hours.rank().corr(estimates.actual_hours.rank()) >= 0.25


def test_diagnosis_beats_majority_class_baseline(spark, large_fleet):
    failures = to_pandas(
        predictions.failure_type_diagnosis(spark, large_fleet)
    ).dropna()
    baseline_sql = f"SELECT mode(logged_type) FROM ({TYPED_FAILURES_SQL}) WHERE failure_ts < '2025-04-01'"
    baseline_accuracy = (
        failures.logged_type == run_sql(baseline_sql, large_fleet).fetchone()[0]
    ).mean()
    assert (
        failures.logged_type == failures.predicted_type
    ).mean() >= baseline_accuracy + 0.2


def test_repair_estimates_beat_median_baseline(spark, large_fleet):
    orders = to_pandas(predictions.repair_duration_estimate(spark, large_fleet)).query(
        "downtime_minutes > 0"
    )
    baseline_sql = f"SELECT median(downtime_minutes) FROM ({ORDERS_SQL}) WHERE start_ts < '2025-04-01' AND downtime_minutes > 0"
    median = run_sql(baseline_sql, large_fleet).fetchone()[0]
    assert (
        relative_mae(orders.downtime_minutes, orders.predicted_minutes, median) <= 0.75
    )


def test_flow_meter_beats_per_asset_mean_baseline(spark, fleet):
    readings = to_pandas(predictions.virtual_flow_meter(spark, fleet))
    means = run_sql(
        f"SELECT asset_id, avg({RATE}) {RUNNING_SQL} AND event_ts < '2025-04-01' GROUP BY ALL",
        fleet,
    )
    baseline = readings.asset_id.map(dict(means.fetchall()))
    assert (
        relative_mae(readings.measured_rate, readings.estimated_rate, baseline) <= 0.9
    )


def test_forecast_beats_last_rate_baseline(spark, large_fleet):
    forecast = to_pandas(predictions.production_forecast(spark, large_fleet))
    assert (
        relative_mae(forecast.actual_rate, forecast.forecast_rate, forecast.last_rate)
        <= 0.95
    )


@pytest.mark.parametrize(
    ("scale", "outliers"), [("sf0.01", []), ("sf0.1", []), ("sf0.01", [1e9])]
)
def test_regimes_are_compact_and_centroids_are_stored_in_sensor_units(
    spark, data_root, tmp_path, scale, outliers
):
    outliers_df = table(
        spark,
        READINGS_SCHEMA,
        [("outlier", at("21"), *[value] * 4) for value in outliers],
    )
    readings = Inputs(spark, str(data_root / scale)).readings(NOW).union(outliers_df)
    rows = to_pandas(
        regimes.operating_regimes(readings, str(tmp_path / "centres")).join(
            readings, schemas.READING_KEY
        )
    )
    features = rows[schemas.SENSORS]
    scaled = (features - features.mean()) / features.std(ddof=0)
    cluster_means = scaled.groupby(rows.regime).mean()
    assert list(cluster_means.index) == list(range(6))

    squared_distances = (
        (scaled.to_numpy()[:, None] - cluster_means.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == rows.regime).mean() >= 0.98
    assert (
        squared_distances[rows.index, rows.regime].sum()
        <= 0.42 * (scaled.to_numpy() ** 2).sum()
    )
    centroids = (
        to_pandas(spark.read.parquet(str(tmp_path / "centres")))
        .set_index("regime")
        .sort_index()
    )
    assert np.allclose(
        (centroids - features.mean()) / features.std(ddof=0), cluster_means, atol=0.05
    )


@pytest.mark.parametrize("distinct", [1, 2, 6])
def test_up_to_k_distinct_points_get_separate_regimes(spark, tmp_path, distinct):
    temperatures = [0.0] * 50 + [10.0**power for power in range(distinct - 1)]
    readings = table(
        spark,
        READINGS_SCHEMA,
        [(str(temp), at("21"), temp, 3.0, 900.0, 50.0) for temp in temperatures],
    )
    assignments = set(
        collect_rows(
            regimes.operating_regimes(readings, str(tmp_path / "centres")).drop(
                "event_ts"
            )
        )
    )
    assert len(assignments) == len({regime for _, regime in assignments}) == distinct


def test_regimes_are_fitted_on_all_points_with_bounded_partition_size(
    spark, tmp_path, monkeypatch
):
    fit_inputs = []

    class SpyKMeans(regimes.KMeans):
        def fit(self, points):
            fit_inputs.append(points)
            return super().fit(points)

    monkeypatch.setattr(regimes, "KMeans", SpyKMeans)
    monkeypatch.setattr(regimes, "_POINTS_PER_TASK", 20, raising=False)
    num_points = 30 * spark.sparkContext.defaultParallelism
    rows = [
        (str(i % 6), at("21"), i % 6 + i / num_points / 1000, 3.0, 900.0, 50.0)
        for i in range(num_points)
    ]
    result = regimes.operating_regimes(
        table(spark, READINGS_SCHEMA, rows * 2), str(tmp_path / "centres")
    )
    assignments = set(collect_rows(result.drop("event_ts")))
    assert len(assignments) == len({regime for _, regime in assignments}) == 6
    assert len(fit_inputs) == 3
    for points in fit_inputs:
        assert_rows_equal(
            points.agg(count("*"), F.sum("weight")), [(num_points, 2 * num_points)]
        )
        assert max_partition_share(points) <= 20 / num_points


def test_anomaly_scores_are_squared_mahalanobis_distances(spark):
    rng = np.random.default_rng(5)
    samples = rng.normal(size=(60, 3)) @ [[5, 0.1, 40], [0, 0.2, 10], [0, 0, 30]] + [
        70,
        3,
        900,
    ]
    history = {
        "usual": samples,
        "just enough": samples[:30],
        "too new": samples[:29],
        "constant sensor": samples * [1, 0, 1] + [0, 0.1, 0],
        "twin sensors": samples[:, [0, 0, 2]] * [1, 0.1, 1],
        "unseen": samples[:0],
    }
    holdout = {
        CUTOFF: np.array([71.0, 3.1, 905.0]),
        CUTOFF + timedelta(hours=1): np.array([80.0, 3.0, 780.0]),
    }
    train_ts = CUTOFF - timedelta(microseconds=1)
    readings = [
        (asset, train_ts, *point.tolist(), None, "RUNNING")
        for asset in history
        for point in history[asset]
    ]
    readings += [
        (asset, ts, *holdout[ts].tolist(), None, "RUNNING")
        for asset in history
        for ts in holdout
    ]
    readings += [("usual", train_ts, 500.0, 9.0, 1.0, None, "DOWN")]
    readings += [("usual", at("09"), 70.0, None, 1.0, 1.0, "RUNNING")]

    def compute_expected(asset, point):
        if asset not in ("usual", "just enough"):
            return None, None
        deviation = point - history[asset].mean(axis=0)
        score = float(deviation @ np.linalg.solve(np.cov(history[asset].T), deviation))
        return score, score > 16.27

    scores = anomalies.anomaly_scores(table(spark, READINGS_SCHEMA, readings), CUTOFF)
    assert_rows_equal(
        scores,
        [
            (asset, ts, *compute_expected(asset, holdout[ts]))
            for asset in history
            for ts in holdout
        ],
    )


def test_daily_predictions_do_not_depend_on_future_data(spark, awkward, tmp_path):
    def predict_as_of(end_ts):
        inputs = Inputs(spark, awkward)
        readings = inputs.readings(NOW).where(col("event_ts") < end_ts)
        asset_days = failure_risk.asset_days(
            readings, inputs.failure_log().where(col("failure_ts") < end_ts)
        )
        model_path = str(tmp_path / f"until-{end_ts.day}")
        failure_risk.train_risk_model(asset_days, CUTOFF, model_path)
        risk = failure_risk.score_risk(asset_days, CUTOFF, model_path)
        joined = risk.join(
            failure_risk.remaining_life(asset_days, CUTOFF), schemas.KPI_KEY
        )
        return joined.where(col("event_date") == CUTOFF.date()).select(
            "asset_id", "risk", "predicted_hours"
        )

    assert_rows_equal(
        predict_as_of(at("02")), collect_rows(predict_as_of(NOW)), tolerance=1e-6
    )


def test_predictions_have_no_target_leakage(spark, awkward):
    def mask_labels(df, label_col, ts_col):
        return df.withColumn(label_col, when(col(ts_col) < CUTOFF, col(label_col)))

    def run_models(readings, orders, log):
        return [
            flow.virtual_flow_meter(readings, CUTOFF).drop("measured_rate"),
            flow.forecast_rates(readings, CUTOFF).drop("actual_rate"),
            repair_time.estimate_durations(orders, CUTOFF).drop("downtime_minutes"),
            diagnosis.predict_failure_types(
                diagnosis.build_failure_features(readings, log), CUTOFF
            ).drop("logged_type"),
        ]

    inputs = Inputs(spark, awkward)
    readings = inputs.readings(NOW)
    orders = inputs.orders().drop("end_ts")
    log = inputs.failure_log()
    masked_results = run_models(
        mask_labels(readings, RATE, "event_ts"),
        mask_labels(orders, "downtime_minutes", "start_ts"),
        mask_labels(log, "failure_type", "failure_ts"),
    )
    for without_labels, with_labels in zip(
        masked_results, run_models(readings, orders, log)
    ):
        assert_rows_equal(without_labels, collect_rows(with_labels), tolerance=1e-6)


def test_models_handle_empty_training_data(spark, tmp_path):
    readings = table(
        spark, READINGS_SCHEMA, [("P", at("21"), None, None, None, None, "RUNNING")]
    )
    log = table(
        spark,
        f"{FAILURES_SCHEMA}, failure_type string",
        [("P", at("21 06:00"), "SEAL")],
    )
    orders = table(
        spark, ORDERS_SCHEMA, [("J1", "P", at("21 07:00"), None, "RESEAL", 30.0)]
    )
    asset_days = failure_risk.asset_days(readings, log)
    failure_risk.train_risk_model(asset_days, CUTOFF, str(tmp_path / "model"))

    assert failure_risk.score_risk(
        asset_days, CUTOFF, str(tmp_path / "model")
    ).first().risk == pytest.approx(0.5)
    assert failure_risk.remaining_life(asset_days, CUTOFF).first().predicted_hours > 0
    assert (
        diagnosis.predict_failure_types(
            diagnosis.build_failure_features(readings, log), CUTOFF
        )
        .first()
        .predicted_type
        is None
    )
    assert (
        repair_time.estimate_durations(orders, CUTOFF).first().predicted_minutes is None
    )
