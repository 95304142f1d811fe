"""Model queries that train on the dataset's earlier weeks and return predictions and actuals for the later weeks."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wellwarden.models import (
    anomalies,
    diagnosis,
    failure_risk,
    flow,
    regimes,
    repair_time,
)
from wellwarden.queries.inputs import NOW, Inputs
from wellwarden.queries.staging import StagingLake

TRAINING_END = datetime(2025, 4, 1, tzinfo=UTC)
FORECAST_START = datetime(2025, 4, 10, tzinfo=UTC)


def failure_risk_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    cutoff: datetime = TRAINING_END,
    model_path: str | None = None,
) -> DataFrame:
    """Train, save and reload the risk model, then predict next-day failure probability per asset and day."""
    lake = StagingLake(spark, data_dir)
    daily_features = failure_risk.asset_days(
        lake.data.readings(now), lake.data.failure_log()
    )
    model_path = model_path or lake.output
    failure_risk.train_risk_model(daily_features, cutoff, model_path)
    return failure_risk.score_risk(daily_features, cutoff, model_path)


def remaining_useful_life(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    cutoff: datetime = TRAINING_END,
) -> DataFrame:
    """Predict the hours until each asset's next failure, as of the end of each day."""
    inputs = Inputs(spark, data_dir)
    return failure_risk.remaining_life(
        failure_risk.asset_days(inputs.readings(now), inputs.failure_log()), cutoff
    )


def failure_type_diagnosis(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    cutoff: datetime = TRAINING_END,
) -> DataFrame:
    """Predict the type of each new failure from the preceding sensor readings."""
    inputs = Inputs(spark, data_dir)
    return diagnosis.predict_failure_types(
        diagnosis.build_failure_features(inputs.readings(now), inputs.failure_log()),
        cutoff,
    )


def repair_duration_estimate(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_END
) -> DataFrame:
    """Predict each new work order's downtime from the features available when it is opened."""
    return repair_time.estimate_durations(Inputs(spark, data_dir).orders(), cutoff)


def virtual_flow_meter(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    cutoff: datetime = TRAINING_END,
) -> DataFrame:
    """Estimate the production rate from the other sensors, as a fallback for a missing or unreliable meter."""
    return flow.virtual_flow_meter(Inputs(spark, data_dir).readings(now), cutoff)


def production_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    start: datetime = FORECAST_START,
) -> DataFrame:
    """Forecast each asset's daily mean production rate over a one-week horizon."""
    return flow.forecast_rates(Inputs(spark, data_dir).readings(now), start)


def operating_regimes(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    centres_path: str | None = None,
) -> DataFrame:
    """Cluster the fleet's readings into six operating regimes using the four sensor values."""
    lake = StagingLake(spark, data_dir)
    return regimes.operating_regimes(
        lake.data.readings(now), centres_path or lake.output
    )


def multivariate_anomaly_score(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    cutoff: datetime = TRAINING_END,
) -> DataFrame:
    """Score each new RUNNING reading by its deviation from the asset's multivariate sensor baseline."""
    return anomalies.anomaly_scores(Inputs(spark, data_dir).readings(now), cutoff)
