"""Next-day failure risk and remaining useful life models, predicted as of the end of each day.

Both models train on one row per asset-day, so assets with more readings do not get more weight.
"""

import sys
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    date_add,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    unix_date,
)

from wellwarden import schemas
from wellwarden.functions import times
from wellwarden.models import condition
from wellwarden.operators import kpis
from wellwarden.session import create_local_df
from wellwarden.sources.scratch import materialize

_HISTORY_DAYS = 28
_DEPARTURE_LIMITS = (0.1, 0.4)
_FEATURE_COUNT = 2 + 3 * 2 * len(_DEPARTURE_LIMITS)


def asset_days(readings: DataFrame, failures: DataFrame) -> DataFrame:
    """Build ``features`` as of ``day_end`` and the subsequent ``next_failure_ts`` for each asset-day with readings."""
    failure_days = kpis.group_by_asset_day(failures, "failure_ts").agg(
        F.min("failure_ts").alias("first_failure_ts")
    )
    daily_df = (
        condition.daily_condition(readings)
        .withColumn("reported", lit(True))
        .join(failure_days, schemas.KPI_KEY, "full")
    )

    asset_window = Window.partitionBy("asset_id")
    trailing_window = asset_window.orderBy(unix_date("event_date")).rangeBetween(
        1 - _HISTORY_DAYS, 0
    )
    future_window = asset_window.orderBy(desc("event_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Smooth the rate with a prior of one failure day in ten, the baseline for an asset with no history.
    failure_rate = (count("first_failure_ts").over(trailing_window) + 1) / (
        count("*").over(trailing_window) + 10
    )
    features = [log(10 * failure_rate), isnotnull("first_failure_ts").cast("double")]
    for name in condition.scaled_sensor_levels():
        features += condition.departure_features(
            col(f"late_{name}") - col(f"usual_{name}"), _DEPARTURE_LIMITS
        )

    features_df = daily_df.select(
        *schemas.KPI_KEY,
        "reported",
        times.start_of_day(date_add("event_date", 1)).alias("day_end"),
        array(*features).alias("features"),
        F.min("first_failure_ts").over(future_window).alias("next_failure_ts"),
    )
    return materialize(features_df.filter("reported").drop("reported")).withColumn(
        "features", array_to_vector("features")
    )


def _with_prior(train_df: DataFrame, *labels: float) -> DataFrame:
    """Add a synthetic baseline row per label so that a model can be fitted on sparse or single-class data."""
    baseline_features = array_to_vector(array_repeat(lit(0.0), _FEATURE_COUNT)).alias(
        "features"
    )
    prior_df = create_local_df(
        train_df.sparkSession,
        [[label] for label in labels],
        schemas.build_schema(label=schemas.DOUBLE),
    )
    return train_df.unionByName(
        prior_df.select(baseline_features, "label"), allowMissingColumns=True
    )


def _fails_next_day() -> Column:
    return coalesce(
        times.elapsed("day_end", "next_failure_ts", times.DAY) < 1, lit(False)
    )


def train_risk_model(features_df: DataFrame, cutoff: datetime, model_path: str) -> None:
    """Fit a logistic model of next-day failure on labels known by the cutoff and save it to a new directory."""
    history_df = features_df.filter(times.add_seconds("day_end", times.DAY) <= cutoff)
    train_df = _with_prior(
        history_df.select("features", _fails_next_day().cast("double").alias("label")),
        0.0,
        1.0,
    )
    LogisticRegression(regParam=0.003, maxIter=25, tol=1e-4).fit(train_df).save(
        model_path
    )


def score_risk(features_df: DataFrame, cutoff: datetime, model_path: str) -> DataFrame:
    """Return the saved model's next-day failure ``risk`` and the actual outcome for each day from the cutoff on."""
    scored_df = LogisticRegressionModel.load(model_path).transform(
        features_df.filter(col("day_end") > cutoff)
    )
    risk = vector_to_array(col("probability"))[1]
    return scored_df.select(
        *schemas.KPI_KEY, risk.alias("risk"), _fails_next_day().alias("failed_next_day")
    )


def remaining_life(features_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the predicted median and actual hours to the next failure for each day from the cutoff on.

    Uses a Weibull survival regression. Training rows with no next failure before the cutoff are right-censored at
    the cutoff to avoid leakage; dropping them would underestimate the lifetime of healthy assets. Predictions that
    overflow are capped at the largest finite float.
    """
    is_observed = coalesce(col("next_failure_ts") < cutoff, lit(False))
    survival_hours = times.elapsed(
        "day_end", least("next_failure_ts", lit(cutoff)), times.HOUR
    )
    # The model takes the log of the label, so floor it at one minute to handle failures at exactly midnight.
    train_df = features_df.filter(col("day_end") < cutoff).select(
        "features",
        greatest(survival_hours, lit(1 / 60)).alias("label"),
        is_observed.cast("double").alias("observed"),
    )
    regression = AFTSurvivalRegression(
        censorCol="observed",
        quantileProbabilities=[0.5],
        quantilesCol="median",
        maxIter=25,
        tol=1e-4,
    )
    model = regression.fit(
        _with_prior(train_df, 24.0, 24.0 * _HISTORY_DAYS).fillna({"observed": 1.0})
    )
    return model.transform(features_df.filter(col("day_end") > cutoff)).select(
        *schemas.KPI_KEY,
        least(vector_to_array(col("median"))[0], lit(sys.float_info.max)).alias(
            "predicted_hours"
        ),
        times.elapsed("day_end", "next_failure_ts", times.HOUR).alias("actual_hours"),
    )
