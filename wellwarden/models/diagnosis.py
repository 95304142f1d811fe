"""Predict a failure's type from the readings and failures that preceded it.

Bearing wear raises vibration, winding faults raise temperature and seal leaks reduce pressure. Power trips have no
leading indicators, and logic faults raise alarms in bursts.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    exp,
    isnotnull,
    lag,
    lit,
    struct,
)

from wellwarden import schemas
from wellwarden.analytics.failures import FAILURE_KEY, failures_with_type
from wellwarden.functions import times
from wellwarden.functions.numbers import or_zero
from wellwarden.models import condition
from wellwarden.operators import cleaning, timeline
from wellwarden.operators.hot_keys import join_per_key
from wellwarden.sources.scratch import materialize

_DEPARTURE_LIMITS = (0.15, 0.5)
_BURST_SECONDS = 30 * times.MINUTE


def build_failure_features(readings: DataFrame, failure_log: DataFrame) -> DataFrame:
    """Return ``logged_type`` and ``features`` for each failure with a running reading in the preceding 24 hours."""
    failures = failures_with_type(failure_log).withColumnRenamed(
        "failure_type", "logged_type"
    )
    failures = timeline.with_preceding(
        failures,
        ["asset_id"],
        "failure_ts",
        lambda window: {"own_previous_ts": lag("failure_ts").over(window)},
    )
    levels = [
        level.alias(name) for name, level in condition.scaled_sensor_levels().items()
    ]
    running_readings = cleaning.filter_running(readings)
    scaled_readings = running_readings.select(*schemas.READING_KEY, *levels)
    with_last_reading = timeline.as_of_join(
        failures,
        scaled_readings,
        ["asset_id"],
        "failure_ts",
        "event_ts",
        times.DAY,
        same_instant=False,
    )
    # Alarm bursts put many failures on one asset-day, which skews this join key.
    asset_day = struct(*schemas.KPI_KEY)
    keyed_failures = materialize(
        cleaning.with_event_date(with_last_reading).withColumn("asset_day", asset_day)
    )
    baselines = (
        condition.daily_condition(running_readings)
        .withColumn("asset_day", asset_day)
        .drop(*schemas.KPI_KEY)
    )
    with_baselines = join_per_key(keyed_failures, baselines, "asset_day")

    features = [_recency("own_previous_ts", _BURST_SECONDS)]
    for name in condition.scaled_sensor_levels():
        features += condition.departure_features(
            col(name) - col(f"usual_{name}"), _DEPARTURE_LIMITS
        )
    failure_features = materialize(
        with_baselines.select(
            *FAILURE_KEY, "logged_type", array(*features).alias("features")
        )
    )
    return failure_features.withColumn("features", array_to_vector("features"))


def _recency(previous_ts_col: str, decay_seconds: int) -> Column:
    return or_zero(exp(-times.elapsed(previous_ts_col, "failure_ts", decay_seconds)))


def predict_failure_types(
    failures: DataFrame, cutoff: datetime, min_share: float = 0.01
) -> DataFrame:
    """Train on failure features before ``cutoff`` and return a ``predicted_type`` for each failure at or after it.

    Logged types include typos and free text, so the classes are limited to the most frequent type and any others
    with at least ``min_share`` of the examples. This also bounds the model size.
    """
    training_failures = failures.filter(
        (col("failure_ts") < cutoff) & isnotnull("logged_type")
    )
    type_counts = (
        training_failures.groupBy("logged_type")
        .count()
        .orderBy(desc("count"), "logged_type")
    )
    top_types = type_counts.limit(int(1 / min_share)).collect()
    n_examples = sum(count for _, count in top_types)
    types = [name for name, count in top_types if count >= min_share * n_examples]

    recent_failures = failures.filter(col("failure_ts") >= cutoff)
    if len(types) > 1:
        labelled = training_failures.withColumn(
            "label", array_position(lit(types), col("logged_type")) - 1
        )
        classifier = LogisticRegression(
            family="multinomial", regParam=0.01, maxIter=25, tol=1e-4
        )
        recent_failures = classifier.fit(labelled.filter(col("label") >= 0)).transform(
            recent_failures
        )
        predicted_type = lit(types)[col("prediction").cast("int")]
    else:
        predicted_type = lit(types[0] if types else None).cast("string")
    return recent_failures.select(
        *FAILURE_KEY, predicted_type.alias("predicted_type"), "logged_type"
    )
