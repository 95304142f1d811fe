"""Per-asset multivariate anomaly detection on temperature, vibration and pressure readings."""

import operator
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_samp, stddev_samp, try_divide

from wellwarden import schemas
from wellwarden.functions.numbers import finite, varies
from wellwarden.operators import cleaning
from wellwarden.operators.hot_keys import join_per_key

# The 99.9th percentile of the chi-squared distribution with three degrees of freedom.
ANOMALY_SCORE = 16.27

_MIN_DETERMINANT = 1e-6


def anomaly_scores(
    readings: DataFrame, cutoff: datetime, min_samples: int = 30
) -> DataFrame:
    """Score running readings at or after ``cutoff`` by squared Mahalanobis distance from the asset's pre-cutoff data.

    The score is null for assets with insufficient history, a constant sensor, or collinear sensors.
    """
    x, y, z = sensors = schemas.CONDITION_SENSORS
    complete_readings = (
        cleaning.filter_running(readings)
        .select(*schemas.READING_KEY, *sensors)
        .dropna()
    )
    pairs = {"xy": (x, y), "xz": (x, z), "yz": (y, z)}
    models = (
        complete_readings.filter(col("event_ts") < cutoff)
        .groupBy("asset_id")
        .agg(
            reduce(
                operator.and_, map(varies, sensors), count("*") >= min_samples
            ).alias("usable"),
            *(avg(name).alias(f"mean_{name}") for name in sensors),
            *(stddev_samp(name).alias(f"spread_{name}") for name in sensors),
            *(
                try_divide(covar_samp(a, b), stddev_samp(a) * stddev_samp(b)).alias(
                    name
                )
                for name, (a, b) in pairs.items()
            ),
        )
    )
    xy, xz, yz = map(col, pairs)
    determinant = 1 + 2 * xy * xz * yz - xy * xy - xz * xz - yz * yz
    models = models.filter(col("usable") & (finite(determinant) > _MIN_DETERMINANT))

    # Invert the 3 x 3 correlation matrix in closed form: cofactors divided by the determinant.
    a, b, c = (
        (col(name) - col(f"mean_{name}")) / col(f"spread_{name}") for name in sensors
    )
    squared_terms = (
        (1 - yz * yz) * a * a + (1 - xz * xz) * b * b + (1 - xy * xy) * c * c
    )
    cross_terms = (
        (xz * yz - xy) * a * b + (xy * yz - xz) * a * c + (xy * xz - yz) * b * c
    )
    joined = join_per_key(
        complete_readings.filter(col("event_ts") >= cutoff), models, "asset_id", "left"
    )
    scores = joined.select(
        *schemas.READING_KEY,
        ((squared_terms + 2 * cross_terms) / determinant).alias("score"),
    )
    return scores.withColumn("anomalous", col("score") > ANOMALY_SCORE)
