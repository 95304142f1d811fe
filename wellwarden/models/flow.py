"""Production rate forecasting, and virtual flow metering for meter outages."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_add,
    datediff,
    greatest,
    isnotnull,
    lit,
    max_by,
    posexplode,
    try_divide,
    when,
)

from wellwarden import schemas
from wellwarden.analytics.production import RATE, daily_rates
from wellwarden.functions import times
from wellwarden.functions.numbers import (
    clamp,
    finite,
    is_finite,
    or_zero,
    weighted_mean,
)
from wellwarden.models import condition
from wellwarden.operators import cleaning
from wellwarden.operators.hot_keys import join_per_key
from wellwarden.sources.scratch import materialize

_DEPARTURE_LIMITS = (0.04, 0.1, 0.2)


def _decay_weight(age_days: Column, half_life_days: float) -> Column:
    return F.pow(0.5, age_days / half_life_days)


def forecast_rates(
    readings: DataFrame, start: datetime, days: int = 7, half_life_days: float = 3
) -> DataFrame:
    """Forecast each asset's daily mean rate for ``days`` days from ``start``, with its last known and actual rates.

    Daily production fluctuates around a level that shifts occasionally. The forecast is that level, estimated as
    an exponentially weighted mean of earlier days.
    """
    day_offset = datediff("event_date", times.to_utc_date(lit(start)))
    rate = col("rate")
    level = weighted_mean(
        when(day_offset < 0, finite(rate)), _decay_weight(-day_offset, half_life_days)
    )
    asset_forecasts = (
        daily_rates(readings)
        .groupBy("asset_id")
        .agg(
            greatest(finite(level), lit(0.0)).alias("forecast_rate"),
            array(*(F.max(when(day_offset == day, rate)) for day in range(days))).alias(
                "actual_rates"
            ),
            max_by(rate, when(day_offset < 0, day_offset)).alias("last_rate"),
        )
    )
    daily_df = asset_forecasts.filter(isnotnull("last_rate")).select(
        "*", posexplode("actual_rates").alias("day", "actual_rate")
    )
    forecast_date = date_add(times.to_utc_date(lit(start)), "day")
    return daily_df.select(
        "asset_id",
        forecast_date.alias("forecast_date"),
        "forecast_rate",
        "actual_rate",
        "last_rate",
    )


def virtual_flow_meter(
    readings: DataFrame, cutoff: datetime, half_life_days: float = 2
) -> DataFrame:
    """Estimate the production rate from the other sensors for each running reading at or after the cutoff.

    The rate is modelled as asset capacity times load. One fleet-wide load model is fitted on hourly sensor means so
    that no asset dominates. Each asset's capacity is then calibrated with more weight on its recent hours.
    """
    sensor_cols = list(condition.scaled_sensor_levels())
    running_df = (
        cleaning.filter_running(readings)
        .withColumns(condition.scaled_sensor_levels())
        .select(*schemas.READING_KEY, RATE, *sensor_cols)
    )
    asset_window = Window.partitionBy("asset_id")
    hourly_df = materialize(
        running_df.filter((col("event_ts") < cutoff) & isnotnull(RATE))
        .groupBy(
            "asset_id", times.time_bucket_index("event_ts", times.HOUR).alias("hour")
        )
        .agg(
            avg(finite(col(RATE))).alias("rate"),
            *(avg(name).alias(name) for name in sensor_cols),
        )
        .withColumns(
            {
                f"usual_{name}": avg(name).over(asset_window)
                for name in ["rate", *sensor_cols]
            }
        )
    )
    load = _fit_load_model(hourly_df, sensor_cols)

    weight = _decay_weight(
        (times.time_bucket_index(lit(cutoff), times.HOUR) - col("hour")) / 24,
        half_life_days,
    )
    asset_params = hourly_df.groupBy("asset_id").agg(
        try_divide(F.sum(weight * col("rate")), F.sum(weight * load)).alias("capacity"),
        *(F.max(f"usual_{name}").alias(f"usual_{name}") for name in sensor_cols),
    )
    return join_per_key(
        running_df.filter(col("event_ts") >= cutoff), asset_params, "asset_id"
    ).select(
        *schemas.READING_KEY,
        col(RATE).alias("measured_rate"),
        or_zero(finite(col("capacity") * load)).alias("estimated_rate"),
    )


def _fit_load_model(hourly_df: DataFrame, sensor_cols: list[str]) -> Column:
    """Regress the rate relative to the asset's mean on sensor deviations and return the fitted expression."""
    deviations = [col(name) - col(f"usual_{name}") for name in sensor_cols]
    features = [
        feature
        for deviation in deviations
        for feature in condition.departure_features(deviation, _DEPARTURE_LIMITS)
    ]
    relative_rate = try_divide("rate", "usual_rate")
    train_df = hourly_df.filter(is_finite(relative_rate)).select(
        array_to_vector(array(*features)).alias("features"),
        clamp(relative_rate, 0.0, 3.0).alias("label"),
    )
    if train_df.isEmpty():
        return lit(1.0)
    model = LinearRegression(regParam=1e-4, solver="normal").fit(train_df)
    terms = [
        float(coefficient) * feature
        for coefficient, feature in zip(model.coefficients, features)
    ]
    return sum(terms, lit(model.intercept))
