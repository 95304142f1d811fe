"""Asset condition features: sensor deviations from each asset's historical baseline.

Assets differ in size, so every feature is relative to the asset's own baseline. Baselines only use earlier
readings, so the same features work for training and for assets first seen after training.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, exp, lit, log, pmod, unix_seconds, when

from wellwarden import schemas
from wellwarden.functions import times
from wellwarden.functions.numbers import clamp, finite, or_zero, weighted_mean
from wellwarden.operators import kpis

_LATE_DECAY_SECONDS = 3 * times.HOUR


def scaled_sensor_levels() -> dict[str, Column]:
    """Return the three condition sensors, scaled so that a change of 0.1 is about 10% of a typical value."""
    return {
        "heat": finite(col("temperature_c") / 100),
        "shake": finite(log("vibration_mm_s")),
        "pressure": finite(log("pressure_kpa")),
    }


def departure_features(deviation: Column, limits: tuple[float, ...]) -> list[Column]:
    """Split a deviation into positive and negative parts, each clipped at every limit.

    The limits act as knots for a piecewise-linear fit and cap the effect of spikes.
    """
    filled_deviation = or_zero(deviation)
    return [
        clamp(filled_deviation, *bounds)
        for limit in limits
        for bounds in ((0.0, limit), (-limit, 0.0))
    ]


def daily_condition(readings: DataFrame) -> DataFrame:
    """Aggregate sensor levels while running for each asset-day with a reading.

    ``late_*`` is the mean weighted towards the end of the day; ``usual_*`` is the average of all prior daily means.
    """
    running_levels = {
        name: when(col("status") == schemas.RUNNING, level)
        for name, level in scaled_sensor_levels().items()
    }
    weight = exp(pmod(unix_seconds("event_ts"), lit(times.DAY)) / _LATE_DECAY_SECONDS)
    daily_levels = kpis.group_by_asset_day(
        readings.withColumns({**running_levels, "weight": weight})
    ).agg(
        *(avg(name).alias(name) for name in running_levels),
        *(
            weighted_mean(col(name), col("weight")).alias(f"late_{name}")
            for name in running_levels
        ),
    )
    prior_days_window = (
        Window.partitionBy("asset_id")
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_levels.withColumns(
        {f"usual_{name}": avg(name).over(prior_days_window) for name in running_levels}
    ).drop(*running_levels)
