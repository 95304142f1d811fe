"""Backtest alarm limits against historical data before deploying them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    when,
)

from wellwarden import schemas
from wellwarden.functions import times
from wellwarden.functions.columns import named_struct
from wellwarden.operators import cleaning, timeline
from wellwarden.sources.scratch import materialize

CANDIDATE_LIMITS = tuple(quarters / 4 for quarters in range(4, 41))

_ASSET_KEY = ["asset_id"]


def backtest_vibration_limits(
    readings: DataFrame,
    failures: DataFrame,
    limits: Sequence[float] = CANDIDATE_LIMITS,
    warning_hours: int = 24,
) -> DataFrame:
    """Return the counts of alarms, false alarms and detected failures, and the mean lead time, for each limit.

    An alarm is a reading above the limit taken while the asset is running. It detects that asset's distinct failures
    in the next ``warning_hours``, and is a false alarm if there are none. All limits are evaluated in the same two
    passes over the timeline, without generating every reading-failure pair.
    """
    limits, window_seconds = sorted(set(map(float, limits))), warning_hours * times.HOUR
    vibration = col("vibration_mm_s")
    running = materialize(
        cleaning.filter_running(readings)
        .select(*schemas.READING_KEY, vibration)
        .dropna()
    )

    def build_alarm_stats(limit: float) -> Column:
        false_alarms = count_if((vibration > limit) & isnull("failure_ts"))
        return named_struct(
            limit_mm_s=lit(limit),
            alarms=count_if(vibration > limit),
            false_alarms=false_alarms,
        )

    with_next_failure = timeline.as_of_join(
        running,
        failures,
        _ASSET_KEY,
        "event_ts",
        "failure_ts",
        window_seconds,
        True,
        same_instant=False,
    )
    alarm_stats = with_next_failure.agg(
        array(*map(build_alarm_stats, limits)).alias("limits")
    ).select(inline("limits"))

    def build_detection_stats(limit: float, first_alarm_col: str) -> Column:
        return named_struct(
            limit_mm_s=lit(limit),
            watched_failures=count("first_reading"),
            caught_failures=count(first_alarm_col),
            mean_warning_hours=avg(
                times.elapsed(first_alarm_col, "failure_ts", times.HOUR)
            ),
        )

    event_ts = col("event_ts")
    first_alarm_aggs = {
        f"first_alarm_{i}": (F.min, when(vibration > limit, event_ts))
        for i, limit in enumerate(limits)
    }
    aggs = {"first_reading": (F.min, event_ts), **first_alarm_aggs}
    first_alarms = timeline.aggregate_time_ranges(
        failures,
        running,
        _ASSET_KEY,
        "failure_ts",
        "event_ts",
        (-window_seconds, 0),
        aggs,
    )
    detection_stats = first_alarms.agg(
        array(*map(build_detection_stats, limits, first_alarm_aggs)).alias("limits")
    ).select(inline("limits"))
    return alarm_stats.join(detection_stats, "limit_mm_s")
