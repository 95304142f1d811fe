"""Time-series analysis of the failure log: intervals, bursts, survival, Weibull fits, response times and precursors.

The analyses expect deduplicated failures, so a failure logged twice, or under two types, counts once.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    product,
    sqrt,
    struct,
    try_divide,
    when,
)

from wellwarden.functions import times
from wellwarden.functions.columns import named_struct
from wellwarden.functions.numbers import or_zero, varies
from wellwarden.operators import cleaning, ranking, timeline
from wellwarden.operators.hot_keys import iterate_per_key

FAILURE_KEY = ["asset_id", "failure_ts"]

_ASSET_KEY = ["asset_id"]
_SHAPE_TOLERANCE = 1e-11


def deduplicate_failures(failure_log: DataFrame) -> DataFrame:
    """Return one row per asset and timestamp from a parsed failure log, dropping null keys."""
    return (
        cleaning.drop_null_keys(failure_log, "failure_ts")
        .select(FAILURE_KEY)
        .distinct()
    )


def failures_with_type(failure_log: DataFrame) -> DataFrame:
    """Return distinct failures with their ``failure_type``, taking the minimum if several were logged."""
    return (
        cleaning.drop_null_keys(failure_log, "failure_ts")
        .groupBy(*FAILURE_KEY)
        .agg(F.min("failure_type").alias("failure_type"))
    )


def _with_time_to_next_failure(failures: DataFrame, unit: int) -> DataFrame:
    with_next_ts = timeline.with_next_time(failures, _ASSET_KEY, "failure_ts")
    return with_next_ts.select(
        *FAILURE_KEY, times.elapsed("failure_ts", "next_ts", unit).alias("gap")
    )


def failure_intervals(failures: DataFrame) -> DataFrame:
    """Summarize the elapsed time between consecutive failures for each asset.

    The exact median is looked up by position after one distributed sort, so no task collects all of an asset's gaps.
    """
    sort_order = [asc("asset_id"), asc_nulls_last("gap"), asc("failure_ts")]
    gaps = ranking.with_global_position(
        _with_time_to_next_failure(failures, times.MINUTE), sort_order
    )
    asset_stats = gaps.groupBy("asset_id").agg(
        count("*").alias("failures"),
        F.min("failure_ts").alias("first_failure_ts"),
        F.max("failure_ts").alias("last_failure_ts"),
        avg("gap").alias("mean_gap_minutes"),
        F.max("gap").alias("longest"),
        (F.min("position") + greatest(count("gap") - 1, lit(0)) / 2).alias("middle"),
    )
    return (
        asset_stats.withColumn(
            "position", explode(array(floor("middle"), ceil("middle")))
        )
        .join(gaps.select("position", "gap"), "position")
        .groupBy(
            "asset_id",
            "failures",
            "first_failure_ts",
            "last_failure_ts",
            "mean_gap_minutes",
        )
        .agg(
            avg("gap").alias("median_gap_minutes"),
            F.max("longest").alias("max_gap_minutes"),
        )
    )


def detect_bursts(
    failures: DataFrame, max_gap_minutes: int = 10, min_failures: int = 3
) -> DataFrame:
    """Sessionize each asset's failures into bursts. Most are repeated alarms from one fault, which distort MTBF."""
    spans = timeline.as_spans(failures, _ASSET_KEY, "failure_ts")
    sessions = timeline.sessions(
        spans, _ASSET_KEY, max_gap_minutes * times.MINUTE
    ).withColumnRenamed("samples", "failures")
    duration_minutes = times.elapsed("first_ts", "last_ts", times.MINUTE)
    return sessions.filter(col("failures") >= min_failures).withColumn(
        "minutes", duration_minutes
    )


def survival_curve(failures: DataFrame, observed_until: datetime) -> DataFrame:
    """Estimate fleet-wide Kaplan-Meier survival by hours since a failure, censoring each asset's last interval."""
    intervals = timeline.with_next_time(
        failures.filter(col("failure_ts") < observed_until), _ASSET_KEY, "failure_ts"
    )
    hours = ceil(
        times.elapsed(
            "failure_ts", coalesce("next_ts", lit(observed_until)), times.HOUR
        )
    )
    event_counts = intervals.groupBy(hours.alias("hours")).agg(
        count("next_ts").alias("failed"), count_if(isnull("next_ts")).alias("censored")
    )
    # Unpartitioned windows are safe here: there is at most one row per hour of history, regardless of fleet size.
    at_risk = F.sum(col("failed") + col("censored")).over(Window.orderBy(desc("hours")))
    survival = product(1 - col("failed") / col("at_risk")).over(Window.orderBy("hours"))
    return event_counts.select(
        "hours", at_risk.alias("at_risk"), "failed", "censored"
    ).withColumn("survival", survival)


def fit_weibull(failures: DataFrame, min_gaps: int = 5) -> DataFrame:
    """The maximum-likelihood Weibull model of each asset's gaps. A shape above 1 means wear-out, below 1 early failure.

    With x the log of a gap over the longest gap, the shape k solves sum(x e^kx) / sum(e^kx) - mean(x) = 1 / k. The
    left side lies within ln(n) / k below -mean(x), which brackets the root for a safeguarded Newton search.
    """
    initial_state = named_struct(
        gaps=F.sum("copies"),
        longest=F.max("value"),
        shape=lit(0.0),
        low=lit(0.0),
        high=lit(math.inf),
        scale_hours=lit(None).cast("double"),
        done=(F.sum("copies") < min_gaps) | ~varies("value"),
    )

    def compute_terms(state: Column, value: Column) -> dict[str, Column]:
        x = log(value / state["longest"])
        weight = exp(state["shape"] * x)
        return {"x": x, "w": weight, "wx": weight * x, "wxx": weight * x * x}

    def update_state(state: Column, sums: Column) -> Column:
        shape = state["shape"]
        neg_mean_x = -sums["x"] / state["gaps"]
        weighted_mean = sums["wx"] / sums["w"]
        inverse_shape = try_divide(lit(1.0), shape)
        residual = weighted_mean + neg_mean_x - inverse_shape
        low = greatest(state["low"], 1 / neg_mean_x, when(residual < 0, shape))
        high = least(
            state["high"],
            (1 + log(state["gaps"])) / neg_mean_x,
            when(residual > 0, shape),
        )
        newton_estimate = shape - residual / (
            sums["wxx"] / sums["w"] - weighted_mean**2 + inverse_shape**2
        )
        next_shape = when(
            newton_estimate.between(low, high), newton_estimate
        ).otherwise(sqrt(low * high))
        return named_struct(
            gaps=state["gaps"],
            longest=state["longest"],
            shape=next_shape,
            low=low,
            high=high,
            scale_hours=state["longest"]
            * F.pow(sums["w"] / state["gaps"], inverse_shape),
            done=F.abs(next_shape - shape) <= _SHAPE_TOLERANCE * next_shape,
        )

    gaps = (
        _with_time_to_next_failure(failures, times.HOUR)
        .select("asset_id", col("gap").alias("value"))
        .dropna()
    )
    fitted = iterate_per_key(
        gaps, "asset_id", initial_state, compute_terms, update_state
    ).filter(isnotnull("state.scale_hours"))
    b10 = col("scale_hours") * F.pow(lit(-math.log(0.9)), 1 / col("shape"))
    return fitted.select(
        "asset_id", "state.gaps", "state.shape", "state.scale_hours"
    ).withColumn("b10_hours", b10)


def compute_repair_response(
    failures: DataFrame, orders: DataFrame, within_hours: int = 24
) -> DataFrame:
    """Match each failure to the asset's next work order and compute the response and restoration times."""
    order_id = col("work_order_id")
    end_ts = col("end_ts")
    tiebreaker = struct(order_id.isNull(), order_id, end_ts.isNull(), end_ts)
    deduplicated_orders = (
        cleaning.drop_null_keys(orders, "start_ts")
        .groupBy("start_ts", "asset_id")
        .agg(F.min(tiebreaker).alias("order"))
        .select("asset_id", "start_ts", "order.work_order_id", "order.end_ts")
    )
    within_seconds = within_hours * times.HOUR
    matched = timeline.as_of_join(
        failures,
        deduplicated_orders,
        _ASSET_KEY,
        "failure_ts",
        "start_ts",
        within_seconds,
        forward=True,
    )
    return matched.select(
        *FAILURE_KEY,
        "work_order_id",
        "start_ts",
        times.elapsed("failure_ts", "start_ts", times.MINUTE).alias("response_minutes"),
        when(
            end_ts >= col("start_ts"), times.elapsed("failure_ts", end_ts, times.MINUTE)
        ).alias("restore_minutes"),
    )


def pre_failure_conditions(
    failures: DataFrame, readings: DataFrame, lookback_hours: int = 24
) -> DataFrame:
    """Aggregate the sensor readings taken while the asset was running in the ``lookback_hours`` before each failure."""
    temperature = col("temperature_c")
    rate = col("production_rate_bbl_hr")
    aggs = {
        "readings": (F.sum, lit(1)),
        "temperatures": (F.sum, temperature.isNotNull().cast("int")),
        "temperature_sum": (F.sum, temperature),
        "rates": (F.sum, rate.isNotNull().cast("int")),
        "rate_sum": (F.sum, rate),
        "max_vibration_mm_s": (F.max, col("vibration_mm_s")),
        "min_pressure_kpa": (F.min, col("pressure_kpa")),
        "last_reading_ts": (F.max, col("event_ts")),
    }
    running = cleaning.filter_running(readings)
    time_range = (-lookback_hours * times.HOUR, 0)
    aggregated = timeline.aggregate_time_ranges(
        failures, running, _ASSET_KEY, "failure_ts", "event_ts", time_range, aggs
    )
    return aggregated.select(
        *FAILURE_KEY,
        or_zero("readings").alias("readings"),
        try_divide("temperature_sum", "temperatures").alias("avg_temperature_c"),
        "max_vibration_mm_s",
        "min_pressure_kpa",
        try_divide("rate_sum", "rates").alias("avg_rate_bbl_hr"),
        "last_reading_ts",
    )


def match_down_readings(
    failures: DataFrame, down_readings: DataFrame, within_hours: int = 2
) -> DataFrame:
    """Return the count and first timestamp of the asset's DOWN readings from each failure to ``within_hours`` later."""
    aggs = {"down_readings": (F.sum, lit(1)), "first_down_ts": (F.min, col("event_ts"))}
    time_range = (0, within_hours * times.HOUR)
    aggregated = timeline.aggregate_time_ranges(
        failures,
        down_readings,
        _ASSET_KEY,
        "failure_ts",
        "event_ts",
        time_range,
        aggs,
        include_end=True,
    )
    return aggregated.withColumn("down_readings", or_zero("down_readings"))
