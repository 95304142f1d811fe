"""Production metrics over time, derived from the rates reported in telemetry."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    least,
    pandas_udf,
    sort_array,
    struct,
    try_divide,
    unix_date,
    unix_micros,
)

from wellwarden import schemas
from wellwarden.functions import measures, times
from wellwarden.operators import cleaning, kpis, timeline

RATE = "production_rate_bbl_hr"


def daily_production(readings: DataFrame, max_hold_hours: int = 6) -> DataFrame:
    """Compute barrels per asset-day, forward-filling each rate until the next for at most ``max_hold_hours``."""
    rates = readings.where(col(RATE) >= 0).select(*schemas.READING_KEY, RATE)
    valid_until = least(
        "next_ts", times.add_seconds("event_ts", max_hold_hours * times.HOUR)
    )
    rate_intervals = timeline.with_next_time(
        rates, ["asset_id"], "event_ts"
    ).withColumn("until", valid_until)

    duration_micros = unix_micros("until") - unix_micros("event_ts")
    covered_hours = F.sum(duration_micros) / (times.HOUR * times.MICROS_PER_SECOND)
    produced_bbl = F.sum(col(RATE) * duration_micros) / (
        times.HOUR * times.MICROS_PER_SECOND
    )
    return (
        timeline.split_at_midnight(rate_intervals, "event_ts", "until")
        .groupBy(*schemas.KPI_KEY)
        .agg(covered_hours.alias("covered_hours"), produced_bbl.alias("produced_bbl"))
        .withColumn("weighted_rate_bbl_hr", col("produced_bbl") / col("covered_hours"))
    )


def daily_rates(readings: DataFrame) -> DataFrame:
    """Compute the mean ``rate`` per asset-day, omitting days with no reported rate."""
    return kpis.group_by_asset_day(readings.where(isnotnull(RATE))).agg(
        avg(RATE).alias("rate")
    )


def compute_effectiveness(
    readings: DataFrame, orders: DataFrame, benchmark_days: int = 30
) -> DataFrame:
    """Compute effectiveness (availability times performance) and slow-running loss per asset-day with a running rate.

    Gold only accounts for losses from downtime. Performance compares the day's mean running rate with the asset's
    highest daily mean in the trailing ``benchmark_days``.
    """
    trailing_window = (
        Window.partitionBy("asset_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - benchmark_days, 0)
    )
    rates = daily_rates(cleaning.filter_running(readings).where(col(RATE) >= 0))
    daily_df = kpis.join_daily(rates, kpis.work_orders_daily(orders)).withColumn(
        "best", F.max("rate").over(trailing_window)
    )

    availability = measures.availability_pct(col("downtime_minutes"))
    performance = try_divide("rate", "best")
    return daily_df.select(
        *schemas.KPI_KEY,
        col("rate").alias("running_rate_bbl_hr"),
        col("best").alias("best_rate_bbl_hr"),
        availability.alias("availability_pct"),
        (performance * 100).alias("performance_pct"),
        (performance * availability).alias("effectiveness_pct"),
        ((col("best") - col("rate")) * 24 * availability / 100).alias(
            "slow_running_loss_bbl"
        ),
    )


def detect_change_points(
    readings: DataFrame, min_days: int = 5, max_cost_ratio: float = 0.7
) -> DataFrame:
    """Find periods of stable production per asset using binary segmentation of its daily running rates.

    Each segment is split where squared error is minimized, if that leaves under ``max_cost_ratio`` of the error. Spark
    aggregates the readings by day first, so series length is bounded by the one-year range of plausible timestamps.
    """

    @pandas_udf("array<int>")
    def assign_segment_ids(series_batch: pd.Series) -> pd.Series:
        def find_best_split(values: np.ndarray) -> int | None:
            if len(values) < 2 * min_days or values.min() == values.max():
                return None
            centred = values - values.mean()
            left_sizes = np.arange(min_days, len(values) - min_days + 1)
            gains = (
                np.cumsum(centred)[left_sizes - 1] ** 2
                * len(values)
                / (left_sizes * (len(values) - left_sizes))
            )
            first_best_index = np.argmax(
                np.isclose(gains, gains.max(), rtol=1e-12, atol=0)
            )
            cost = centred @ centred
            return (
                left_sizes[first_best_index]
                if cost - gains[first_best_index] < max_cost_ratio * cost
                else None
            )

        def segment_series(values: np.ndarray) -> np.ndarray:
            split = find_best_split(values)
            if split is None:
                return np.zeros(len(values), dtype=int)
            return np.concatenate(
                [segment_series(values[:split]), split + segment_series(values[split:])]
            )

        return series_batch.map(segment_series)

    asset_series = (
        daily_rates(cleaning.filter_running(readings))
        .groupBy("asset_id")
        .agg(sort_array(collect_list(struct("event_date", "rate"))).alias("day"))
        .withColumn("period", assign_segment_ids("day.rate"))
    )
    return (
        asset_series.select("asset_id", inline(arrays_zip("day", "period")))
        .groupBy("asset_id", "period")
        .agg(
            F.min("day.event_date").alias("first_date"),
            F.max("day.event_date").alias("last_date"),
            count("*").alias("day_count"),
            avg("day.rate").alias("mean_rate_bbl_hr"),
        )
        .drop("period")
    )
