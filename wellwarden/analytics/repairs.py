"""Work order analytics: data quality, downtime missing from gold, production loss and repair effectiveness."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    floor,
    isnotnull,
    isnull,
    lit,
    pandas_udf,
    percentile,
    posexplode,
    sort_array,
    try_divide,
    when,
)

from wellwarden import schemas
from wellwarden.functions import measures, times
from wellwarden.functions.numbers import or_zero
from wellwarden.operators import cleaning, kpis, ranking, timeline
from wellwarden.operators.hot_keys import join_per_key
from wellwarden.sources.scratch import materialize


def audit_orders(orders: DataFrame, readings: DataFrame) -> DataFrame:
    """Return orders that would distort the KPIs, with their failed checks comma-separated in ``problems``."""
    duplicate_ids = (
        orders.groupBy("work_order_id")
        .agg((count("*") > 1).alias("repeated"))
        .where("repeated")
    )
    known_assets = readings.select("asset_id", lit(True).alias("known")).distinct()
    flagged_df = join_per_key(orders, duplicate_ids, "work_order_id", "left")
    flagged_df = join_per_key(flagged_df, known_assets, "asset_id", "left")

    minutes = col("downtime_minutes")
    checks = {
        "no_id": isnull("work_order_id"),
        "repeated_id": col("repeated"),
        "unknown_asset": isnull("known"),
        "no_start": isnull("start_ts"),
        "no_end": isnull("end_ts"),
        "reversed": col("end_ts") < col("start_ts"),
        "bad_minutes": minutes.isNull() | (minutes < 0),
        "mismatch": F.abs(minutes - times.elapsed("start_ts", "end_ts", times.MINUTE))
        > 1,
    }
    failed_checks = concat_ws(
        ",", *(when(condition, name) for name, condition in checks.items())
    )
    return flagged_df.select(*orders.columns, failed_checks.alias("problems")).where(
        col("problems") != ""
    )


def unreported_downtime(
    readings: DataFrame, orders: DataFrame, failures: DataFrame
) -> DataFrame:
    """Return asset-days that have orders or failures but no readings, and are therefore missing from gold.

    Only the dates of the readings matter, so they need not be deduplicated first.
    """
    metric_cols = ["downtime_minutes", "repair_count", "failure_count"]
    reading_counts = kpis.group_by_asset_day(readings).agg(count("*").alias("readings"))
    daily_df = reading_counts.join(
        kpis.downtime_daily(orders, failures), schemas.KPI_KEY, "full"
    )
    is_known_asset = count("readings").over(Window.partitionBy("asset_id")) > 0
    unmatched_df = daily_df.withColumn("known_asset", is_known_asset).where(
        isnull("readings")
    )
    return unmatched_df.select(
        *schemas.KPI_KEY,
        *(or_zero(name).alias(name) for name in metric_cols),
        "known_asset"
    )


def loss_by_issue_code(orders: DataFrame, daily_telemetry: DataFrame) -> DataFrame:
    """Break down gold's downtime and unrounded production loss by work order issue code."""
    daily_totals = (
        cleaning.with_event_date(orders, "start_ts")
        .groupBy(*schemas.KPI_KEY, "issue_code")
        .agg(count("*").alias("orders"), F.sum("downtime_minutes").alias("minutes"))
        .join(daily_telemetry, schemas.KPI_KEY)
    )
    issue_totals = materialize(
        daily_totals.groupBy("issue_code").agg(
            F.sum("orders").alias("order_rows"),
            count_distinct("asset_id").alias("assets"),
            or_zero(F.sum("minutes")).alias("downtime_minutes"),
            or_zero(
                F.sum(
                    measures.production_loss_bbl(col("minutes"), col("avg_prod_rate"))
                )
            ).alias("loss_bbl"),
        )
    )
    total_loss = issue_totals.agg(or_zero(F.sum("loss_bbl"))).first()[0]
    return issue_totals.withColumn(
        "loss_share", try_divide("loss_bbl", lit(total_loss))
    )


def repeat_repairs(orders: DataFrame, within_hours: int = 7 * 24) -> DataFrame:
    """Compute how often each issue code is repaired again on the same asset within ``within_hours``."""
    repairs = orders.select("asset_id", "issue_code", "start_ts").dropna().distinct()
    hours_to_next = times.elapsed("start_ts", "next_ts", times.HOUR)
    repeat_hours = when(hours_to_next <= within_hours, hours_to_next)
    return (
        timeline.with_next_time(repairs, ["asset_id", "issue_code"], "start_ts")
        .groupBy("issue_code")
        .agg(
            count("*").alias("repairs"),
            count(repeat_hours).alias("recurring"),
            (count(repeat_hours) / count("*")).alias("recurrence_rate"),
            avg(repeat_hours).alias("mean_hours_to_repeat"),
        )
    )


def mttr_confidence(
    orders: DataFrame,
    min_repairs: int = 5,
    resamples: int = 1000,
    block_size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute each issue code's mean repair time with a 95% bootstrap percentile interval.

    Every resample draws n of a code's n repairs with replacement, with no cap on n. The repairs are split into blocks
    that each sample their share of the draws, so no task has to hold a whole code. Results are deterministic.
    """
    valid_orders = orders.where(isnotnull("issue_code") & (col("downtime_minutes") > 0))
    sort_order = [asc("issue_code"), asc("downtime_minutes")]
    repairs = ranking.with_global_position(
        valid_orders.select("issue_code", "downtime_minutes"), sort_order
    )
    issue_stats = repairs.groupBy("issue_code").agg(
        count("*").alias("repairs"),
        avg("downtime_minutes").alias("mean_minutes"),
        F.min("position").alias("first"),
    )
    group_cols = ["issue_code", "repairs", "mean_minutes"]
    resample_sums = _make_bootstrap_sum_fn(resamples, block_size, seed)(
        "minutes", "block", "repairs"
    )
    resample_mean = col("total") / col("repairs")
    return (
        join_per_key(
            repairs, issue_stats.where(col("repairs") >= min_repairs), "issue_code"
        )
        .groupBy(
            *group_cols,
            floor((col("position") - col("first")) / block_size).alias("block")
        )
        .agg(sort_array(collect_list("downtime_minutes")).alias("minutes"))
        .select(*group_cols, posexplode(resample_sums).alias("resample", "drawn"))
        .groupBy(*group_cols, "resample")
        .agg(F.sum("drawn").alias("total"))
        .groupBy(*group_cols)
        .agg(
            percentile(resample_mean, 0.025).alias("low_minutes"),
            percentile(resample_mean, 0.975).alias("high_minutes"),
        )
    )


def _make_bootstrap_sum_fn(
    resamples: int, block_size: int, seed: int
) -> Callable[..., Column]:
    """Build a UDF mapping a block's minutes, index and issue code repair count to its sampled sum per resample.

    Draws are allocated by repeatedly bisecting the block range with a binomial split. All blocks in a range use the
    same seed for that split, so their draw counts are multinomial and sum to n without coordination between blocks.
    """

    def resample_block(
        minutes: np.ndarray, block_index: int, repair_count: int
    ) -> np.ndarray:
        low = 0
        high = math.ceil(repair_count / block_size)
        draws = np.full(resamples, repair_count)
        while high - low > 1:
            mid = (low + high) // 2
            left_fraction = (
                (mid - low)
                * block_size
                / (min(high * block_size, repair_count) - low * block_size)
            )
            left_draws = np.random.default_rng(
                [seed, repair_count, low, high]
            ).binomial(draws, left_fraction)
            low, high, draws = (
                (low, mid, left_draws)
                if block_index < mid
                else (mid, high, draws - left_draws)
            )
        samples = np.random.default_rng([seed, repair_count, low, high]).choice(
            minutes, draws.sum()
        )
        return np.bincount(np.repeat(np.arange(resamples), draws), samples, resamples)

    @pandas_udf("array<double>")
    def compute_resample_sums(
        minutes: pd.Series, block_indices: pd.Series, repair_counts: pd.Series
    ) -> pd.Series:
        return pd.Series(
            list(map(resample_block, minutes, block_indices, repair_counts)),
            dtype=object,
        )

    return compute_resample_sums
