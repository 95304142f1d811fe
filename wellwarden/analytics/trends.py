"""Trends and rollups of the daily KPIs. Per-asset windows hold one row per day, so the date range bounds their size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    date_add,
    desc,
    grouping_id,
    lit,
    row_number,
    trunc,
    try_divide,
    unix_date,
)

from wellwarden.functions import measures, times
from wellwarden.functions.numbers import to_hundredths, or_zero, round2
from wellwarden.operators import cleaning, ranking

_ADDITIVE_METRICS = [
    "downtime_minutes",
    "production_loss_bbl",
    "repair_count",
    "failure_count",
]


def _pooled_means(day_count_col: str) -> dict[str, Column]:
    """Compute MTTR and MTBF from period totals. Averaging daily ratios would count a day without events as zero."""
    downtime = col("downtime_minutes")
    return {
        "mttr_minutes": measures.mttr_minutes(downtime, col("repair_count")),
        "mtbf_minutes": measures.mtbf_minutes(
            downtime, col("failure_count"), col(day_count_col)
        ),
    }


def monthly_rollup(gold_df: DataFrame) -> DataFrame:
    """Compute totals and pooled means per asset and month, per asset, per month and for the fleet."""
    levels = lit(["asset_month", "asset", "month", "fleet"])
    totals = (
        gold_df.withColumn("month_start", trunc("event_date", "month"))
        .cube("asset_id", "month_start")
        .agg(
            levels[grouping_id().cast("int")].alias("level"),
            count("*").alias("asset_days"),
            *(F.sum(name).alias(name) for name in _ADDITIVE_METRICS),
            avg("availability_pct").alias("avg_availability_pct"),
        )
    )
    rollup_df = totals.select(
        "level",
        "asset_id",
        "month_start",
        "asset_days",
        *_ADDITIVE_METRICS,
        "avg_availability_pct",
    )
    return rollup_df.withColumns(_pooled_means("asset_days"))


def rolling_kpis(gold_df: DataFrame, days: int = 7) -> DataFrame:
    """Aggregate each asset's KPIs over the trailing calendar ``days``. Missing days are skipped, not zero-filled."""
    trailing_window = (
        Window.partitionBy("asset_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - days, 0)
    )
    totals = gold_df.select(
        "asset_id",
        "event_date",
        count("*").over(trailing_window).alias("window_days"),
        *(F.sum(name).over(trailing_window).alias(name) for name in _ADDITIVE_METRICS),
        avg("availability_pct").over(trailing_window).alias("avg_availability_pct"),
    )
    return totals.withColumns(_pooled_means("window_days")).drop(
        "repair_count", "failure_count"
    )


def loss_pareto(kpis: DataFrame) -> DataFrame:
    """Rank all assets by production loss, with their cumulative share of the total."""
    asset_losses = kpis.groupBy("asset_id").agg(
        to_hundredths(or_zero(F.sum("production_loss_bbl"))).alias("loss"),
        avg("availability_pct").alias("avg_availability_pct"),
    )
    ranked_df = ranking.with_global_position(
        asset_losses,
        [desc("loss"), asc_nulls_last("asset_id")],
        {"loss_so_far": "loss"},
    )
    total_loss = ranked_df.agg(or_zero(F.sum("loss"))).first()[0]
    return ranked_df.select(
        "position",
        "asset_id",
        (col("loss") / 100).alias("total_loss_bbl"),
        "avg_availability_pct",
        try_divide("loss_so_far", lit(total_loss)).alias("cumulative_share"),
    )


def weekly_worst_assets(kpis: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's ``top_n`` assets by production loss, with their previous week's rank among all assets."""
    weekly_losses = (
        cleaning.drop_null_keys(kpis, "event_date")
        .groupBy(times.week_start("event_date").alias("week_start"), "asset_id")
        .agg(round2(or_zero(F.sum("production_loss_bbl"))).alias("loss_bbl"))
    )
    # Derive ranks from distributed row numbers, since a window per week would put the whole fleet in one partition.
    numbered_df = ranking.with_global_position(
        weekly_losses, [asc("week_start"), desc("loss_bbl"), asc("asset_id")]
    )
    week_offsets = numbered_df.groupBy("week_start").agg(
        F.min("position").alias("first_line")
    )
    weekly_rank = (col("position") - col("first_line") + 1).cast("int")
    # The offsets have one row per week, so they are small enough to broadcast.
    ranked_df = numbered_df.join(broadcast(week_offsets), "week_start").withColumn(
        "position", weekly_rank
    )
    previous_ranks = ranked_df.select(
        date_add("week_start", 7).alias("week_start"),
        "asset_id",
        col("position").alias("previous_position"),
    )
    worst_assets = ranked_df.filter(col("position") <= top_n).join(
        previous_ranks, ["week_start", "asset_id"], "left"
    )
    return worst_assets.select(
        "week_start", "position", "asset_id", "loss_bbl", "previous_position"
    )


def breach_streaks(kpis: DataFrame, target_pct: float = 90) -> DataFrame:
    """Find runs of consecutive days on which an asset's lowest availability was below the target."""
    breaches = (
        cleaning.drop_null_keys(kpis, "event_date")
        .filter(col("availability_pct") < target_pct)
        .groupBy("asset_id", "event_date")
        .agg(F.min("availability_pct").alias("lowest"))
    )
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the streak.
    streak_id = unix_date("event_date") - row_number().over(
        Window.partitionBy("asset_id").orderBy("event_date")
    )
    return (
        breaches.withColumn("streak", streak_id)
        .groupBy("asset_id", "streak")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            count("*").alias("streak_days"),
            F.min("lowest").alias("lowest_availability_pct"),
        )
        .drop("streak")
    )
