"""Interval-based downtime analytics. Gold, by contrast, attributes an order's reported minutes to its start date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    struct,
    try_divide,
    unix_micros,
    when,
)

from wellwarden import schemas
from wellwarden.functions import measures, times
from wellwarden.functions.columns import named_struct
from wellwarden.functions.numbers import or_zero
from wellwarden.operators import cleaning, kpis, timeline
from wellwarden.sources.scratch import materialize

_ASSET_KEY = ["asset_id"]


def merge_overlapping_orders(orders: DataFrame) -> DataFrame:
    """Merge each asset's overlapping or adjacent orders into outages, ignoring open, reversed and zero-length ones."""
    orders_by_start = (
        cleaning.drop_null_keys(orders, "start_ts")
        .filter(col("end_ts") > col("start_ts"))
        .groupBy("asset_id", "start_ts")
        .agg(
            F.max("end_ts").alias("end_ts"),
            count("*").alias("orders"),
            F.sum("downtime_minutes").alias("minutes"),
        )
    )
    intervals = materialize(orders_by_start).withColumn("busy_until", col("end_ts"))
    with_prior_end = timeline.with_running_aggregates(
        intervals, _ASSET_KEY, "start_ts", {"busy_until": F.max}, include_own=False
    )
    is_new_outage = isnull("busy_until") | (col("start_ts") > col("busy_until"))
    flagged_df = materialize(
        with_prior_end.withColumn(
            "outage_start", when(is_new_outage, col("start_ts"))
        ).drop("busy_until")
    )
    return (
        timeline.with_running_aggregates(
            flagged_df, _ASSET_KEY, "start_ts", {"outage_start": F.max}
        )
        .groupBy("asset_id", "outage_start")
        .agg(
            F.max("end_ts").alias("outage_end"),
            times.elapsed("outage_start", F.max("end_ts"), times.MINUTE).alias(
                "outage_minutes"
            ),
            F.sum("orders").alias("order_rows"),
            or_zero(F.sum("minutes")).alias("reported_minutes"),
        )
    )


def _split_outages_by_day(outages: DataFrame) -> DataFrame:
    daily_intervals = timeline.split_at_midnight(outages, "outage_start", "outage_end")
    return daily_intervals.withColumn(
        "micros", unix_micros("outage_end") - unix_micros("outage_start")
    )


def calendar_day_downtime(outages: DataFrame) -> DataFrame:
    """Compute outage minutes and availability per asset-day, splitting outages at midnight."""
    outage_minutes = F.sum("micros") / (times.MINUTE * times.MICROS_PER_SECOND)
    return (
        _split_outages_by_day(outages)
        .groupBy(*schemas.KPI_KEY)
        .agg(
            outage_minutes.alias("outage_minutes"),
            count("*").alias("outages"),
            measures.availability_pct(outage_minutes).alias("availability_pct"),
        )
    )


def concurrent_repairs(outages: DataFrame) -> DataFrame:
    """Compute the daily peak and mean number of assets in an outage, using a sweep line over start and end events."""
    start_event = named_struct(
        ts=col("outage_start"), assets=lit(1), micros=col("micros").cast("double")
    )
    end_event = named_struct(ts=col("outage_end"), assets=lit(-1), micros=lit(0.0))
    deltas = (
        _split_outages_by_day(outages)
        .select("event_date", inline(array(start_event, end_event)))
        .groupBy("event_date", "ts")
        .agg(F.sum("assets").alias("assets"), F.sum("micros").alias("micros"))
    )
    concurrent_counts = timeline.with_running_aggregates(
        materialize(deltas), ["event_date"], "ts", {"assets": F.sum}
    )
    return concurrent_counts.groupBy("event_date").agg(
        F.max("assets").alias("peak_assets"),
        min_by("ts", struct(-col("assets"), "ts")).alias("peak_ts"),
        (F.sum("micros") / (times.DAY * times.MICROS_PER_SECOND)).alias("mean_assets"),
    )


def loss_per_outage(
    outages: DataFrame, readings: DataFrame, max_age_hours: int = 24
) -> DataFrame:
    """Estimate each outage's loss from the last running rate before it, since the outage lowers the daily mean."""
    rates = (
        cleaning.filter_running(readings)
        .filter(col("production_rate_bbl_hr") >= 0)
        .select(
            "asset_id",
            col("event_ts").alias("rate_ts"),
            col("production_rate_bbl_hr").alias("rate_bbl_hr"),
        )
    )
    outage_starts = materialize(
        outages.select("asset_id", "outage_start", "outage_minutes")
    )
    outages_with_rate = timeline.as_of_join(
        outage_starts,
        rates,
        _ASSET_KEY,
        "outage_start",
        "rate_ts",
        within=max_age_hours * times.HOUR,
        same_instant=False,
    )
    return outages_with_rate.withColumn(
        "loss_bbl",
        measures.production_loss_bbl(col("outage_minutes"), col("rate_bbl_hr")),
    )


def loss_by_failure_type(
    outage_losses: DataFrame, failures: DataFrame, within_hours: int = 24
) -> DataFrame:
    """Aggregate downtime and loss by the asset's latest failure type within ``within_hours``. A match is ``unplanned``.

    Expects the output of ``loss_per_outage``. Outages without a loss estimate contribute minutes but no loss.
    """
    outages = materialize(
        outage_losses.select("asset_id", "outage_start", "outage_minutes", "loss_bbl")
    )
    joined_df = timeline.as_of_join(
        outages,
        failures,
        _ASSET_KEY,
        "outage_start",
        "failure_ts",
        within_hours * times.HOUR,
    )
    return joined_df.groupBy(
        isnotnull("failure_ts").alias("unplanned"), "failure_type"
    ).agg(
        count("*").alias("outages"),
        count("loss_bbl").alias("priced_outages"),
        F.sum("outage_minutes").alias("outage_minutes"),
        or_zero(F.sum("loss_bbl")).alias("loss_bbl"),
    )


def repair_effect(
    outages: DataFrame, readings: DataFrame, window_hours: int = 24
) -> DataFrame:
    """Compare mean vibration while running before and after each outage. An increase suggests a faulty repair."""
    window_ends = array(
        "outage_start", times.add_seconds("outage_end", window_hours * times.HOUR)
    )
    outage_key = ["asset_id", "outage_start", "outage_end"]
    windows = materialize(
        outages.select(*outage_key, posexplode(window_ends).alias("side", "until"))
    )

    running_readings = cleaning.filter_running(readings).filter(
        isnotnull("vibration_mm_s")
    )
    aggregations = {"samples": (F.sum, lit(1)), "total": (F.sum, col("vibration_mm_s"))}
    window_keys = windows.select("asset_id", "until").distinct()
    totals = timeline.aggregate_time_ranges(
        window_keys,
        running_readings,
        _ASSET_KEY,
        "until",
        "event_ts",
        (-window_hours * times.HOUR, 0),
        aggregations,
    )

    mean_before, mean_after = (
        F.max(when(col("side") == side, col("total") / col("samples")))
        for side in (0, 1)
    )
    change_pct = try_divide(mean_after - mean_before, mean_before) * 100
    return (
        windows.join(totals, ["asset_id", "until"])
        .groupBy(*outage_key)
        .agg(
            mean_before.alias("vibration_before"),
            mean_after.alias("vibration_after"),
            change_pct.alias("change_pct"),
        )
    )


def _filter_known_status(readings: DataFrame) -> DataFrame:
    known_status_df = readings.filter(col("status").isin(schemas.RUNNING, schemas.DOWN))
    return known_status_df.select(
        *schemas.READING_KEY, (col("status") == schemas.DOWN).alias("down")
    )


def down_episodes(readings: DataFrame) -> DataFrame:
    """Group consecutive DOWN readings into episodes, each ending at the next RUNNING reading."""
    episodes = timeline.runs(
        _filter_known_status(readings), _ASSET_KEY, "event_ts", "down", keep=col("down")
    )
    return episodes.select(
        "asset_id",
        col("first_ts").alias("start_ts"),
        col("last_ts").alias("last_down_ts"),
        col("samples").alias("down_readings"),
        col("next_ts").alias("recovered_ts"),
        times.elapsed("first_ts", "next_ts", times.MINUTE).alias("minutes"),
    )


def with_order_coverage(readings: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``covered``, whether an order of the asset spans ``event_ts``, and ``last_order_end`` at or before it."""
    end_ts = col("end_ts")
    null_ts = lit(None).cast("timestamp")
    start_event = named_struct(
        event_ts=col("start_ts"), covered_until=end_ts, last_order_end=null_ts
    )
    end_event = named_struct(
        event_ts=end_ts, covered_until=null_ts, last_order_end=end_ts
    )
    order_events = orders.select("asset_id", inline(array(start_event, end_event)))
    aggregations = {"covered_until": F.max, "last_order_end": F.max}
    order_events = (
        cleaning.drop_null_keys(order_events)
        .groupBy(*schemas.READING_KEY)
        .agg(*(F.max(name).alias(name) for name in aggregations))
    )
    all_events = readings.withColumn("is_reading", lit(True)).unionByName(
        order_events, allowMissingColumns=True
    )
    coverage_df = timeline.with_running_aggregates(
        all_events,
        _ASSET_KEY,
        "event_ts",
        aggregations,
        ties=[asc_nulls_first("is_reading")],
    )
    is_covered = coalesce(col("event_ts") < col("covered_until"), lit(False))
    return coverage_df.filter("is_reading").select(
        *readings.columns, is_covered.alias("covered"), "last_order_end"
    )


def reconcile_downtime(readings: DataFrame, orders: DataFrame) -> DataFrame:
    """Count each asset-day's DOWN and RUNNING readings by whether a work order covers them."""
    is_down = col("down")
    is_covered = col("covered")
    return kpis.group_by_asset_day(
        with_order_coverage(_filter_known_status(readings), orders)
    ).agg(
        count_if(is_down & is_covered).alias("down_covered"),
        count_if(is_down & ~is_covered).alias("down_uncovered"),
        count_if(~is_down & is_covered).alias("running_covered"),
        count_if(~is_down & ~is_covered).alias("running_uncovered"),
    )
