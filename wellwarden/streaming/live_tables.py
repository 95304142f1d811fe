"""Jobs that incrementally update a table from the topic. Each returns its table, which is complete after every batch.

A batch rewrites only the affected partitions. For additive updates, the table records the batch label, so a batch
replayed after a restart is not double-counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    min_by,
    struct,
    try_divide,
    unix_micros,
    when,
    window,
)

from wellwarden import schemas
from wellwarden.functions import times
from wellwarden.functions.numbers import or_zero, nan_to_null
from wellwarden.operators import cleaning, kpis, timeline
from wellwarden.schemas import (
    LONG,
    DATE,
    BOOLEAN,
    TIMESTAMP,
    DOUBLE,
    STRING,
    build_schema,
)
from wellwarden.sources.scratch import materialize
from wellwarden.sources.tables import PartitionedTable, build_date_range_filter
from wellwarden.streaming import dedupe
from wellwarden.streaming.job import StreamJob
from wellwarden.streaming.shards import ShardedTable

_LIVE_GOLD_SCHEMA = build_schema(schemas.GOLD, rate_sum=DOUBLE, rate_count=LONG)
_ALERTS_SCHEMA = build_schema(
    asset_id=STRING,
    window_start=TIMESTAMP,
    high_readings=LONG,
    max_vibration_mm_s=DOUBLE,
    alert=BOOLEAN,
    event_date=DATE,
)
_SESSIONS_SCHEMA = build_schema(
    asset_id=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    readings=LONG,
    event_date=DATE,
)


def feed_health(job: StreamJob, topic: DataFrame, path: str) -> PartitionedTable:
    """Track volume, unusable messages and arrival lag per hour of arrival. The state is one row per hour."""
    lag = when(isnotnull("asset_id"), times.elapsed("event_ts", "broker_ts"))
    hour_start = times.period_start(
        times.time_bucket_index("broker_ts", times.HOUR), times.HOUR
    )
    hourly_metrics = (
        dedupe.parse_readings(topic)
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            count_if(lag.isNull()).alias("unusable"),
            count_if(lag > dedupe.ON_TIME_TOLERANCE_SECONDS).alias("late"),
            count_if(lag < 0).alias("early"),
            F.max(lag).alias("max_lag_seconds"),
        )
        .transform(cleaning.with_event_date, "hour_start")
    )
    table = PartitionedTable(job.spark, path, hourly_metrics.schema)
    job.process(
        "feed_health",
        hourly_metrics,
        lambda batch_df, _: table.upsert(batch_df, ["hour_start"]),
    )
    return table


def latest_state(
    job: StreamJob, topic: DataFrame, path: str, shards: int | None = None
) -> PartitionedTable:
    """Maintain each asset's latest reading with a plausible timestamp. A late, older reading never replaces it."""
    readings = cleaning.drop_null_keys(
        dedupe.parse_readings(topic, *schemas.READING_VALUES)
    ).filter(dedupe.has_plausible_timestamp())
    sort_key = struct(-unix_micros("event_ts"), "arrival")
    latest = (
        cleaning.clean_values(readings)
        .groupBy("asset_id")
        .agg(
            min_by(struct("message_seq", *schemas.SILVER.names), sort_key).alias(
                "latest"
            )
        )
        .select("latest.*")
    )
    table = ShardedTable.open(job, path, latest.schema, "asset_id", shards)
    job.process(
        "latest_state",
        table.with_shard(latest),
        lambda batch_df, _: table.upsert(batch_df, ["asset_id"]),
    )
    return table


def live_kpis(
    job: StreamJob, topic: DataFrame, orders: DataFrame, failures: DataFrame, path: str
) -> PartitionedTable:
    """Maintain gold KPIs from the topic's readings, with orders and failures snapshotted at job start.

    Each row also stores the sum and count of its rates, so a late reading updates its day without reprocessing
    earlier readings.
    """
    table = PartitionedTable(job.spark, path, _LIVE_GOLD_SCHEMA)
    downtime = materialize(
        kpis.downtime_daily(orders, failures).sortWithinPartitions("event_date")
    )
    rate = nan_to_null("production_rate_bbl_hr")
    aggregates = {
        "total_events": count("*"),
        "rate_sum": or_zero(F.sum(rate)),
        "rate_count": count(rate),
    }

    def merge_kpis(existing: DataFrame, readings: DataFrame) -> DataFrame:
        batch_totals = readings.groupBy(*schemas.KPI_KEY).agg(
            *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
        )
        daily_totals = (
            existing.select(batch_totals.columns)
            .unionByName(batch_totals)
            .groupBy(*schemas.KPI_KEY)
            .agg(*(F.sum(name).alias(name) for name in aggregates))
            .withColumn("avg_prod_rate", try_divide("rate_sum", "rate_count"))
        )
        return kpis.with_measures(
            kpis.join_daily(
                daily_totals, downtime.filter(build_date_range_filter(readings))
            )
        )

    readings = cleaning.drop_null_keys(
        dedupe.parse_readings(topic, "production_rate_bbl_hr")
    )
    deduplicated = cleaning.with_event_date(
        dedupe.first_arrivals(readings.drop("broker_ts", "message_seq"))
    )
    job.process(
        "live_kpis",
        deduplicated,
        lambda batch_df, batch_label: table.merge(batch_df, merge_kpis, batch_label),
    )
    return table


def vibration_alerts(
    job: StreamJob,
    topic: DataFrame,
    path: str,
    limit_mm_s: float = 4.5,
    window_hours: int = 6,
    min_readings: int = 3,
) -> PartitionedTable:
    """Count on-time readings above the limit per asset and hourly sliding window, alerting at ``min_readings``.

    Only the keys of recent high readings are retained as state; window aggregates are stored in the table. Readings
    delivered days behind the rest are routed to ``dedupe.late_readings_table``.
    """
    table = PartitionedTable(job.spark, path, _ALERTS_SCHEMA)

    def merge_windows(existing: DataFrame, updates: DataFrame) -> DataFrame:
        windows = existing.select(updates.columns).unionByName(updates)
        return windows.groupBy("asset_id", "window_start", "event_date").agg(
            F.sum("high_readings").alias("high_readings"),
            F.max("max_vibration_mm_s").alias("max_vibration_mm_s"),
            (F.sum("high_readings") >= min_readings).alias("alert"),
        )

    def update_alerts(batch_df: DataFrame, batch_label: str) -> None:
        windows = batch_df.select(
            "asset_id",
            window("event_ts", f"{window_hours} hours", "1 hour")["start"].alias(
                "window_start"
            ),
            col("is_new").cast("long").alias("high_readings"),
            "max_vibration_mm_s",
        )
        table.merge(
            cleaning.with_event_date(windows, "window_start"),
            merge_windows,
            batch_label,
        )

    high_readings = dedupe.parse_readings(topic, "vibration_mm_s").filter(
        nan_to_null("vibration_mm_s") > limit_mm_s
    )
    # A duplicate is not counted again, but it may carry a higher value.
    max_vibration = F.max("vibration_mm_s").alias("max_vibration_mm_s")
    late_table = dedupe.late_readings_table(job.spark, path)
    dedupe.process_recent_keys(
        job,
        "vibration_alerts",
        high_readings.filter(dedupe.is_on_time()),
        late_table,
        update_alerts,
        max_vibration,
    )
    return table


def reporting_sessions(
    job: StreamJob, topic: DataFrame, path: str, max_pause_hours: int = 3
) -> PartitionedTable:
    """Sessionize each asset's on-time readings. Sessions, including open ones, are partitioned by end date.

    Only recent keys are retained, and each batch reads only the partitions whose sessions could still be extended.
    Readings delivered days behind the rest are routed to ``dedupe.late_readings_table``.
    """
    table = PartitionedTable(job.spark, path, _SESSIONS_SCHEMA)
    max_gap_seconds = max_pause_hours * times.HOUR

    def update_sessions(batch_df: DataFrame, batch_label: str) -> None:
        if table.recover() == batch_label:
            return
        first_open_date = batch_df.agg(
            times.to_utc_date(
                times.add_seconds(F.min("event_ts"), -max_gap_seconds)
            ).cast("string")
        ).first()[0]
        open_partitions = {
            day
            for day in table.partitions()
            if first_open_date and day >= first_open_date
        }
        existing = table.read_partitions(open_partitions).drop("event_date")
        spans = timeline.as_spans(
            batch_df.filter("is_new"), ["asset_id"], "event_ts"
        ).union(existing)
        sessions = timeline.sessions(spans, ["asset_id"], max_gap_seconds).toDF(
            *existing.columns
        )
        table.replace_partitions(
            cleaning.with_event_date(sessions, "session_end"),
            open_partitions,
            batch_label,
        )

    on_time_readings = dedupe.parse_readings(topic).filter(dedupe.is_on_time())
    dedupe.process_recent_keys(
        job,
        "reporting_sessions",
        on_time_readings,
        dedupe.late_readings_table(job.spark, path),
        update_sessions,
    )
    return table
