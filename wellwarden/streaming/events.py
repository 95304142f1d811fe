"""Jobs that pick events out of the topic: status changes, unexplained stops and confirmed failures."""

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from wellwarden import schemas
from wellwarden.analytics import failures, outages
from wellwarden.functions import times
from wellwarden.operators import cleaning, timeline
from wellwarden.operators.hot_keys import join_per_key
from wellwarden.schemas import (
    LONG,
    DATE,
    BOOLEAN,
    TIMESTAMP,
    DOUBLE,
    STRING,
    build_schema,
)
from wellwarden.sources.scratch import scratch_folder
from wellwarden.sources.tables import AppendTable, PartitionedTable
from wellwarden.streaming import dedupe
from wellwarden.streaming.job import StreamJob
from wellwarden.streaming.shards import ShardedTable

_ASSET = ["asset_id"]

_CHANGES = build_schema(
    message_seq=LONG,
    asset_id=STRING,
    event_ts=TIMESTAMP,
    status=STRING,
    previous_status=STRING,
    previous_minutes=DOUBLE,
)
_STATUSES = build_schema(
    asset_id=STRING, status=STRING, since_ts=TIMESTAMP, event_ts=TIMESTAMP
)
_UNEXPLAINED = build_schema(
    asset_id=STRING, event_ts=TIMESTAMP, last_order_end=TIMESTAMP
)
_EVIDENCE = build_schema(
    asset_id=STRING, event_ts=TIMESTAMP, is_failure=BOOLEAN, day=LONG
)
_CONFIRMED = build_schema(
    asset_id=STRING,
    failure_ts=TIMESTAMP,
    down_readings=LONG,
    first_down_ts=TIMESTAMP,
    event_date=DATE,
)


def status_changes(
    job: StreamJob, topic: DataFrame, path: str, shards: int | None = None
) -> AppendTable:
    """Append a row whenever an asset goes down or recovers. Duplicate and out-of-order readings are skipped.

    A stateful function keyed by asset would send all of a hot asset's rows to one task. Instead, each asset's status
    is stored in a sharded table in the checkpoint, and unioned into the asset's next batch as an extra reading that
    sorts before all its messages. Shards with no asset in the batch are neither read nor written.
    """
    changes_table = AppendTable(job.spark, path, _CHANGES, dated_by="event_ts")
    status_table = ShardedTable.open(
        job, f"{job.checkpoints}/status_changes/statuses", _STATUSES, "asset_id", shards
    )

    def build_previous_status_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_status": lag("status").over(window),
            "previous_minutes": times.elapsed(
                lag("since_ts").over(window), "since_ts", times.MINUTE
            ),
        }

    def write_status_changes(batch_df: DataFrame, batch_label: str) -> None:
        if status_table.recover() == batch_label:
            return
        stored_statuses = status_table.read_for(batch_df)
        readings = batch_df.withColumn("since_ts", col("event_ts")).unionByName(
            stored_statuses, allowMissingColumns=True
        )
        status_runs = job.set_down(
            "status_changes/spells", _compute_status_runs(readings)
        )
        new_runs = timeline.with_preceding(
            status_runs, _ASSET, "first_ts", build_previous_status_columns
        ).filter(isnotnull("message_seq"))
        # Commit the statuses last: once they carry the batch label, its changes are guaranteed to be written.
        changes_table.add(new_runs.withColumn("event_ts", col("first_ts")), batch_label)
        current_statuses = status_runs.filter(isnull("next_ts")).withColumn(
            "event_ts", col("last_ts")
        )
        status_table.upsert(
            status_table.with_shard(current_statuses.select(_STATUSES.names)),
            _ASSET,
            batch_label,
        )

    readings = dedupe.parse_readings(topic, "status")
    valid_readings = readings.filter(
        dedupe.is_on_time() & col("status").isin(schemas.RUNNING, schemas.DOWN)
    )
    job.process(
        "status_changes", valid_readings.drop("broker_ts"), write_status_changes
    )
    return changes_table


def _compute_status_runs(readings: DataFrame) -> DataFrame:
    """Compute same-status runs from the readings that arrived before any other with an equal or later event time."""
    # A stored status has a null arrival; inside a struct that null sorts first instead of being ignored.
    arrival = struct("arrival", "message_seq", "status", "since_ts")
    deduplicated = readings.groupBy("event_ts", "asset_id").agg(
        F.min(arrival).alias("arrival")
    )
    running_min_input = deduplicated.withColumn("earliest", col("arrival"))
    with_earliest = timeline.with_running_aggregates(
        running_min_input, _ASSET, "event_ts", {"earliest": F.min}, reverse=True
    )
    in_order = with_earliest.filter(col("arrival") == col("earliest")).select(
        *schemas.READING_KEY, "arrival.*"
    )
    return timeline.runs(
        in_order, _ASSET, "event_ts", "status", from_first=["message_seq", "since_ts"]
    )


def _get_down_reading_keys(topic: DataFrame) -> DataFrame:
    readings = cleaning.drop_null_keys(dedupe.parse_readings(topic, "status"))
    return readings.filter(col("status") == schemas.DOWN).select(schemas.READING_KEY)


def unexplained_down(
    job: StreamJob,
    topic: DataFrame,
    orders: DataFrame,
    path: str,
    shards: int | None = None,
) -> AppendTable:
    """Append one alert for each DOWN reading that no work order covers, however late it arrives.

    Orders are snapshotted at job start, sharded by asset and sorted by time. Each batch reads only its assets'
    shards, and skips orders already superseded by a later-ending order as of its earliest reading.
    """
    alerts_table = AppendTable(job.spark, path, _UNEXPLAINED, dated_by="event_ts")
    order_intervals = (
        cleaning.drop_null_keys(orders, "end_ts")
        .groupBy("asset_id", "end_ts")
        .agg(F.min("start_ts").alias("start_ts"))
    )
    order_intervals = timeline.with_next_time(order_intervals, _ASSET, "end_ts")
    orders_table = ShardedTable.open(
        job,
        f"{scratch_folder(job.spark)}/orders",
        order_intervals.schema,
        "asset_id",
        shards,
        "next_ts",
    )
    orders_table.append(orders_table.with_shard(order_intervals))

    def write_alerts(batch_df: DataFrame, batch_label: str) -> None:
        min_event_ts = timestamp_micros(
            lit(batch_df.agg(unix_micros(F.min("event_ts"))).first()[0]).cast("long")
        )
        candidate_orders = orders_table.read_for(
            batch_df, isnull("next_ts") | (col("next_ts") > min_event_ts)
        )
        alerts_table.add(
            outages.with_order_coverage(batch_df, candidate_orders).filter(
                ~col("covered")
            ),
            batch_label,
        )

    job.process(
        "unexplained_down",
        dedupe.first_arrivals(_get_down_reading_keys(topic)),
        write_alerts,
    )
    return alerts_table


def failure_confirmation(
    job: StreamJob,
    topic: DataFrame,
    failure_log: DataFrame,
    path: str,
    within_hours: int = 2,
) -> PartitionedTable:
    """Track the DOWN readings that confirm each failure in a streamed log. Either side may arrive first.

    A stream-stream join would pair every alarm in a burst with every reading of the outage. Instead, both streams are
    deduplicated into a day-partitioned table in the checkpoint, and each batch recomputes only the affected asset-days.
    """
    table = PartitionedTable(job.spark, path, _CONFIRMED)
    evidence_table = PartitionedTable(
        job.spark, f"{job.checkpoints}/failure_confirmation/evidence", _EVIDENCE, "day"
    )
    is_failure = col("is_failure")
    day = col("day")
    lookahead_days = math.ceil(within_hours / 24)
    scratch_path = scratch_folder(job.spark)

    def update_confirmations(batch_df: DataFrame, _: str) -> None:
        evidence_table.append(batch_df)
        lookback_start_day = times.time_bucket_index(
            times.add_seconds("event_ts", -within_hours * times.HOUR), times.DAY
        )
        day_range = sequence(
            when(is_failure, day).otherwise(lookback_start_day), day + lookahead_days
        )
        exploded_days = batch_df.select(
            "asset_id", day.alias("own_day"), explode(day_range).alias("day")
        )
        lookup_keys = exploded_days.groupBy("asset_id", "day").agg(
            bool_or(day <= col("own_day")).alias("affected")
        )

        asset_day = struct("asset_id", "day").alias("asset_day")
        existing = evidence_table.read_partitions(
            evidence_table.partitions_of(exploded_days)
        ).select("*", asset_day)
        # Deduplicate, since a replayed batch appends its rows again.
        evidence = join_per_key(
            existing,
            lookup_keys.select(asset_day, "affected"),
            "asset_day",
            scratch=scratch_path,
        ).distinct()
        affected_failures = evidence.filter(is_failure & col("affected")).select(
            "asset_id", col("event_ts").alias("failure_ts")
        )
        confirmations = failures.match_down_readings(
            affected_failures, evidence.filter(~is_failure), within_hours
        )
        confirmations = job.set_down(
            "failure_confirmation/counted",
            cleaning.with_event_date(confirmations, "failure_ts"),
        )
        table.upsert(confirmations, failures.FAILURE_KEY)

    alarms = cleaning.drop_null_keys(failure_log, "failure_ts").select(
        "asset_id", col("failure_ts").alias("event_ts")
    )
    down_readings = _get_down_reading_keys(topic)
    events = alarms.withColumn("is_failure", lit(True)).unionByName(
        down_readings.withColumn("is_failure", lit(False))
    )
    deduplicated = dedupe.first_arrivals(events, events.columns).withColumn(
        "day", times.time_bucket_index("event_ts", times.DAY)
    )
    job.process("failure_confirmation", deduplicated, update_confirmations)
    return table
