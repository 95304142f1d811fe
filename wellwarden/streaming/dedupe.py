"""Skew-resistant deduplication across micro-batches that never drops late data.

``dropDuplicates`` on a stream shuffles every duplicate of a key to the same task, and all malformed messages share
one key. This module aggregates on the map side first, and keeps the same row as the batch job does. No watermark is
used, since Spark silently discards rows that fall behind one.
"""

import json
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
)

from wellwarden import schemas
from wellwarden.functions import times
from wellwarden.operators import cleaning, messages
from wellwarden.schemas import DATE, TIMESTAMP, DOUBLE, STRING, build_schema
from wellwarden.sources import storage
from wellwarden.sources.tables import AppendTable, PartitionedTable, partition_name
from wellwarden.streaming.job import StreamJob

ON_TIME_TOLERANCE_SECONDS = times.HOUR

# Days of keys that bounded-state jobs retain before the latest event date. This limits how far a partition may lag.
KEY_RETENTION_DAYS = 2

_RECENT_KEYS_SCHEMA = build_schema(
    asset_id=STRING, event_ts=TIMESTAMP, batch=STRING, event_date=DATE
)
_LATE_READINGS_SCHEMA = build_schema(
    asset_id=STRING, event_ts=TIMESTAMP, max_vibration_mm_s=DOUBLE
)


def first_arrivals(
    stream: DataFrame,
    keys: Sequence[str] = ("event_ts", "asset_id"),
    order_col: str = "arrival",
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_col`` in the first batch that contains the key.

    Null keys compare equal, and ``order_col`` is dropped from the result. The state store holds every retained row,
    so project the stream down to little more than its keys first.
    """
    value_cols = [name for name in stream.columns if name not in (*keys, order_col)]
    first_row_aggs = (
        [min_by(struct(*value_cols), order_col).alias("_first")] if value_cols else []
    )
    timestamped = stream.withColumn("_batch_ts", current_timestamp())
    first_rows = timestamped.groupBy(*keys).agg(
        (F.min("_batch_ts") == F.max("_batch_ts")).alias("_is_new"), *first_row_aggs
    )
    return first_rows.filter("_is_new").select(
        *keys, *(f"_first.{name}" for name in value_cols)
    )


def append_deduplicated(
    job: StreamJob, query_name: str, readings: DataFrame, table: PartitionedTable
) -> None:
    """Append readings to a date-partitioned table, deduplicating by asset and event time against the table itself.

    Each batch is checked against the stored keys in its own partitions and time range, so the state store is not
    used and a replayed batch adds only missing rows. Rows carry the ``run_id`` of their checkpoint: a job with a new
    checkpoint ignores other runs' keys, but still deduplicates against rows with a null ``run_id``.
    """
    run_id = job.run_id(query_name)

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        return cleaning.with_event_date(
            cleaning.deduplicate_readings(batch_df, "arrival")
        ).drop("arrival", "broker_ts")

    def append_new_rows(batch_df: DataFrame, _: str) -> None:
        if table.exists():
            existing = _read_overlapping_rows(table, batch_df).filter(
                coalesce(col("run_id") == run_id, lit(True))
            )
            batch_df = cleaning.exclude_existing_keys(batch_df, existing)
        table.append(batch_df.withColumn("run_id", lit(run_id)))

    job.process(query_name, readings, append_new_rows, deduplicate_batch)


def late_readings_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of readings that reached the live table at ``path`` after key expiry. It may not exist."""
    return AppendTable(spark, f"{path}/_stragglers", _LATE_READINGS_SCHEMA)


def process_recent_keys(
    job: StreamJob,
    query_name: str,
    readings: DataFrame,
    late_table: AppendTable,
    handler: Callable[[DataFrame, str], None],
    *aggregates: Column,
) -> None:
    """Call ``handler`` on each batch, grouped by asset and event time, with ``aggregates`` and an ``is_new`` flag.

    Keys are retained in the checkpoint for ``KEY_RETENTION_DAYS`` before the latest event date. Older readings cannot
    be checked for duplicates, so they are appended to ``late_table`` instead.
    """
    keys_table = PartitionedTable(
        job.spark, f"{job.checkpoints}/{query_name}/keys", _RECENT_KEYS_SCHEMA
    )

    def aggregate_by_key(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*schemas.READING_KEY).agg(
            times.to_utc_date("event_ts").alias("event_date"), *aggregates
        )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        if cutoff_date := _evict_expired_keys(keys_table, batch_label):
            if not (
                late_readings := batch_df.filter(col("event_date") < cutoff_date)
            ).isEmpty():
                late_table.add(late_readings, batch_label)
            batch_df = batch_df.filter(col("event_date") >= cutoff_date)
        seen_keys = _read_overlapping_rows(keys_table, batch_df).filter(
            col("batch") != batch_label
        )
        new_keys = job.set_down(
            f"{query_name}/new",
            cleaning.exclude_existing_keys(batch_df, seen_keys).withColumn(
                "is_new", lit(True)
            ),
        )
        keys_table.append(new_keys.withColumn("batch", lit(batch_label)))
        flagged = batch_df.join(
            new_keys.select(*schemas.READING_KEY, "is_new"), schemas.READING_KEY, "left"
        )
        handler(flagged.fillna({"is_new": False}), batch_label)

    job.process(query_name, readings, process_batch, aggregate_by_key)


def _read_overlapping_rows(table: PartitionedTable, batch_df: DataFrame) -> DataFrame:
    """Read rows from the batch's date partitions whose ``event_ts`` is null or within the batch's time range."""
    partitions_agg = collect_set(partition_name("event_date"))
    partitions, *time_bounds = batch_df.agg(
        partitions_agg, unix_micros(F.min("event_ts")), unix_micros(F.max("event_ts"))
    ).first()
    in_range = col("event_ts").between(
        *(timestamp_micros(lit(micros).cast("long")) for micros in time_bounds)
    )
    return table.read_partitions(partitions).filter(in_range | isnull("event_ts"))


def _evict_expired_keys(keys_table: PartitionedTable, batch_label: str) -> date | None:
    """Evict keys expired as of earlier batches and return the retention cutoff date, which is stable across retries."""
    path = f"{keys_table.path}/_horizon"
    metadata = json.loads(storage.read_text_file(keys_table.spark, path) or "{}")
    if metadata.get("batch") != batch_label:
        latest_date = max(
            map(date.fromisoformat, keys_table.partitions()), default=None
        )
        cutoff_date = latest_date and str(
            date.fromordinal(max(latest_date.toordinal() - KEY_RETENTION_DAYS, 1))
        )
        keys_table.clear_partitions(
            day
            for day in keys_table.partitions()
            if (metadata.get("horizon") or "") <= day < cutoff_date
        )
        storage.write_note(
            keys_table.spark,
            path,
            json.dumps(metadata := {"batch": batch_label, "horizon": cutoff_date}),
        )
    return metadata["horizon"] and date.fromisoformat(metadata["horizon"])


def parse_readings(topic: DataFrame, *fields: str) -> DataFrame:
    """Parse each message's asset, event time and ``fields``, keeping its sequence, broker time and ``arrival``."""
    received = messages.with_arrival_order(topic).select(
        *schemas.MESSAGES.names, "arrival"
    )
    return cleaning.parse_timestamps(
        messages.decode(received, ["asset_id", "event_ts", *fields]), "event_ts"
    )


def is_on_time() -> Column:
    """Check that a message has an asset and an event time within tolerance of its broker time. Never null."""
    within_tolerance = (
        F.abs(times.elapsed("event_ts", "broker_ts")) <= ON_TIME_TOLERANCE_SECONDS
    )
    return isnotnull("asset_id") & coalesce(within_tolerance, lit(False))


def has_plausible_timestamp() -> Column:
    """Check that the event time would have passed the quality gate on arrival. Null if the time is missing."""
    age = times.elapsed("event_ts", "broker_ts")
    return age.between(
        -times.MAX_FUTURE_SKEW.total_seconds(), times.MAX_AGE.total_seconds()
    )
