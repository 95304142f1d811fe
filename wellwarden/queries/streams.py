"""Streaming queries. Each runs a job over a replay of the dataset's messages and returns the stored output."""

from dataclasses import replace
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from wellwarden import schemas
from wellwarden.operators import cleaning, messages
from wellwarden.queries import layers_sql
from wellwarden.queries.layers_sql import (
    PARSED_TOPIC_SQL,
    SILVER_COLUMNS,
    TOPIC_SILVER_SQL,
    cleaned_sql,
    elapsed_sql,
)
from wellwarden.queries.staging import StagingLake
from wellwarden.schemas import LONG, DATE, TIMESTAMP, STRING, build_schema
from wellwarden.sources import layers
from wellwarden.sources.tables import AppendTable, PartitionedTable
from wellwarden.streaming import dedupe, events, history, ingest, live_tables, sources

SUBSCRIBED_AT = datetime(2025, 4, 17, tzinfo=UTC)
STOPPED_AT = datetime(2025, 4, 22, tzinfo=UTC)
RESTARTED_AT = datetime(2025, 4, 22, 6, tzinfo=UTC)

_ARRIVAL_ORDER = ["broker_ts", "message_seq"]
_DEDUPED_MESSAGES_SCHEMA = build_schema(
    message_seq=LONG,
    asset_id=STRING,
    event_ts=TIMESTAMP,
    run_id=STRING,
    event_date=DATE,
)

_LAG_SQL = elapsed_sql("event_ts", "broker_ts")
_TIMELY_SQL = (
    f"FROM ({PARSED_TOPIC_SQL}) WHERE asset_id IS NOT NULL AND abs({_LAG_SQL}) <= 3600"
)
_PLAUSIBLE_LAG_SQL = f"{_LAG_SQL} BETWEEN -86400 AND 365 * 86400"
_DOWN_INSTANTS_SQL = f"""
    SELECT DISTINCT asset_id, event_ts FROM ({PARSED_TOPIC_SQL})
    WHERE status = 'DOWN' AND asset_id IS NOT NULL AND event_ts IS NOT NULL"""


def _read_without_partition_column(table: PartitionedTable) -> DataFrame:
    return table.read().drop(table.partition)


def _ingest(lake: StagingLake, source: sources.FolderSource, checkpoints: str) -> None:
    with lake.job(checkpoints) as job:
        ingest.ingest(job, source.read(lake.spark), lake.bronze, lake.silver)


def _count_rows_per_asset(**tables: DataFrame) -> DataFrame:
    tagged_dfs = [
        df.select("asset_id", lit(name).alias("table")) for name, df in tables.items()
    ]
    count_exprs = [count_if(col("table") == name).alias(name) for name in tables]
    return (
        reduce(DataFrame.unionByName, tagged_dfs).groupBy("asset_id").agg(*count_exprs)
    )


def read_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw messages exactly as a streaming job receives them."""
    lake = StagingLake(spark, data_dir)
    table = AppendTable(spark, lake.output, schemas.MESSAGES)
    with lake.job() as job:
        job.append("messages", lake.topic(), table)
    return table.read()


READ_MESSAGE_STREAM_SQL = (
    f"SELECT message_seq, broker_ts, payload FROM ({layers_sql.MESSAGE_BODIES_SQL})"
)


def stream_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and append every message to bronze, including duplicate and malformed messages."""
    lake = StagingLake(spark, data_dir)
    with lake.job() as job:
        ingest.write_bronze(job, lake.topic(), lake.bronze)
    return layers.bronze(spark, lake.bronze).read().drop("broker_ts", "topic_partition")


STREAM_BRONZE_SQL = f"SELECT * EXCLUDE (broker_ts) FROM ({layers_sql.BRONZE_SQL})"


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, keeping the first message for each asset and event timestamp."""
    lake = StagingLake(spark, data_dir)
    table = PartitionedTable(spark, lake.output, _DEDUPED_MESSAGES_SCHEMA)
    with lake.job() as job:
        dedupe.append_deduplicated(
            job, "first_arrivals", dedupe.parse_readings(lake.topic()), table
        )
    return _read_without_partition_column(table).drop("run_id")


STREAM_DEDUPE_SQL = f"SELECT min(message_seq) AS message_seq, asset_id, event_ts FROM ({PARSED_TOPIC_SQL}) GROUP BY ALL"


def write_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stream to silver without writing bronze."""
    lake = StagingLake(spark, data_dir)
    with lake.job() as job:
        ingest.write_silver(job, lake.topic(), lake.silver)
    return layers.read_silver(spark, lake.silver)


WRITE_SILVER_STREAM_SQL = TOPIC_SILVER_SQL


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingestion job, which writes bronze and silver from one stream, and return silver."""
    lake = StagingLake(spark, data_dir)
    with lake.job() as job:
        ingest.ingest(job, lake.topic(), lake.bronze, lake.silver)
    return layers.read_silver(spark, lake.silver)


STREAM_INGEST_SQL = TOPIC_SILVER_SQL


def stream_live_topic(
    spark: SparkSession,
    data_dir: str,
    *,
    source: sources.TopicSource | sources.FolderSource | None = None,
    subscribed_at: datetime = SUBSCRIBED_AT,
    paused_at: datetime = STOPPED_AT,
) -> DataFrame:
    """Run ingestion as in production, continuously from the latest offset, and return row counts per asset.

    If ``source`` is given, it is consumed until one of the writes terminates. Otherwise a directory simulates the
    broker: messages before ``subscribed_at`` form the backlog, and the rest are published while the job runs, in two
    batches split at ``paused_at``. The job is stopped once it has caught up.
    """
    lake = StagingLake(spark, data_dir)
    backlog_df, live_df = lake.messages_around(subscribed_at)
    if source is None:
        backlog_df.write.parquet(lake.inbox)
    with lake.job(every="200 milliseconds") as job:
        topic = (source or sources.FolderSource(lake.inbox)).from_latest(
            spark, job.checkpoints
        )
        ingest.ingest(job, topic.read(spark), lake.bronze, lake.silver)
        if source is None:
            for batch_filter in (
                col("broker_ts") < paused_at,
                col("broker_ts") >= paused_at,
            ):
                live_df.filter(batch_filter).write.mode("append").parquet(lake.inbox)
                job.catch_up()
            job.stop()
    bronze_df = layers.bronze(spark, lake.bronze).read()
    silver_df = layers.read_silver(spark, lake.silver)
    return _count_rows_per_asset(bronze_rows=bronze_df, silver_rows=silver_df)


STREAM_LIVE_TOPIC_SQL = f"""
    SELECT asset_id, count(*) AS bronze_rows, count(DISTINCT [event_ts]) AS silver_rows
    FROM ({PARSED_TOPIC_SQL}) WHERE broker_ts >= TIMESTAMP '2025-04-17' GROUP BY asset_id"""


def stream_resume(
    spark: SparkSession, data_dir: str, *, stopped_at: datetime = STOPPED_AT
) -> DataFrame:
    """Count bronze and silver rows per asset when ingestion stops midway and after it resumes from checkpoints."""
    lake = StagingLake(spark, data_dir)
    bronze = layers.bronze(spark, lake.bronze)
    before_df, after_df = lake.messages_around(stopped_at)
    _ingest(
        lake,
        lake.replay(before_df, lake.inbox, _ARRIVAL_ORDER, batches=2),
        "checkpoints",
    )
    # Committed files are listed at read time, so these DataFrames are unaffected by later writes.
    snapshots = {
        "bronze_first": bronze.read(),
        "silver_first": layers.read_silver(spark, lake.silver),
    }
    _ingest(
        lake,
        lake.replay(after_df, lake.inbox, _ARRIVAL_ORDER, batches=2),
        "checkpoints",
    )
    return _count_rows_per_asset(
        **snapshots,
        bronze_rows=bronze.read(),
        silver_rows=layers.read_silver(spark, lake.silver),
    )


STREAM_RESUME_SQL = f"""
    SELECT asset_id, count(*) FILTER (early) AS bronze_first, count(DISTINCT [event_ts]) FILTER (early) AS silver_first,
           count(*) AS bronze_rows, count(DISTINCT [event_ts]) AS silver_rows
    FROM (SELECT *, broker_ts < TIMESTAMP '2025-04-22' AS early FROM ({PARSED_TOPIC_SQL})) GROUP BY asset_id"""


def stream_checkpoint_reset(
    spark: SparkSession,
    data_dir: str,
    *,
    stopped_at: datetime = STOPPED_AT,
    restarted_at: datetime = RESTARTED_AT,
) -> DataFrame:
    """Count missed messages and duplicate keys per asset when ingestion stops and restarts with new checkpoints."""
    lake = StagingLake(spark, data_dir)
    before_df, after_df = lake.messages_around(stopped_at)
    initial_source, backlog_source = lake.prepare(
        lambda: lake.replay(
            before_df, f"{lake.inbox}/before", _ARRIVAL_ORDER, batches=2
        ),
        lambda: lake.replay(after_df, f"{lake.inbox}/after", _ARRIVAL_ORDER, batches=2),
    )
    _ingest(lake, initial_source, "stale_checkpoints")
    _ingest(lake, replace(backlog_source, since=restarted_at), "fresh_checkpoints")

    silver_df = layers.read_silver(spark, lake.silver)
    return _count_rows_per_asset(
        bronze_rows=layers.bronze(spark, lake.bronze).read(),
        missed_messages=messages.decode(
            after_df.filter(col("broker_ts") < restarted_at), ["asset_id"]
        ),
        silver_rows=silver_df,
        repeated_keys=silver_df.groupBy(*schemas.READING_KEY)
        .count()
        .filter(col("count") > 1),
    )


STREAM_CHECKPOINT_RESET_SQL = f"""
    SELECT asset_id, count(run) AS bronze_rows, count(*) - count(run) AS missed_messages,
           count(DISTINCT (run, event_ts)) FILTER (run IS NOT NULL) AS silver_rows,
           silver_rows - count(DISTINCT [event_ts]) FILTER (run IS NOT NULL) AS repeated_keys
    FROM (SELECT *, CASE WHEN broker_ts < TIMESTAMP '2025-04-22' THEN 1
                         WHEN broker_ts >= TIMESTAMP '2025-04-22 06:00:00' THEN 2 END AS run
          FROM ({PARSED_TOPIC_SQL}))
    GROUP BY asset_id"""


def stream_dedupe_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages that arrive within an hour of their event time to silver, deduplicating with bounded state."""
    lake = StagingLake(spark, data_dir)
    with lake.job() as job:
        ingest.write_on_time_silver(
            job, lake.topic(_ARRIVAL_ORDER), lake.silver, untimely_path=lake.output
        )
    return layers.read_silver(spark, lake.silver)


STREAM_DEDUPE_BOUNDED_SQL = (
    f"SELECT {SILVER_COLUMNS} FROM ({cleaned_sql(_TIMELY_SQL, 'message_seq')})"
)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages that would fail the quality gate to a dead-letter table, with the reason and raw payload."""
    lake = StagingLake(spark, data_dir)
    with lake.job() as job:
        ingest.route_dead_letters(
            job, lake.topic(), accepted_path=lake.bronze, rejected_path=lake.output
        )
    return ingest.dead_letter_table(spark, lake.output).read()


STREAM_DEAD_LETTERS_SQL = f"""
    SELECT message_seq, broker_ts,
           CASE WHEN body IS NULL THEN 'unreadable' WHEN asset_id IS NULL THEN 'no_asset'
                WHEN event_ts IS NULL THEN 'bad_time' WHEN NOT {_PLAUSIBLE_LAG_SQL} THEN 'out_of_range' END AS reason,
           payload
    FROM ({layers_sql.MESSAGE_BODIES_SQL}) JOIN ({PARSED_TOPIC_SQL}) USING (message_seq, broker_ts)
    WHERE reason IS NOT NULL"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly topic metrics: message volume, unusable messages and arrival lag."""
    lake = StagingLake(spark, data_dir)
    with lake.job() as job:
        table = live_tables.feed_health(job, lake.topic(), lake.output)
    return _read_without_partition_column(table)


STREAM_FEED_HEALTH_SQL = f"""
    SELECT date_trunc('hour', broker_ts) AS hour_start, count(*) AS messages, count(*) - count(lag) AS unusable,
           count(*) FILTER (lag > 3600) AS late, count(*) FILTER (lag < 0) AS early, max(lag) AS max_lag_seconds
    FROM (SELECT *, CASE WHEN asset_id IS NOT NULL THEN {_LAG_SQL} END AS lag FROM ({PARSED_TOPIC_SQL})) GROUP BY ALL"""


def stream_live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain gold from the stream, updating each asset-day as its readings arrive."""
    lake = StagingLake(spark, data_dir)
    with lake.job() as job:
        live_tables.live_kpis(
            job, lake.topic(), lake.data.orders(), lake.data.failure_log(), lake.gold
        )
    return layers.gold(spark, lake.gold).read()


STREAM_LIVE_KPIS_SQL = layers_sql.gold_sql(TOPIC_SILVER_SQL)


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each asset's latest status and sensor values from the stream."""
    lake = StagingLake(spark, data_dir)
    with lake.job() as job:
        table = live_tables.latest_state(job, lake.topic(), lake.output)
    return _read_without_partition_column(table)


_COUNTING_SQL = (
    f"FROM ({PARSED_TOPIC_SQL}) WHERE asset_id IS NOT NULL AND {_PLAUSIBLE_LAG_SQL}"
)

STREAM_LATEST_STATE_SQL = f"""
    SELECT message_seq, {SILVER_COLUMNS} FROM ({cleaned_sql(_COUNTING_SQL, "message_seq")})
    QUALIFY event_ts = max(event_ts) OVER (PARTITION BY asset_id)"""


def stream_vibration_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-vibration readings in six-hour sliding windows and alert on windows with three or more."""
    lake = StagingLake(spark, data_dir)
    with lake.job() as job:
        table = live_tables.vibration_alerts(
            job, lake.topic(_ARRIVAL_ORDER), lake.output
        )
    return _read_without_partition_column(table)


STREAM_VIBRATION_ALERTS_SQL = f"""
    SELECT asset_id, date_trunc('hour', event_ts) - to_hours(back) AS window_start,
           count(DISTINCT event_ts) AS high_readings, max(vibration_mm_s) AS max_vibration_mm_s,
           count(DISTINCT event_ts) >= 3 AS alert
    FROM (SELECT *, unnest(range(6)) AS back FROM ({_TIMELY_SQL}) WHERE vibration_mm_s > 4.5) GROUP BY ALL"""


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each asset's readings, splitting on gaps longer than three hours. Open sessions are included."""
    lake = StagingLake(spark, data_dir)
    with lake.job() as job:
        table = live_tables.reporting_sessions(
            job, lake.topic(_ARRIVAL_ORDER), lake.output
        )
    return _read_without_partition_column(table)


STREAM_REPORTING_SESSIONS_SQL = f"""
    WITH heard AS MATERIALIZED (SELECT DISTINCT asset_id, event_ts FROM ({_TIMELY_SQL})),
    starts AS (
        SELECT asset_id, event_ts AS session_start FROM heard
        QUALIFY (event_ts <= lag(event_ts) OVER (PARTITION BY asset_id ORDER BY event_ts) + to_hours(3)) IS NOT TRUE)
    SELECT h.asset_id, session_start, max(event_ts) AS session_end, count(*) AS readings
    FROM heard h ASOF JOIN starts s ON s.asset_id = h.asset_id AND event_ts >= session_start
    GROUP BY h.asset_id, session_start"""


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event when an asset transitions between RUNNING and DOWN, with the previous status's duration."""
    lake = StagingLake(spark, data_dir)
    with lake.job() as job:
        table = events.status_changes(job, lake.topic(), lake.output)
    return table.read()


STREAM_STATUS_CHANGES_SQL = f"""
    WITH accepted AS (
        FROM ({_TIMELY_SQL}) WHERE status IN ('RUNNING', 'DOWN')
        QUALIFY coalesce(event_ts > max(event_ts) OVER (
            PARTITION BY asset_id ORDER BY message_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)),
    changes AS (
        FROM accepted QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY asset_id ORDER BY message_seq))
    SELECT message_seq, asset_id, event_ts, status, lag(status) OVER arrival AS previous_status,
           {elapsed_sql("lag(event_ts) OVER arrival", "event_ts", 60)} AS previous_minutes
    FROM changes WINDOW arrival AS (PARTITION BY asset_id ORDER BY message_seq)"""


def stream_failure_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed failure to the DOWN readings that confirm it within the next two hours."""
    lake = StagingLake(spark, data_dir)
    messages_df, failures_df = lake.prepare(
        lake.topic,
        lambda: lake.replay(
            lake.data.raw_failures(), lake.failures, ["failure_ts"]
        ).read(spark),
    )
    with lake.job() as job:
        table = events.failure_confirmation(
            job, messages_df, cleaning.type_failures(failures_df), lake.output
        )
    return _read_without_partition_column(table)


STREAM_FAILURE_CONFIRMATION_SQL = f"""
    SELECT f.asset_id, failure_ts, count(event_ts) AS down_readings, min(event_ts) AS first_down_ts
    FROM ({layers_sql.FAILURES_SQL}) f LEFT JOIN ({_DOWN_INSTANTS_SQL}) d
      ON d.asset_id = f.asset_id AND event_ts BETWEEN failure_ts AND failure_ts + INTERVAL 2 HOUR
    GROUP BY f.asset_id, failure_ts"""


def stream_unexplained_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each streamed DOWN reading that is not covered by a work order."""
    lake = StagingLake(spark, data_dir)
    with lake.job() as job:
        table = events.unexplained_down(
            job, lake.topic(), lake.data.orders(), lake.output
        )
    return table.read()


STREAM_UNEXPLAINED_DOWN_SQL = f"""
    SELECT d.asset_id, event_ts, max(end_ts) FILTER (end_ts <= event_ts) AS last_order_end
    FROM ({_DOWN_INSTANTS_SQL}) d LEFT JOIN ({layers_sql.ORDERS_SQL}) o ON o.asset_id = d.asset_id
    GROUP BY d.asset_id, event_ts HAVING count(*) FILTER (start_ts <= event_ts AND event_ts < end_ts) = 0"""


def stream_work_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain SCD Type 2 work order history from a change stream that may contain late or duplicate changes."""
    lake = StagingLake(spark, data_dir)
    changes_df = lake.replay(
        lake.data.order_changes(), lake.inbox, ["change_seq"]
    ).read(spark)
    with lake.job() as job:
        table = history.work_order_history(job, changes_df, lake.output)
    return _read_without_partition_column(table)


_ORDER_FIELDS = ", ".join(schemas.WORK_ORDERS.names)

STREAM_WORK_ORDER_HISTORY_SQL = f"""
    WITH counting AS (
        SELECT *, CASE WHEN deleted IS NOT TRUE THEN struct_pack({_ORDER_FIELDS}) END AS version
        FROM ({layers_sql.typed_orders_sql(layers_sql.changes_sql("work_order_changes"))})
        QUALIFY change_seq = max(change_seq) OVER (PARTITION BY order_key, recorded_ts)),
    turning AS (
        FROM counting QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY order_key ORDER BY recorded_ts))
    SELECT order_key, recorded_ts AS valid_from,
           lead(recorded_ts) OVER (PARTITION BY order_key ORDER BY recorded_ts) AS valid_to, {_ORDER_FIELDS}
    FROM turning QUALIFY deleted IS NOT TRUE"""
