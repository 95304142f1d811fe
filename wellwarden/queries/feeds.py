"""Audits of the two telemetry feeds: duplicates, cleaning impact, reconciliation, schema drift and volume."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wellwarden import schemas
from wellwarden.analytics import feeds, sketches
from wellwarden.operators import cleaning, messages
from wellwarden.plans import register
from wellwarden.queries import layers_sql
from wellwarden.queries.inputs import NOW, Inputs
from wellwarden.queries.layers_sql import PARSED_FEED_SQL, SILVER_SQL
from wellwarden.queries.staging import StagingLake

_VALUES = ", ".join(schemas.READING_VALUES)


def duplicate_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reading keys in the file feed and report whether their values conflict."""
    return feeds.find_duplicate_keys(Inputs(spark, data_dir).raw_readings())


DUPLICATE_READING_KEYS_SQL = f"""
    SELECT asset_id, event_ts, count(*) AS copies, count(DISTINCT ({_VALUES})) AS versions,
           min(line_no) AS first_line_no, max(line_no) AS last_line_no
    FROM ({PARSED_FEED_SQL}) GROUP BY asset_id, event_ts HAVING copies > 1"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw readings dropped or modified by cleaning, per asset."""
    return feeds.cleaning_audit(Inputs(spark, data_dir).raw_readings())


CLEANING_AUDIT_SQL = f"""
    SELECT asset_id, count(*) AS raw_rows, count(*) FILTER (event_ts IS NULL) AS bad_time_rows,
           count(*) FILTER (kept) AS silver_rows, count(*) FILTER (NOT kept) AS dropped_rows,
           count(*) FILTER (kept AND temperature_c IS NULL) AS filled_temperatures,
           count(*) FILTER (kept AND pressure_kpa < 0) AS nulled_pressures,
           count(*) FILTER (kept AND asset_id IS NOT NULL AND event_ts IS NOT NULL) AS gold_readings
    FROM (SELECT *, line_no = min(line_no) OVER (PARTITION BY asset_id, event_ts) AS kept FROM ({PARSED_FEED_SQL}))
    GROUP BY asset_id"""


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count file-only, topic-only, matching and conflicting readings per day."""
    inputs = Inputs(spark, data_dir)
    return feeds.reconcile(inputs.silver(), inputs.topic_silver())


RECONCILE_FEEDS_SQL = f"""
    WITH stacked AS (
        SELECT *, 'file' AS feed FROM ({SILVER_SQL}) UNION ALL SELECT *, 'topic' FROM ({layers_sql.TOPIC_SILVER_SQL}))
    SELECT CAST(event_ts AS DATE) AS event_date,
           count(*) FILTER (feeds = ['file']) AS file_only,
           count(*) FILTER (feeds = ['topic']) AS topic_only,
           count(*) FILTER (len(feeds) = 2 AND versions = 1) AS both_equal,
           count(*) FILTER (versions = 2) AS both_different
    FROM (SELECT event_ts, list(feed) AS feeds, count(DISTINCT ({_VALUES})) AS versions FROM stacked
          WHERE asset_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY asset_id, event_ts)
    GROUP BY ALL"""


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift on the topic: JSON field names, their types, and when each was first and last seen."""
    return feeds.profile_payload_fields(Inputs(spark, data_dir).payloads())


PAYLOAD_FIELD_CENSUS_SQL = f"""
    WITH members AS (
        SELECT message_seq, broker_ts, unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind,
               generate_subscripts(json_keys(body), 1) AS place
        FROM ({layers_sql.MESSAGE_BODIES_SQL}))
    SELECT field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS messages, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
           field_name IN {tuple(schemas.TELEMETRY.names)} AS in_schema
    FROM (FROM members QUALIFY place = max(place) OVER (PARTITION BY message_seq, field_name)) GROUP BY ALL"""


def _union_feeds(inputs: Inputs, fields: list[str]) -> DataFrame:
    return (
        inputs.raw_readings()
        .select(fields)
        .unionByName(messages.decode(inputs.payloads(), fields).select(fields))
    )


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct assets and readings across both feeds per day, per week and overall, using daily sketches."""
    stage = StagingLake(spark, data_dir)
    daily_sketches = sketches.daily_cardinality_sketches(
        _union_feeds(stage.data, schemas.READING_KEY)
    )
    daily_sketches.write.parquet(stage.output)
    return sketches.cardinality_by_period(
        spark.read.schema(daily_sketches.schema).parquet(stage.output)
    )


def approx_chatty_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: assets that account for at least 1% of all rows across both feeds."""
    return sketches.find_heavy_hitter_assets(
        _union_feeds(Inputs(spark, data_dir), ["asset_id"])
    )


def build_asset_register(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = NOW,
    reporting_hours: float = register.REPORTING_HOURS,
    silent_days: float = register.SILENT_DAYS,
    path: str | None = None,
) -> DataFrame:
    """Normalize asset IDs from all sources and classify each asset as reporting, silent, retired or unmonitored."""
    stage = StagingLake(spark, data_dir)
    inputs = stage.data
    topic_readings = messages.decode(inputs.payloads(), schemas.READING_KEY)
    readings = cleaning.parse_timestamps(
        cleaning.union_silver(inputs.raw_readings(), topic_readings), "event_ts"
    )
    sources = readings, inputs.orders(), inputs.failure_log()
    return register.store_register(
        *sources, path or stage.output, now, reporting_hours, silent_days
    )


BUILD_ASSET_REGISTER_SQL = rf"""
    WITH sightings AS (
        SELECT asset_id AS spelling, event_ts AS seen_ts, event_ts AS reading_ts FROM ({layers_sql.STACKED_SILVER_SQL})
        UNION ALL SELECT asset_id, start_ts, NULL FROM ({layers_sql.ORDERS_SQL})
        UNION ALL SELECT asset_id, failure_ts, NULL FROM ({layers_sql.FAILURE_LOG_SQL}))
    SELECT regexp_replace(translate(trim(spelling, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                          '[\x{{2010}}-\x{{2015}}]', '-', 'g') AS asset_id,
           count(DISTINCT spelling) AS spellings, min(seen_ts) AS first_seen_ts, max(seen_ts) AS last_seen_ts,
           max(reading_ts) AS last_reading_ts,
           CASE WHEN last_reading_ts IS NULL THEN 'unmonitored' WHEN last_reading_ts >= '2025-04-27' THEN 'reporting'
                WHEN last_seen_ts >= '2025-04-21' THEN 'silent' ELSE 'retired' END AS state
    FROM sightings WHERE trim(spelling, ' ') <> '' AND seen_ts BETWEEN '2024-04-28' AND '2025-04-28' GROUP BY 1"""
