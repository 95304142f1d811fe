"""Ingestion queries: raw files, message payloads, individual cleaning steps, and the silver layer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wellwarden import schemas
from wellwarden.operators import cleaning, messages
from wellwarden.plans import silver
from wellwarden.queries import layers_sql
from wellwarden.queries.inputs import NOW, Inputs
from wellwarden.queries.layers_sql import PARSED_FEED_SQL, instant_sql, nan_to_null_sql
from wellwarden.queries.staging import StagingLake
from wellwarden.sources import layers, raw_files


def read_telemetry_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the file feed as JSON Lines and read it with the fixed schema. The only cleaning is NaN to null."""
    stage = StagingLake(spark, data_dir)
    stage.export_feed()
    return cleaning.null_nan_sensors(
        raw_files.read_telemetry(spark, stage.feed).drop("arrival")
    )


READ_TELEMETRY_JSONL_SQL = f"""
    SELECT * REPLACE ({", ".join(f"{nan_to_null_sql(name)} AS {name}" for name in schemas.SENSORS)})
    FROM telemetry_readings"""


def ingest_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export work orders as CSV and read them back with typed columns, keeping rows with unparseable timestamps."""
    stage = StagingLake(spark, data_dir)
    stage.export_orders()
    return raw_files.read_work_orders(spark, stage.orders)


INGEST_WORK_ORDERS_SQL = layers_sql.ORDERS_SQL


def ingest_failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the failure log as indented JSON arrays and read it back with typed columns."""
    stage = StagingLake(spark, data_dir)
    stage.export_failures()
    return raw_files.read_failures(spark, stage.failures)


INGEST_FAILURE_LOG_SQL = layers_sql.FAILURE_LOG_SQL


def decode_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the nine telemetry fields of each message without cleaning them."""
    return Inputs(spark, data_dir).bronze().drop("broker_ts")


DECODE_TELEMETRY_SQL = f"SELECT * EXCLUDE (broker_ts) FROM ({layers_sql.BRONZE_SQL})"


def encode_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the file feed as JSON messages for streaming jobs, and return each payload with its decoded fields."""
    stage = StagingLake(spark, data_dir)
    silver.publish_as_messages(stage.data.raw_readings(), stage.inbox)
    decoded = messages.decode_with_validity(
        spark.read.schema(schemas.MESSAGES).parquet(stage.inbox)
    )
    return decoded.select(
        col("message_seq").alias("line_no"), "payload", *schemas.TELEMETRY.names
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw timestamp string and its parsed value."""
    lines = (
        Inputs(spark, data_dir)
        .raw_readings()
        .select("line_no", col("event_ts").alias("time_text"), "event_ts")
    )
    return cleaning.parse_timestamps(lines, "event_ts")


PARSE_TIMESTAMPS_SQL = f"""
    SELECT line_no, event_ts AS time_text, {instant_sql("event_ts")} AS event_ts FROM telemetry_readings"""


def derive_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's event timestamp and UTC date."""
    return cleaning.with_event_date(parse_timestamps(spark, data_dir))


DERIVE_EVENT_DATE_SQL = (
    f"SELECT *, CAST(event_ts AS DATE) AS event_date FROM ({PARSE_TIMESTAMPS_SQL})"
)


def fill_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's temperature, filling missing values with 0."""
    return cleaning.fill_temperature(Inputs(spark, data_dir).raw_readings()).select(
        "line_no", "temperature_c"
    )


FILL_TEMPERATURE_SQL = f"SELECT line_no, coalesce(temperature_c, 0) AS temperature_c FROM ({PARSED_FEED_SQL})"


def null_negative_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's pressure, replacing negative values with null."""
    return cleaning.null_negative_pressure(
        Inputs(spark, data_dir).raw_readings()
    ).select("line_no", "pressure_kpa")


NULL_NEGATIVE_PRESSURE_SQL = f"""
    SELECT line_no, CASE WHEN pressure_kpa >= 0 THEN pressure_kpa END AS pressure_kpa FROM ({PARSED_FEED_SQL})"""


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by asset and timestamp, keeping the first line."""
    deduplicated = cleaning.deduplicate_readings(
        Inputs(spark, data_dir).raw_readings(), "line_no"
    )
    return deduplicated.select(*schemas.READING_KEY, "line_no")


DEDUPE_KEEP_FIRST_SQL = f"SELECT asset_id, event_ts, min(line_no) AS line_no FROM ({PARSED_FEED_SQL}) GROUP BY ALL"


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job: clean the JSON Lines feed, deduplicate by asset and timestamp, and write the result."""
    stage = StagingLake(spark, data_dir)
    stage.export_feed()
    return silver.build_silver(spark, stage.feed, stage.silver)


BUILD_SILVER_SQL = layers_sql.SILVER_SQL


def stored_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned readings to batch silver and read them back from the silver directory."""
    stage = StagingLake(spark, data_dir)
    stage.store_silver()
    return layers.read_silver(spark, stage.silver)


STORED_SILVER_SQL = layers_sql.SILVER_SQL


def read_stored_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds to the silver directory and read back all rows."""
    stage = StagingLake(spark, data_dir)
    stage.prepare(stage.store_silver, stage.store_topic_silver)
    return layers.read_silver(spark, stage.silver)


READ_STORED_SILVER_SQL = layers_sql.STACKED_SILVER_SQL


def union_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cleaned readings of both feeds. A reading present in both appears twice."""
    inputs = Inputs(spark, data_dir)
    return cleaning.union_silver(inputs.silver(), inputs.topic_silver())


UNION_SILVER_SQL = layers_sql.STACKED_SILVER_SQL


def normalize_units(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Return readings for sensor analysis: in-range timestamps only, in Celsius and kilopascals, not zero-filled."""
    return Inputs(spark, data_dir).readings(now)


NORMALIZE_UNITS_SQL = layers_sql.READINGS_SQL
