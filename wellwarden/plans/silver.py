"""Jobs that build, rebuild and append to the silver layer."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    current_timestamp,
    monotonically_increasing_id,
)

from wellwarden import schemas
from wellwarden.operators import cleaning, messages
from wellwarden.sources import layers, raw_files, storage
from wellwarden.sources.scratch import materialize
from wellwarden.sources.sizing import create_sized_session
from wellwarden.sources.tables import PartitionedTable

log = logging.getLogger(__name__)


def store_silver(readings: DataFrame, silver_path: str) -> None:
    """Overwrite batch silver with cleaned readings, leaving streamed silver unchanged."""
    layers.batch_silver(readings.sparkSession, silver_path).replace(
        layers.as_batch_silver(readings)
    )
    log.info("wrote batch silver under %s", silver_path)


def store_streamed_silver(readings: DataFrame, silver_path: str) -> PartitionedTable:
    """Overwrite streamed silver with cleaned readings.

    The rows are not associated with any run, so every streaming job deduplicates against their keys.
    """
    table = layers.streamed_silver(readings.sparkSession, silver_path)
    table.replace(
        cleaning.union_silver(
            cleaning.with_event_date(readings), table.read_partitions([])
        )
    )
    return table


def read_cleaned_feed(spark: SparkSession, feed_path: str) -> DataFrame:
    """Read and clean a JSON Lines feed, deduplicating by asset and timestamp.

    The shuffle partition count scales with the feed size, so each task sorts in memory without spilling.
    """
    feed = raw_files.read_telemetry(create_sized_session(spark, feed_path), feed_path)
    return cleaning.build_silver(feed, "arrival").select(schemas.SILVER.names)


def read_cleaned_bronze(
    spark: SparkSession, bronze_path: str, start_date: date | None = None
) -> DataFrame:
    """Read and clean bronze, keeping the first message per asset and timestamp.

    If ``start_date`` is given, read only messages that arrived on or after that date.
    """
    bronze = messages.with_arrival_order(
        layers.bronze(spark, bronze_path).read(start_date)
    )
    return cleaning.build_silver(bronze, "arrival")


def build_silver(spark: SparkSession, feed_path: str, silver_path: str) -> DataFrame:
    """Clean a JSON Lines feed, write it to batch silver, and read it back."""
    store_silver(read_cleaned_feed(spark, feed_path), silver_path)
    return layers.batch_silver(spark, silver_path).read().select(schemas.SILVER.names)


def rebuild_from_bronze(
    spark: SparkSession, bronze_path: str, silver_path: str
) -> DataFrame:
    """Overwrite streamed silver by replaying bronze, and read it back with each retained row's ``message_seq``."""
    table = store_streamed_silver(read_cleaned_bronze(spark, bronze_path), silver_path)
    return table.read().select("message_seq", *schemas.SILVER.names)


def compare_with_silver(
    readings: DataFrame, silver_path: str
) -> tuple[DataFrame, DataFrame]:
    """Return cleaned topic readings in the batch silver schema, and all existing silver rows for the same dates.

    Create an empty batch silver table if none exists, so an interrupted append leaves a readable table.
    """
    spark = readings.sparkSession
    table = layers.batch_silver(spark, silver_path)
    incoming = materialize(layers.as_batch_silver(readings, layers.TOPIC_FEED))
    if not storage.exists(spark, table.path):
        table.replace(incoming.limit(0))
    return incoming, layers.read_silver(
        spark, silver_path, table.partitions_of(incoming)
    )


def merge_into_silver(readings: DataFrame, silver_path: str) -> DataFrame:
    """Idempotently append to batch silver, skipping keys already present anywhere in silver, and return the table."""
    table = layers.batch_silver(readings.sparkSession, silver_path)
    table.append(
        cleaning.exclude_existing_keys(*compare_with_silver(readings, silver_path))
    )
    return table.read()


def publish_as_messages(raw_readings: DataFrame, inbox_path: str) -> None:
    """Append raw readings to the streaming input directory as messages timestamped with the current time."""
    sequence = coalesce("line_no", monotonically_increasing_id())
    metadata = {"message_seq": sequence, "broker_ts": current_timestamp()}
    messages.encode(raw_readings).withColumns(metadata).select(
        schemas.MESSAGES.names
    ).write.mode("append").parquet(inbox_path)
