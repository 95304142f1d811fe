"""Streaming jobs that ingest the topic into the bronze and silver layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, when

from wellwarden import schemas
from wellwarden.operators import cleaning, messages
from wellwarden.schemas import BINARY, LONG, TIMESTAMP, STRING, build_schema
from wellwarden.sources import layers
from wellwarden.sources.tables import AppendTable
from wellwarden.streaming import dedupe
from wellwarden.streaming.job import StreamJob

_DEAD_LETTERS_SCHEMA = build_schema(
    message_seq=LONG, broker_ts=TIMESTAMP, reason=STRING, payload=BINARY
)


def write_bronze(job: StreamJob, topic: DataFrame, bronze_path: str) -> None:
    """Append every message to bronze, decoded but otherwise unmodified."""
    job.append("bronze", messages.decode(topic), layers.bronze(job.spark, bronze_path))


def write_silver(job: StreamJob, topic: DataFrame, silver_path: str) -> None:
    """Append cleaned readings to streamed silver, deduplicated by asset and event time however late they arrive."""
    readings = cleaning.clean_values(
        dedupe.parse_readings(topic, *schemas.READING_VALUES)
    )
    dedupe.append_deduplicated(
        job, "silver", readings, layers.streamed_silver(job.spark, silver_path)
    )


def ingest(
    job: StreamJob, topic: DataFrame, bronze_path: str, silver_path: str
) -> None:
    """Write one stream to both bronze and silver, each with its own checkpoint."""
    write_bronze(job, topic, bronze_path)
    write_silver(job, topic, silver_path)


def write_on_time_silver(
    job: StreamJob, topic: DataFrame, silver_path: str, untimely_path: str
) -> None:
    """Write on-time messages as ``write_silver`` does, and route the rest to a separate bronze table.

    Each batch then reads only the stored keys within an hour of its arrival time. A key is never read again once no
    on-time duplicate can arrive, and no data is lost however far a partition lags.
    """
    readings = cleaning.clean_values(
        dedupe.parse_readings(topic, *schemas.READING_VALUES)
    ).filter(dedupe.is_on_time())
    dedupe.append_deduplicated(
        job, "timely_silver", readings, layers.streamed_silver(job.spark, silver_path)
    )
    untimely = _parse_event_ts_keeping_raw(messages.decode(topic)).filter(
        ~dedupe.is_on_time()
    )
    job.append(
        "untimely",
        _restore_raw_event_ts(untimely),
        layers.bronze(job.spark, untimely_path),
    )


def dead_letter_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of rejected messages, each with its rejection reason and raw payload."""
    return AppendTable(spark, path, _DEAD_LETTERS_SCHEMA)


def route_dead_letters(
    job: StreamJob, topic: DataFrame, accepted_path: str, rejected_path: str
) -> None:
    """Route messages that would fail the quality gate to a dead-letter table, and the rest to a bronze table."""
    reason = (
        when(~col("readable"), "unreadable")
        .when(isnull("asset_id"), "no_asset")
        .when(isnull("event_ts"), "bad_time")
        .when(~dedupe.has_plausible_timestamp(), "out_of_range")
    )
    classified = _parse_event_ts_keeping_raw(
        messages.decode_with_validity(topic)
    ).withColumn("reason", reason)
    job.append(
        "rejected",
        classified.filter(isnotnull("reason")),
        dead_letter_table(job.spark, rejected_path),
    )
    job.append(
        "accepted",
        _restore_raw_event_ts(classified.filter(isnull("reason"))),
        layers.bronze(job.spark, accepted_path),
    )


def _parse_event_ts_keeping_raw(decoded: DataFrame) -> DataFrame:
    return cleaning.parse_timestamps(
        decoded.withColumn("sent_ts", col("event_ts")), "event_ts"
    )


def _restore_raw_event_ts(df: DataFrame) -> DataFrame:
    return df.withColumn("event_ts", col("sent_ts"))
