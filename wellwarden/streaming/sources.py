"""Kafka and file streaming sources.

Both sources provide ``message_seq``, ``broker_ts`` and ``payload``, so either can feed any job. A topic also provides
``topic_partition`` and ``topic_offset``, which ``messages.with_arrival_order`` uses to order its messages.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft, struct, unix_millis, xxhash64
from pyspark.sql.types import StructType

from wellwarden import schemas
from wellwarden.session import get_stream_partitions
from wellwarden.sources import storage

_PARTITION_BITS = 16
_SAMPLE_ROWS_PER_BATCH = 100


@dataclass(frozen=True)
class TopicSource:
    """A Kafka topic; Spark's Kafka connector must be on the classpath.

    A job without a checkpoint starts at ``since`` if set, otherwise at the latest offsets.
    """

    servers: str
    topic: str
    since: datetime | None = None
    messages_per_batch: int | None = None
    extra_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        """Return the Kafka connector options."""
        options = {"kafka.bootstrap.servers": self.servers, "subscribe": self.topic}
        if self.since is None:
            options["startingOffsets"] = "latest"
        else:
            options["startingTimestamp"] = str(round(self.since.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return {**options, **self.extra_options}

    def from_latest(self, spark: SparkSession, checkpoints: str) -> Self:
        """Return a copy that skips the backlog. The connector checkpoints the starting offsets itself."""
        return replace(self, since=None)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream of messages."""
        return as_messages(
            spark.readStream.format("kafka").options(**self.options()).load()
        )


def as_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``message_seq`` is unique, but ordered only within a partition."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_seq"),
        col("timestamp").alias("broker_ts"),
        col("value").alias("payload"),
        col("partition").alias("topic_partition"),
        col("offset").alias("topic_offset"),
    )


@dataclass(frozen=True)
class FolderSource:
    """A directory of incoming Parquet files, read oldest first. Messages received before ``since`` are skipped."""

    path: str
    since: datetime | None = None
    files_per_batch: int | None = None
    schema: StructType = field(default_factory=lambda: schemas.MESSAGES)
    written_after_millis: int | None = None

    def from_latest(self, spark: SparkSession, checkpoints: str) -> Self:
        """Return a copy that skips the files that existed when this was first called with ``checkpoints``."""
        folder = storage.require_exists(spark, self.path, "message folder")
        start_millis = storage.read_or_create_text_file(
            spark,
            f"{checkpoints}/joined_at",
            lambda: storage.wait_for_clock_tick(spark, folder),
        )
        return replace(self, written_after_millis=int(start_millis))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the directory as a stream."""
        reader = spark.readStream.schema(self.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        stream = reader.parquet(
            storage.require_exists(spark, self.path, "message folder")
        )
        if self.written_after_millis is not None:
            stream = stream.filter(
                unix_millis("_metadata.file_modification_time")
                > self.written_after_millis
            )
        return (
            stream
            if self.since is None
            else stream.filter(col("broker_ts") >= self.since)
        )


def replay(
    df: DataFrame,
    path: str,
    order_cols: Sequence[str],
    batches: int = 3,
    files_per_batch: int | None = None,
) -> FolderSource:
    """Append ``df`` to a directory and return a source that replays it in batches ordered by ``order_cols``.

    Range boundaries are estimated from a sample. The ranges are written sequentially, each with the same number of
    files, so file modification times follow the batch order on any storage backend.
    """
    spark = df.sparkSession
    sample_df = (
        df.select(*order_cols)
        .dropna()
        .orderBy(xxhash64(*order_cols))
        .limit(_SAMPLE_ROWS_PER_BATCH * batches)
    )
    sample = sorted(sample_df.collect())
    boundaries = sorted(
        {sample[len(sample) * index // batches] for index in range(batches) if sample}
    )[1:]
    # A table small enough to be sampled in full needs only one file per batch.
    num_files = (
        (files_per_batch or get_stream_partitions(spark))
        if len(sample) == _SAMPLE_ROWS_PER_BATCH * batches
        else 1
    )
    boundary_conditions = (
        struct(*order_cols) >= struct(*map(lit, boundary)).cast(sample_df.schema)
        for boundary in boundaries
    )
    batch_index = sum(
        (condition.cast("int") for condition in boundary_conditions), lit(0)
    )

    def count_files() -> int:
        return len(storage.glob(spark, f"{path}/part-*.parquet"))

    for index in range(len(boundaries) + 1):
        storage.wait_for_clock_tick(spark, path)
        target_file_count = count_files() + num_files
        df.filter(batch_index == index).repartition(num_files).write.mode(
            "append"
        ).parquet(path)
        for _ in range(target_file_count - count_files()):
            df.limit(0).write.mode("append").parquet(path)
    return FolderSource(path, files_per_batch=num_files, schema=df.schema)
