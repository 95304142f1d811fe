"""A temporary data lake for a single query run, with the dataset staged in the layout the jobs expect."""

import math
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wellwarden.plans import gold, silver
from wellwarden.queries.inputs import Inputs
from wellwarden.session import run_concurrently, get_stream_partitions
from wellwarden.sources import layers, raw_files, serving, storage
from wellwarden.sources.scratch import scratch_folder
from wellwarden.sources.tables import PartitionedTable
from wellwarden.streaming import sources
from wellwarden.streaming.job import StreamJob

# Each stream partition writes several files per micro-batch, so smaller partitions are not worth the overhead.
_MIN_PARTITION_BYTES = 2**20


class StagingLake:
    """Paths for a new, empty data lake, with helpers that populate it row for row from ``data``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data = Inputs(spark, data_dir)
        self.root = scratch_folder(spark)
        self.feed = f"{self.root}/raw/telemetry"
        self.orders = f"{self.root}/raw/work_orders"
        self.failures = f"{self.root}/raw/failures"
        self.inbox = f"{self.root}/inbox"
        self.bronze = f"{self.root}/bronze"
        self.silver = f"{self.root}/silver"
        self.gold = f"{self.root}/gold"
        self.output = f"{self.root}/output"

    def prepare(self, *steps: Callable[[], object]) -> list:
        """Run independent steps concurrently and return their results."""
        return run_concurrently(self.spark, *steps)

    def export_feed(self) -> None:
        """Write the telemetry file feed as JSON Lines."""
        raw_files.write_telemetry(self.data.raw_readings(), self.feed)

    def export_orders(self) -> None:
        """Write the work orders as CSV."""
        raw_files.write_work_orders(self.data.raw_orders(), self.orders)

    def export_failures(self) -> None:
        """Write the failure log as JSON arrays."""
        raw_files.write_failures(self.data.raw_failures(), self.failures)

    def store_silver(self) -> None:
        """Write the file feed's cleaned readings to the batch silver table."""
        silver.store_silver(self.data.silver(), self.silver)

    def store_topic_silver(self) -> None:
        """Write the topic's cleaned readings to the streaming silver table."""
        silver.store_streamed_silver(self.data.topic_silver(), self.silver)

    def store_gold(self) -> PartitionedTable:
        """Build and write the gold table from the currently stored silver data."""
        readings_df = layers.read_silver(self.spark, self.silver)
        return gold.store_gold(
            readings_df, self.data.orders(), self.data.failure_log(), self.gold
        )

    def topic(self, order_by: Sequence[str] = ("message_seq",)) -> DataFrame:
        """Return a stream that replays all messages over several micro-batches."""
        return self.replay(self.data.messages(), self.inbox, order_by).read(self.spark)

    def replay(
        self, df: DataFrame, path: str, order_by: Sequence[str], batches: int = 3
    ) -> sources.FolderSource:
        """Append rows to ``path`` and return a source that replays them in micro-batches."""
        return sources.replay(
            df, path, order_by, batches, files_per_batch=self._stream_partitions
        )

    def messages_around(self, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
        """Split the messages into those received before ``cutoff`` and those received at or after it."""
        is_before_cutoff = col("broker_ts") < cutoff
        return self.data.messages().filter(
            is_before_cutoff
        ), self.data.messages().filter(~is_before_cutoff)

    def job(
        self, checkpoints: str = "checkpoints", every: str | None = None
    ) -> StreamJob:
        """Create a streaming job checkpointed in ``checkpoints``. By default it processes available data and stops."""
        return StreamJob(
            self.spark, f"{self.root}/{checkpoints}", every, self._stream_partitions
        )

    def serving_table(self) -> serving.CatalogTable:
        """Return a handle to a uniquely named serving table that does not exist yet."""
        name = f"{serving.DEFAULT_TABLE}_{uuid.uuid4().hex}"
        return serving.CatalogTable(self.spark, name, f"{self.root}/serving/{name}")

    @cached_property
    def _stream_partitions(self) -> int:
        size_bytes = storage.size_in_bytes(
            self.spark, self.data.path("telemetry_messages")
        )
        return min(
            get_stream_partitions(self.spark),
            1 + math.ceil(size_bytes / _MIN_PARTITION_BYTES),
        )
