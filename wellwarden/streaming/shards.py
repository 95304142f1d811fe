"""Keyed tables for streaming jobs, hash-partitioned so that a batch touches only the shards containing its keys."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from wellwarden.operators.hot_keys import join_per_key
from wellwarden.schemas import LONG, build_schema
from wellwarden.sources import storage
from wellwarden.sources.scratch import scratch_folder
from wellwarden.sources.tables import PartitionedTable
from wellwarden.streaming.job import StreamJob

_SHARDS_PER_PARTITION = 4


@dataclass(frozen=True, kw_only=True)
class ShardedTable(PartitionedTable):
    """A table hash-partitioned on ``key`` into ``shards`` partitions."""

    key: str
    shards: int
    scratch: str

    @classmethod
    def open(
        cls,
        job: StreamJob,
        path: str,
        schema: StructType,
        key: str,
        shards: int | None,
        sorted_by: str | None = None,
    ) -> Self:
        """Open the table at ``path``. The shard count is persisted on creation and overrides any later request."""
        if shards is not None and shards < 1:
            raise ValueError("there must be at least one shard")
        spark = job.spark
        requested_shards = shards or _SHARDS_PER_PARTITION * job.partitions
        num_shards = int(
            storage.read_or_create_text_file(
                spark, f"{path}/_shards", lambda: requested_shards
            )
        )
        schema = build_schema(schema, shard=LONG)
        return cls(
            spark,
            path,
            schema,
            "shard",
            sorted_by,
            key=key,
            shards=num_shards,
            scratch=scratch_folder(spark),
        )

    def with_shard(self, df: DataFrame) -> DataFrame:
        """Add the ``shard`` column."""
        return df.withColumn("shard", pmod(xxhash64(self.key), lit(self.shards)))

    def read_for(
        self, batch_df: DataFrame, condition: Column | None = None
    ) -> DataFrame:
        """Read rows for the batch's non-null keys, optionally filtered. The result is valid until the next call."""
        existing = self.read_partitions(
            self.partitions_of(self.with_shard(batch_df))
        ).drop("shard")
        if condition is not None:
            existing = existing.filter(condition)
        return join_per_key(
            existing,
            batch_df.select(self.key).distinct(),
            self.key,
            scratch=self.scratch,
        )
