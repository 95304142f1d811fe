"""Resequence messages into a single arrival order per asset, from a topic ordered only within each partition."""

import json
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from wellwarden.operators import messages, timeline
from wellwarden.schemas import BINARY, LONG, TIMESTAMP, INTEGER, STRING, build_schema
from wellwarden.session import create_local_df
from wellwarden.sources import storage
from wellwarden.sources.tables import AppendTable
from wellwarden.streaming.job import StreamJob
from wellwarden.streaming.shards import ShardedTable

RECORDS_SCHEMA = build_schema(
    topic_partition=INTEGER, topic_offset=LONG, broker_ts=TIMESTAMP, payload=BINARY
)

_BUFFERED_RECORDS_SCHEMA = build_schema(RECORDS_SCHEMA, asset_id=STRING)
_ASSET_SEQ_SCHEMA = build_schema(asset_id=STRING, asset_seq=LONG)
_QUERY_NAME = "resequence"
_MIN_TIMESTAMP_MICROS = -(2**62)

# A message's sort key within the topic: broker timestamp in microseconds, partition and offset.
Position = list[int]


@dataclass
class _Progress:
    """State after the last completed step: the highest position in each partition and each pending buffer slot."""

    steps: int = 0
    label: str = ""
    frontiers: dict[str, Position] = field(default_factory=dict)
    waiting: dict[str, Position] = field(default_factory=dict)


class Resequencer:
    """Appends messages to ``released`` with their ``asset_seq``, as soon as no partition can deliver an earlier one.

    Each batch is written once to a free buffer slot in the checkpoint, and is reread until fully released. The only
    state outside tables is one position per partition and per slot. Nothing is released until every partition has
    delivered, so an idle partition blocks the others until ``flush``.
    """

    def __init__(
        self, job: StreamJob, path: str, partitions: int, shards: int | None = None
    ) -> None:
        self.job, self.partitions = job, partitions
        self.released = AppendTable(
            job.spark,
            path,
            build_schema(_BUFFERED_RECORDS_SCHEMA, asset_seq=LONG),
            dated_by="broker_ts",
        )
        self._folder = f"{job.checkpoints}/{_QUERY_NAME}"
        self._counts = ShardedTable.open(
            job, f"{self._folder}/counts", _ASSET_SEQ_SCHEMA, "asset_id", shards
        )

    def start(self, topic: DataFrame) -> None:
        """Start consuming a stream that matches ``RECORDS_SCHEMA``."""
        decoded = messages.decode_with_validity(
            topic.select(RECORDS_SCHEMA.names), ["asset_id"]
        )
        self.job.process(
            _QUERY_NAME, decoded.select(_BUFFERED_RECORDS_SCHEMA.names), self._take
        )

    def flush(self) -> None:
        """Release all buffered messages. Call once the job has ended and no more input is expected."""
        progress = self._load()
        if progress.waiting or not self.released.exists():
            batch_label = f"{self.job.run_id(_QUERY_NAME)}-end-{progress.steps}"
            self._release(self._waiting(progress), batch_label)
            self._save(_Progress(progress.steps + 1, batch_label, progress.frontiers))

    def _take(self, batch_df: DataFrame, batch_label: str) -> None:
        progress = self._load()
        if progress.label == batch_label:
            return
        max_positions = dict(
            batch_df.groupBy(col("topic_partition").cast("string"))
            .agg(F.max(_place()))
            .collect()
        )
        partition_positions, pending_slots = dict(progress.frontiers), dict(
            progress.waiting
        )
        partition_positions.update(
            {
                partition: max(position, partition_positions.get(partition, position))
                for partition, position in max_positions.items()
            }
        )
        if max_positions:
            slot = next(name for name in map(str, count()) if name not in pending_slots)
            self.job.set_down(f"{_QUERY_NAME}/held/{slot}", batch_df)
            pending_slots[slot] = max(max_positions.values())
        if low_watermark := self._safe_until(partition_positions):
            self._release(
                self._waiting(progress)
                .unionByName(batch_df)
                .filter(_place() <= _position_literal(low_watermark)),
                batch_label,
            )
            pending_slots = {
                name: position
                for name, position in pending_slots.items()
                if position > low_watermark
            }
        self._save(
            _Progress(
                progress.steps + 1, batch_label, partition_positions, pending_slots
            )
        )

    def _safe_until(self, partition_positions: dict[str, Position]) -> Position | None:
        return (
            min(partition_positions.values())
            if len(partition_positions) >= self.partitions
            else None
        )

    def _waiting(self, progress: _Progress) -> DataFrame:
        if not progress.waiting:
            return create_local_df(self.job.spark, [], _BUFFERED_RECORDS_SCHEMA)
        buffered = self.job.spark.read.schema(_BUFFERED_RECORDS_SCHEMA).parquet(
            *(f"{self._folder}/held/{slot}" for slot in progress.waiting)
        )
        low_watermark = self._safe_until(progress.frontiers)
        return (
            buffered.filter(_place() > _position_literal(low_watermark))
            if low_watermark
            else buffered
        )

    def _release(self, ready_records: DataFrame, batch_label: str) -> None:
        """Number and append the records. Counts are committed last, so their batch label confirms the write."""
        counts_table = self._counts
        if counts_table.recover() == batch_label:
            return
        # Seed the running sum with each asset's previous count, as an extra row that sorts before all its messages.
        previous_counts = counts_table.read_partitions(
            counts_table.partitions_of(counts_table.with_shard(ready_records))
        ).drop("shard")
        previous_counts = previous_counts.withColumn(
            "broker_ts", timestamp_micros(lit(_MIN_TIMESTAMP_MICROS))
        )
        seeded = ready_records.withColumn("asset_seq", lit(1)).unionByName(
            previous_counts, allowMissingColumns=True
        )
        tiebreakers = [col("topic_partition"), col("topic_offset")]
        numbered = timeline.with_running_aggregates(
            seeded, ["asset_id"], "broker_ts", {"asset_seq": F.sum}, tiebreakers
        )
        self.released.add(numbered.filter(isnotnull("topic_partition")), batch_label)

        def merge_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return (
                existing.unionByName(updates)
                .groupBy("asset_id", "shard")
                .agg(F.sum("asset_seq").alias("asset_seq"))
            )

        counts_table.merge(
            counts_table.with_shard(
                ready_records.select("asset_id", lit(1).alias("asset_seq"))
            ),
            merge_counts,
            batch_label,
        )

    def _load(self) -> _Progress:
        file_contents = (
            storage.read_text_file(self.job.spark, f"{self._folder}/progress-{index}")
            for index in (0, 1)
        )
        complete_snapshots = [
            _Progress(**json.loads(text))
            for text in file_contents
            if text.endswith("\n")
        ]
        return max(
            complete_snapshots, key=lambda progress: progress.steps, default=_Progress()
        )

    def _save(self, progress: _Progress) -> None:
        """Save progress to two alternating files, so a partial write leaves the previous step intact."""
        text = json.dumps(asdict(progress)) + "\n"
        storage.write_note(
            self.job.spark, f"{self._folder}/progress-{progress.steps % 2}", text
        )


def _place() -> Column:
    return array(unix_micros("broker_ts"), "topic_partition", "topic_offset")


def _position_literal(position: Position) -> Column:
    return lit(position).cast("array<long>")
