"""Checkpoints, sinks and shared lifecycle for the queries of a streaming job."""

import uuid
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wellwarden.session import get_stream_partitions, with_settings
from wellwarden.sources import storage
from wellwarden.sources.tables import AppendTable

# Keep state on disk rather than on the heap. No job waits for a watermark to emit, so no-data batches are disabled.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# On a local filesystem, the default checkpoint manager spawns several shell commands per file, and Hadoop already
# checksums each file.
_LOCAL_FS_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_POLL_SECONDS = 0.2


class StreamJob:
    """Context manager for streaming queries. On exit, it awaits them and ensures that none is left running.

    With a trigger interval in ``every``, such as ``"30 seconds"``, the job runs until any query terminates or fails.
    Otherwise it processes the available data and exits. Each query has its own directory under ``checkpoints``.
    ``partitions`` sets the number of state partitions, which Spark fixes when the checkpoint is created.

    Appended output is written under its checkpoint's run ID. Batch IDs restart from zero after a checkpoint is lost,
    so in a shared directory new batches would be skipped as already committed, or would overwrite old ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoints: str,
        every: str | None = None,
        partitions: int | None = None,
    ) -> None:
        self.spark = spark
        self.checkpoints = checkpoints
        self.every = every
        self.partitions = partitions or get_stream_partitions(spark)
        self.queries: list[StreamingQuery] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        try:
            if exc_type is None:
                self._wait()
        finally:
            self.stop()

    def append(self, query_name: str, df: DataFrame, table: AppendTable) -> None:
        """Append a stateless stream to a table exactly once, through Spark's file sink."""
        writer = (
            self._writer(table.laid_out(df)).format("parquet").partitionBy(table.layout)
        )
        self._start(
            query_name, writer.option("path", f"{table.path}/{self.run_id(query_name)}")
        )

    def process(
        self,
        query_name: str,
        df: DataFrame,
        handler: Callable[[DataFrame, str], None],
        preprocess: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> None:
        """Call ``handler`` with each micro-batch and a batch label that is stable across retries.

        The batch is passed through ``preprocess`` and materialized first. It can then be read repeatedly, with
        adaptive query execution, while the stream's state is updated only once.
        """
        run_id = self.run_id(query_name)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(
                self.set_down(f"{query_name}/batch", preprocess(batch_df)),
                f"{run_id}-{batch_id:08d}",
            )

        self._start(
            query_name,
            self._writer(df).outputMode("update").foreachBatch(process_batch),
        )

    def set_down(self, relative_path: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` under the checkpoint directory and read it back. The next batch overwrites the path."""
        path = f"{self.checkpoints}/{relative_path}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def catch_up(self) -> None:
        """Block until all available data has been processed."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()

    def run_id(self, query_name: str) -> str:
        """Return the ID that distinguishes a query's checkpoint from earlier ones. It is stable across restarts."""
        return storage.read_or_create_text_file(
            self.spark,
            f"{self.checkpoints}/{query_name}/run_id",
            lambda: uuid.uuid4().hex,
        )

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        defaults = _STREAM_DEFAULTS | (
            _LOCAL_FS_DEFAULTS
            if storage.is_local_path(self.spark, self.checkpoints)
            else {}
        )
        settings = {
            key: self.spark.conf.get(key, default) for key, default in defaults.items()
        }
        return with_settings(
            df, {**settings, "spark.sql.shuffle.partitions": str(self.partitions)}
        ).writeStream

    def _start(self, query_name: str, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        self.queries.append(
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.checkpoints}/{query_name}"
            )
        )

    def _wait(self) -> None:
        is_finished = any if self.every else all
        while self.queries and not is_finished(
            [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
        ):
            continue
