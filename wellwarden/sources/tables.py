"""Table abstractions over plain Parquet: partitioned tables and append tables with commit tracking."""

import json
import operator
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, unix_date
from pyspark.sql.types import StructType

from wellwarden.functions import times
from wellwarden.schemas import DATE, STRING, build_schema
from wellwarden.session import create_local_df, with_settings
from wellwarden.sources import storage

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partitioned writes have per-file overhead as well as per-byte cost, so parallelize even small ones across all cores.
_SPREAD_SMALL_WRITES = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

# Readers rely on the ``_SUCCESS`` marker, which some clusters disable by default.
_MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Beyond this many date ranges, the cost of a larger predicate outweighs the I/O it saves.
_MAX_DATE_RANGES = 16


def partition_name(column: str) -> Column:
    """Format a column's values as partition names, using the Hive default partition for nulls."""
    return coalesce(col(column).cast("string"), lit(_NULL_PARTITION))


def build_date_range_filter(df: DataFrame) -> Column:
    """Build a predicate that covers every ``event_date`` in ``df`` with a few ranges suitable for Parquet pushdown.

    The ranges exclude only the largest gaps between dates, so dates in smaller gaps also match.
    """
    distinct_days = {
        row[0] for row in df.select(unix_date("event_date")).distinct().collect()
    }
    days = sorted(distinct_days - {None})
    largest_gaps = sorted(
        pairwise(days), key=lambda gap: gap[1] - gap[0], reverse=True
    )[: _MAX_DATE_RANGES - 1]
    bounds = [
        times.epoch_day_to_date(lit(day))
        for day in sorted(chain(days[:1], *largest_gaps, days[-1:]))
    ]
    range_filters = [
        col("event_date").between(start, end) for start, end in batched(bounds, 2)
    ]
    return reduce(
        operator.or_, range_filters, isnull("event_date") & (None in distinct_days)
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by one column, usually the date, and updated at partition granularity.

    Concurrent writers are not supported. Partition names are the column's values as strings. If ``sorted_by`` is
    set, files are sorted by that column so that filters on it can skip most of them.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str = "event_date"
    sorted_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return storage.exists(
            self.spark, f"{self.path}/{{_SUCCESS,*.parquet,{self.partition}=*}}"
        )

    def partitions(self) -> set[str]:
        """Return the existing partition names, using only a directory listing."""
        return {
            path.rpartition("=")[2]
            for path in storage.glob(self.spark, self._folder("*"))
        }

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows of ``df`` belong to."""
        values_df = df.select(self.partition).distinct()
        return {
            row[0] for row in values_df.select(partition_name(self.partition)).collect()
        }

    def read(self) -> DataFrame:
        """Read the full table, with columns in schema order."""
        if not self.exists():
            raise FileNotFoundError(f"no Parquet table at {self.path}")
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )

    def read_partitions(self, partition_names: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        partition_dirs = [
            self._folder(name)
            for name in sorted(self.partitions().intersection(partition_names))
        ]
        if not partition_dirs:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_dirs).select(self.schema.names)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        storage.require_safe_to_overwrite(self.spark, self.path)
        self._write(df, "overwrite")

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files. Not idempotent: a retry writes duplicates."""
        self._write(df, "append")

    def clear_partitions(self, partition_names: Iterable[str]) -> None:
        """Truncate the given partitions."""
        for name in partition_names:
            empty_df = create_local_df(self.spark, [], self.schema).drop(self.partition)
            empty_df.write.mode("overwrite").parquet(self._folder(name))

    def replace_partitions(
        self,
        df: DataFrame,
        partition_names: Iterable[str] = (),
        change_id: str | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``partition_names``.

        ``df`` may be derived from the partitions it overwrites, so it is staged first. This lets ``recover``
        complete an interrupted overwrite.
        """
        self.recover()
        df.select(self.schema.names).write.mode("overwrite").parquet(
            self._change("rows")
        )
        partitions_to_clear = set(partition_names)
        if partitions_to_clear:
            partitions_to_clear = (
                partitions_to_clear & self.partitions()
            ) - self.partitions_of(self._staged())
        plan = json.dumps(
            {
                "change_id": change_id or uuid.uuid4().hex,
                "emptied": sorted(partitions_to_clear),
            }
        )
        storage.write_note(self.spark, self._change("planned"), plan)
        self.recover()

    def recover(self) -> str | None:
        """Complete any pending overwrite and return the latest change ID, or ``None`` if there is none."""
        plan = json.loads(
            storage.read_text_file(self.spark, self._change("planned")) or "{}"
        )
        if plan and plan["change_id"] != storage.read_text_file(
            self.spark, self._change("applied")
        ):
            self._write(self._staged(), "overwrite", scope="dynamic")
            self.clear_partitions(plan["emptied"])
            storage.write_note(self.spark, f"{self.path}/_SUCCESS", "")
            storage.write_note(self.spark, self._change("applied"), plan["change_id"])
        return plan.get("change_id")

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change_id: str | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing rows, changes)``.

        Repeating the latest ``change_id`` is a no-op, so retries are idempotent even when ``merge_fn`` is additive.
        """
        latest_change_id = self.recover()
        if change_id is not None and change_id == latest_change_id:
            return
        affected_partitions = self.partitions_of(changes)
        if affected_partitions or not self.exists():
            self.replace_partitions(
                merge_fn(self.read_partitions(affected_partitions), changes),
                change_id=change_id,
            )

    def upsert(
        self, changes: DataFrame, keys: list[str], change_id: str | None = None
    ) -> None:
        """Upsert ``changes`` on ``keys``, which must determine the partition. Null keys never match existing rows."""
        self.merge(
            changes,
            lambda target, source: target.join(source, keys, "left_anti").unionByName(
                source
            ),
            change_id,
        )

    def _write(self, df: DataFrame, mode: str, scope: str = "static") -> None:
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        rebalanced_df = with_settings(
            df.select(self.schema.names), _SPREAD_SMALL_WRITES
        ).hint("rebalance", self.partition)
        if self.sorted_by:
            rebalanced_df = rebalanced_df.sortWithinPartitions(
                self.partition, self.sorted_by
            )
        writer = rebalanced_df.write.mode(mode).options(
            partitionOverwriteMode=scope, **_MARK_SUCCESS
        )
        writer.partitionBy(self.partition).parquet(self.path)

    def _folder(self, name: str) -> str:
        return f"{self.path}/{self.partition}={name}"

    def _staged(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._change("rows"))

    def _change(self, subpath: str) -> str:
        return f"{self.path}/_latest_change/{subpath}"


@dataclass(frozen=True)
class AppendTable:
    """A Parquet table that streaming jobs append to. Reads return only committed data.

    Each run of Spark's file sink has its own directory and commit log. Batches written directly by a job are stored
    under ``batches``, where a metadata file lists only the uncommitted ones. If ``dated_by`` names a timestamp
    column, both are partitioned by its date to enable partition pruning.
    """

    spark: SparkSession
    path: str
    schema: StructType
    dated_by: str | None = None

    @property
    def layout(self) -> list[str]:
        """The partition columns: a single date column, or none if the table is not date-partitioned."""
        return (
            []
            if self.dated_by is None
            else ["arrival_date" if self.dated_by == "broker_ts" else "event_date"]
        )

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return storage.exists(
            self.spark,
            f"{self.path}/{{_SUCCESS,batches,_spark_metadata,*/_spark_metadata}}",
        )

    def read(self, start_date: date | None = None) -> DataFrame:
        """Read the committed rows of all runs, filling missing columns with nulls.

        For date-partitioned tables, ``start_date`` is an optional inclusive lower bound.
        """
        partition_fields = dict.fromkeys(self.layout, DATE)
        reader = self.spark.read.schema(
            build_schema(self.schema, **partition_fields, batch=STRING)
        )
        log_dirs = storage.glob(
            self.spark, f"{self.path}/{{_spark_metadata,*/_spark_metadata}}"
        )
        dfs = [
            reader.parquet(log_dir.removesuffix("/_spark_metadata"))
            for log_dir in log_dirs
        ]
        if storage.exists(self.spark, self._batches):
            dfs.append(
                reader.parquet(self._batches).filter(
                    ~col("batch").isin(self._unfinished())
                )
            )
        if storage.exists(self.spark, f"{self.path}/_SUCCESS"):
            dfs.append(self.laid_out(reader.parquet(f"{self.path}/*.parquet")))
        if not dfs:
            raise FileNotFoundError(f"no committed Parquet files at {self.path}")
        if start_date:
            dfs = [df.filter(col(*partition_fields) >= start_date) for df in dfs]
        return reduce(
            DataFrame.unionByName, (df.select(self.schema.names) for df in dfs)
        )

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Select the schema columns present in ``df`` and add the date partition column, if any."""
        partition_cols = (
            times.to_utc_date(self.dated_by).alias(name) for name in self.layout
        )
        return df.select(
            *(name for name in self.schema.names if name in df.columns), *partition_cols
        )

    def add(self, df: DataFrame, batch_id: str) -> None:
        """Append ``df`` as batch ``batch_id``. A retry with the same rows overwrites the previous attempt."""
        other_pending_ids = [
            pending_id for pending_id in self._unfinished() if pending_id != batch_id
        ]
        storage.write_note(
            self.spark,
            f"{self._batches}/_unfinished",
            json.dumps([*other_pending_ids, batch_id]),
        )
        writer = (
            self.laid_out(df)
            .withColumn("batch", lit(batch_id))
            .write.partitionBy(*self.layout, "batch")
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._batches
        )
        storage.write_note(
            self.spark, f"{self._batches}/_unfinished", json.dumps(other_pending_ids)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``. Streams can continue appending afterwards."""
        if not self.exists():
            storage.require_safe_to_overwrite(self.spark, self.path)
        self.laid_out(df).write.mode("overwrite").options(**_MARK_SUCCESS).parquet(
            self.path
        )

    @property
    def _batches(self) -> str:
        return f"{self.path}/batches"

    def _unfinished(self) -> list[str]:
        return json.loads(
            storage.read_text_file(self.spark, f"{self._batches}/_unfinished") or "[]"
        )
