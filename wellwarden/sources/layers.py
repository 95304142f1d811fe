"""Storage layout of the bronze, silver and gold layers.

Silver has two subdirectories, so each feed can be rebuilt without affecting the other:

    <silver>/batch/event_date=<day>/    cleaned readings from the file feed
    <silver>/stream/event_date=<day>/   cleaned readings from the topic

Parquet files written directly to the silver root by external tools are included in reads but never modified.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wellwarden import schemas
from wellwarden.operators import cleaning, reports
from wellwarden.schemas import LONG, DATE, STRING, build_schema
from wellwarden.sources import storage
from wellwarden.sources.tables import AppendTable, PartitionedTable, partition_name

FILE_FEED = "file"
TOPIC_FEED = "topic"

# Legacy files and per-batch directories written by version 0.1. Reading by date partition would miss their rows.
_UNPARTITIONED_LAYOUTS_GLOB = "{batch,stream}/{*.parquet,*-????????}"

_BATCH_SILVER_SCHEMA = build_schema(schemas.SILVER, source=STRING, event_date=DATE)
_STREAMED_SILVER_SCHEMA = build_schema(
    schemas.SILVER, message_seq=LONG, run_id=STRING, event_date=DATE
)


def bronze(spark: SparkSession, path: str) -> AppendTable:
    """Return the bronze table of all topic messages, decoded but not cleaned, partitioned by arrival date."""
    return AppendTable(spark, path, schemas.STORED_BRONZE, dated_by="broker_ts")


def batch_silver(spark: SparkSession, silver_path: str) -> PartitionedTable:
    """Return the batch silver table of cleaned readings and their source feed, partitioned by event date."""
    return PartitionedTable(spark, f"{silver_path}/batch", _BATCH_SILVER_SCHEMA)


def as_batch_silver(readings: DataFrame, feed: str = FILE_FEED) -> DataFrame:
    """Conform cleaned readings to the ``batch_silver`` schema, adding ``source`` and ``event_date``."""
    return cleaning.with_event_date(
        readings.select(*schemas.SILVER.names, lit(feed).alias("source"))
    )


def streamed_silver(spark: SparkSession, silver_path: str) -> PartitionedTable:
    """Return the streaming silver table of cleaned readings, partitioned by event date.

    Each row has its message sequence number and the ID of the streaming run that appended it.
    """
    return PartitionedTable(spark, f"{silver_path}/stream", _STREAMED_SILVER_SCHEMA)


def read_silver(
    spark: SparkSession, silver_path: str, days: Collection[str] | None = None
) -> DataFrame:
    """Union all silver sources without deduplicating. Raise ``FileNotFoundError`` if none exist.

    If ``days`` (partition names) is given, files in other partitions are neither listed nor opened.
    """
    batch_table = batch_silver(spark, silver_path)
    stream_table = streamed_silver(spark, silver_path)
    if storage.exists(spark, batch_table.path) and not storage.exists(
        spark, f"{batch_table.path}/_SUCCESS"
    ):
        raise FileNotFoundError(
            f"no completely written Parquet table at {batch_table.path}"
        )
    if storage.exists(spark, f"{silver_path}/{_UNPARTITIONED_LAYOUTS_GLOB}"):
        raise ValueError(
            f"silver under {silver_path} is not stored by day; build it anew in another folder"
        )
    tables = [table for table in (batch_table, stream_table) if table.exists()]
    dfs = [
        table.read() if days is None else table.read_partitions(days)
        for table in tables
    ]
    if storage.exists(spark, external_glob := f"{silver_path}/*.parquet"):
        external_df = cleaning.with_event_date(
            spark.read.schema(schemas.SILVER).parquet(external_glob)
        )
        dfs.append(
            external_df
            if days is None
            else external_df.filter(partition_name("event_date").isin(list(days)))
        )
    if not dfs:
        raise FileNotFoundError(f"no silver files under {silver_path}")
    return cleaning.union_silver(*(df.select(schemas.SILVER.names) for df in dfs))


def gold(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the gold table of daily KPIs per asset, partitioned by event date."""
    return PartitionedTable(spark, path, schemas.GOLD)


def read_kpis(spark: SparkSession, path: str) -> DataFrame:
    """Read KPIs from the gold table or any Parquet export of it, casting columns to the gold schema's types."""
    storage.require_exists(spark, path, "KPI table")
    if storage.exists(spark, f"{path}/_SUCCESS") and not storage.exists(
        spark, f"{path}/[^_.]*"
    ):
        return gold(spark, path).read()
    return cleaning.normalize_gold_types(spark.read.parquet(path))


def write_gold_sample(kpis: DataFrame, path: str) -> None:
    """Export the first few KPI rows as a single CSV file with a header, for quick inspection."""
    storage.require_safe_to_overwrite(kpis.sparkSession, path)
    reports.gold_sample(kpis).write.mode("overwrite").csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_gold_sample(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported CSV sample. ``asset_id`` is never null in gold, so blank values become empty strings."""
    df = spark.read.csv(
        storage.require_exists(spark, path, "sample"),
        schemas.GOLD,
        header=True,
        escape='"',
        multiLine=True,
    )
    return df.fillna({"asset_id": ""})
