"""Compaction of the small files that streaming writes to bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from wellwarden import schemas
from wellwarden.functions import times
from wellwarden.session import with_settings
from wellwarden.sources import layers, storage
from wellwarden.sources.tables import PartitionedTable

TARGET_FILE_MB = 256

_COMPACTED_SCHEMA = schemas.build_schema(
    schemas.STORED_BRONZE, arrival_date=schemas.DATE
)


def compact_bronze(
    spark: SparkSession,
    bronze_path: str,
    compacted_path: str,
    target_file_mb: int = TARGET_FILE_MB,
) -> DataFrame:
    """Compact committed bronze data into a separate directory by arrival date and return per-partition statistics.

    ``target_file_mb`` is measured as shuffle size, so the resulting Parquet files are smaller.
    """
    storage.require_disjoint_paths(spark, bronze_path, compacted_path)
    bronze = layers.bronze(spark, bronze_path).read()
    table = PartitionedTable(spark, compacted_path, _COMPACTED_SCHEMA, "arrival_date")
    with_arrival_date = bronze.withColumn(
        "arrival_date", times.to_utc_date("broker_ts")
    )
    table.replace(
        with_settings(
            with_arrival_date,
            {"spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_file_mb}m"},
        )
    )

    compacted_df = table.read()
    source_count = bronze.count()
    compacted_count = compacted_df.count()
    if source_count != compacted_count:
        raise RuntimeError(
            f"bronze has {source_count} rows but its compacted copy has {compacted_count}"
        )
    return (
        compacted_df.withColumn("file", col("_metadata.file_path"))
        .groupBy("arrival_date")
        .agg(
            count("*").alias("row_count"),
            F.min("message_seq").alias("first_seq"),
            F.max("message_seq").alias("last_seq"),
            count_distinct("asset_id").alias("assets"),
            count_distinct("file").alias("file_count"),
        )
    )
