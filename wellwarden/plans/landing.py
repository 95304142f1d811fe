"""Ingest raw files as dataset tables for the named queries to run on.

No cleaning is applied, and existing tables are never overwritten.
"""

from pyspark.sql.functions import asc, col

from wellwarden import schemas
from wellwarden.operators import ranking
from wellwarden.sources import layers, raw_files
from wellwarden.sources.dataset import Dataset


def land_feed(dataset: Dataset, path: str) -> None:
    """Ingest a JSON Lines feed, assigning line numbers in arrival order."""
    lines = ranking.with_global_position(
        raw_files.read_telemetry(dataset.spark, path), [asc("arrival")]
    )
    numbered = lines.withColumn("line_no", col("position")).select(
        schemas.FILE_FEED.names
    )
    numbered.write.parquet(dataset.path("telemetry_readings"))


def land_orders(dataset: Dataset, path: str) -> None:
    """Ingest a work-order CSV export."""
    raw_files.read_untyped_work_orders(dataset.spark, path).write.parquet(
        dataset.path("work_orders")
    )


def land_failures(dataset: Dataset, path: str) -> None:
    """Ingest a failure log."""
    raw_files.read_untyped_failures(dataset.spark, path).write.parquet(
        dataset.path("failure_events")
    )


def land_kpis(dataset: Dataset, path: str) -> None:
    """Ingest the gold table, or an export of it, as the KPI archive."""
    string_columns = [col(name).cast("string") for name in schemas.KPI_EXPORT.names]
    layers.read_kpis(dataset.spark, path).select(string_columns).write.parquet(
        dataset.path("kpi_archive")
    )
