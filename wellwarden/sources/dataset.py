"""Readers for a dataset directory with one Parquet table per input, as described in the README."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wellwarden import schemas
from wellwarden.sources import storage


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema. Raise ``FileNotFoundError`` if it is missing."""
    return spark.read.schema(schema).parquet(
        storage.require_exists(spark, path, "table")
    )


@dataclass(frozen=True)
class Dataset:
    """Lazy readers for the tables under ``folder``. No transformations are applied."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the path of a table, which may be a single file or a directory."""
        return f"{self.folder}/{table_name}.parquet"

    def raw_readings(self) -> DataFrame:
        """Read the file feed, one row per line."""
        return self._scan("telemetry_readings", schemas.FILE_FEED)

    def messages(self) -> DataFrame:
        """Read the topic history, one row per message."""
        return self._scan("telemetry_messages", schemas.MESSAGES)

    def raw_orders(self) -> DataFrame:
        """Read work orders, with timestamps as strings."""
        return self._scan("work_orders", schemas.WORK_ORDERS)

    def raw_failures(self) -> DataFrame:
        """Read the failure log, with timestamps as strings."""
        return self._scan("failure_events", schemas.FAILURES)

    def order_changes(self) -> DataFrame:
        """Read the maintenance system's change log, which holds each work order's state after every change."""
        return self._scan("work_order_changes", schemas.ORDER_CHANGES)

    def failure_changes(self) -> DataFrame:
        """Read the failure change log, which holds each failure record's state after every change."""
        return self._scan("failure_changes", schemas.FAILURE_CHANGES)

    def kpi_archive(self) -> DataFrame:
        """Read historical KPI exports, with all columns as strings."""
        return self._scan("kpi_archive", schemas.KPI_EXPORT)

    def kpi_requests(self) -> DataFrame:
        """Read the log of paginated KPI requests."""
        return self._scan("kpi_requests", schemas.KPI_REQUESTS)

    def quality_rules(self) -> DataFrame:
        """Read the table of data quality rule definitions."""
        return self._scan("quality_rules", schemas.QUALITY_RULES)

    def _scan(self, table_name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self.path(table_name), schema)
