"""Job that builds and writes the asset register."""

from datetime import datetime

from pyspark.sql import DataFrame

from wellwarden.analytics import register
from wellwarden.sources import storage

REPORTING_HOURS = 24.0
SILENT_DAYS = 7.0


def store_register(
    readings: DataFrame,
    orders: DataFrame,
    failures: DataFrame,
    path: str,
    now: datetime,
    reporting_hours: float = REPORTING_HOURS,
    silent_days: float = SILENT_DAYS,
) -> DataFrame:
    """Overwrite ``<path>/spellings`` (raw to canonical asset IDs) and ``<path>/assets``, and return the latter."""
    spark = readings.sparkSession

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(
            storage.require_safe_to_overwrite(spark, f"{path}/{name}")
        )
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    id_mapping = write_and_reload(
        "spellings", register.spellings(readings, orders, failures, now)
    )
    return write_and_reload(
        "assets", register.asset_register(id_mapping, now, reporting_hours, silent_days)
    )
