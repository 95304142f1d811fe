"""Query inputs: a dataset's layers as lazily evaluated DataFrames."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from wellwarden import schemas
from wellwarden.analytics import failures
from wellwarden.operators import cleaning, kpis, messages
from wellwarden.sources import storage
from wellwarden.sources.dataset import Dataset

# Default reference time for queries. It is fixed so that results do not depend on the system clock.
NOW = datetime(2025, 4, 28, tzinfo=UTC)

# Spark assigns at least 4 MB to each scan task, so below this many bytes per core, most cores would be idle.
_SPREAD_BELOW_BYTES_PER_CORE = 2 * 2**20


class Inputs(Dataset):
    """A dataset's tables and their derived layers, computed without being materialized."""

    def silver(self) -> DataFrame:
        """Return the cleaned file feed."""
        return cleaning.build_silver(self.raw_readings()).select(schemas.SILVER.names)

    def payloads(self) -> DataFrame:
        """Return messages, repartitioning a small table across all cores as parsing costs far more than a shuffle."""
        df = self.messages()
        num_cores = self.spark.sparkContext.defaultParallelism
        size = storage.size_in_bytes(self.spark, self.path("telemetry_messages"))
        return (
            df.repartition(num_cores, "message_seq")
            if size < num_cores * _SPREAD_BELOW_BYTES_PER_CORE
            else df
        )

    def bronze(self) -> DataFrame:
        """Return the decoded topic messages."""
        return messages.decode(self.payloads())

    def topic_silver(self) -> DataFrame:
        """Return the cleaned topic readings, keeping the first message per key."""
        return cleaning.build_silver(self.bronze(), "message_seq").select(
            schemas.SILVER.names
        )

    def readings(self, now: datetime) -> DataFrame:
        """Return file feed readings for the year ending at ``now``, normalized for sensor analysis."""
        return cleaning.normalize_units(self.raw_readings(), now)

    def orders(self) -> DataFrame:
        """Return work orders with typed columns."""
        return cleaning.type_work_orders(self.raw_orders())

    def failure_log(self) -> DataFrame:
        """Return the failure log with typed columns."""
        return cleaning.type_failures(self.raw_failures())

    def failures(self) -> DataFrame:
        """Return the deduplicated failures."""
        return failures.deduplicate_failures(self.failure_log())

    def gold(self) -> DataFrame:
        """Compute daily KPIs from the file feed."""
        return kpis.kpis_by_asset_day(self.silver(), self.orders(), self.failure_log())

    def stored_kpis(self) -> DataFrame:
        """Return the KPI archive with typed columns."""
        return cleaning.normalize_gold_types(self.kpi_archive())
