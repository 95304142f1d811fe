"""The serving copy of gold that applications query: a JDBC table, or a Spark catalog table if there is no database."""

import logging
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from wellwarden import schemas
from wellwarden.session import create_local_df
from wellwarden.sources import storage

log = logging.getLogger(__name__)

DEFAULT_TABLE = "kpis_by_asset_day"

# The table name is interpolated into SQL, so only plain identifiers are accepted.
_TABLE_NAME_PATTERN = r"[A-Za-z_][A-Za-z0-9_]*"

_MAX_LOAD_ATTEMPTS = 3


def _validate_table_name(name: str) -> None:
    if not re.fullmatch(_TABLE_NAME_PATTERN, name):
        raise ValueError(
            f"serving table name {name!r} does not match {_TABLE_NAME_PATTERN}"
        )


@dataclass(frozen=True)
class CatalogTable:
    """A Parquet table registered in the Spark catalog, stored in the warehouse directory by default."""

    spark: SparkSession
    name: str = DEFAULT_TABLE
    location: str | None = None

    def __post_init__(self) -> None:
        _validate_table_name(self.name)

    def read(self) -> DataFrame:
        """Read the table, falling back to its files because an in-memory catalog does not persist across sessions."""
        if self.spark.catalog.tableExists(self.name):
            return self.spark.table(self.name)
        return self.spark.read.schema(schemas.GOLD).parquet(
            storage.require_exists(self.spark, self._path(), "serving table")
        )

    def replace(self, kpis: DataFrame) -> None:
        """Overwrite the table with ``kpis``."""
        path = storage.require_safe_to_overwrite(self.spark, self._path())
        kpis.write.saveAsTable(self.name, format="parquet", mode="overwrite", path=path)

    def _path(self) -> str:
        # Qualify the location: unlike other relative paths, the catalog would resolve it against the warehouse.
        warehouse_dir = self.spark.conf.get("spark.sql.warehouse.dir")
        return storage.absolute(
            self.spark, self.location or f"{warehouse_dir}/{self.name.lower()}"
        )


@dataclass(frozen=True)
class DatabaseTable:
    """A table accessed over JDBC. ``read`` supports predicate pushdown and column pruning."""

    spark: SparkSession
    url: str = field(repr=False)
    name: str = DEFAULT_TABLE
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def __post_init__(self) -> None:
        _validate_table_name(self.name)

    def read(self) -> DataFrame:
        """Read the table. Spark's ``partitionColumn`` options, if set, parallelize the scan across connections."""
        return self.spark.read.jdbc(
            self.url, self.name, properties={"fetchsize": "10000", **self.options}
        )

    def replace(self, kpis: DataFrame) -> None:
        """Drop and recreate the table, inserting in batches over a bounded number of connections.

        If an executor is lost just after a task commits, the retried task inserts duplicates. The row count is
        therefore validated after each load, and the load is retried on a mismatch.
        """
        options = {
            "numPartitions": str(self.connections),
            "batchsize": "10000",
            **self.options,
        }
        expected_count = kpis.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            kpis.repartition(self.connections).write.jdbc(
                self.url, self.name, "overwrite", options
            )
            if (loaded_count := self.read().count()) == expected_count:
                return
            log.warning(
                "%s has %d rows instead of %d", self.name, loaded_count, expected_count
            )
        raise RuntimeError(
            f"{self.name} has the wrong number of rows after {_MAX_LOAD_ATTEMPTS} loads"
        )


ServingTable = CatalogTable | DatabaseTable


def read_first_available(
    spark: SparkSession, sources: Mapping[str, Callable[[], DataFrame]]
) -> tuple[str | None, DataFrame]:
    """Return the name and data of the first reachable, non-empty source, or ``None`` and an empty DataFrame."""
    for name, read_source in sources.items():
        try:
            kpis = read_source()
            if not kpis.isEmpty():
                return name, kpis
            log.warning("KPI source %r is empty", name)
        except (FileNotFoundError, PySparkException, Py4JJavaError) as error:
            log.warning("KPI source %r is unreachable (%s)", name, type(error).__name__)
    return None, create_local_df(spark, [], schemas.GOLD)
