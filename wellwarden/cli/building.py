"""Commands that build, publish and maintain the bronze, silver and gold layers."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from wellwarden import schemas
from wellwarden.cli.options import show
from wellwarden.plans import bronze as bronze_jobs
from wellwarden.plans import gold as gold_jobs
from wellwarden.plans import publishing
from wellwarden.plans import silver as silver_jobs
from wellwarden.sources import raw_files
from wellwarden.sources.dataset import read_table
from wellwarden.sources.serving import ServingTable

log = logging.getLogger(__name__)


def build_silver(spark: SparkSession, feed: str, silver: str) -> None:
    """Clean the telemetry feed and write the batch silver table."""
    silver_jobs.build_silver(spark, feed, silver)


def build_gold(
    spark: SparkSession,
    silver: str,
    orders: str,
    failures: str,
    gold: str,
    sample: str | None = None,
) -> None:
    """Compute the daily KPIs per asset from silver, work orders and failures."""
    gold_jobs.build_gold(spark, silver, orders, failures, gold, sample)


def load(kpis: str, served: ServingTable) -> None:
    """Overwrite the serving table with stored KPIs, without running quality checks."""
    publishing.load_serving_table(kpis, served)


def publish(
    feed: str,
    orders: str,
    failures: str,
    silver: str,
    gold: str,
    served: ServingTable,
    quarantine: str | None = None,
    now: datetime | None = None,
) -> bool:
    """Build silver and gold from the raw inputs, and publish gold only if it passes the quality gate."""
    deployment = publishing.Deployment(feed, orders, failures, silver, gold, quarantine)
    return publishing.publish(deployment, served, now or datetime.now(UTC)).published


def rebuild_silver(spark: SparkSession, bronze: str, silver: str) -> None:
    """Rebuild the streaming silver table by replaying bronze."""
    silver_jobs.rebuild_from_bronze(spark, bronze, silver)


def merge_silver(
    spark: SparkSession, bronze: str, silver: str, arrived_from: date | None = None
) -> None:
    """Insert bronze readings that are missing from the batch silver table."""
    silver_jobs.merge_into_silver(
        silver_jobs.read_cleaned_bronze(spark, bronze, arrived_from), silver
    )


def refresh_gold(
    spark: SparkSession,
    bronze: str,
    orders: str,
    failures: str,
    silver: str,
    gold: str,
    arrived_from: date | None = None,
) -> None:
    """Merge new bronze readings into silver and recompute the affected asset-days in gold."""
    downtime_dfs = raw_files.read_work_orders(spark, orders), raw_files.read_failures(
        spark, failures
    )
    gold_jobs.refresh_gold(
        silver_jobs.read_cleaned_bronze(spark, bronze, arrived_from),
        *downtime_dfs,
        silver,
        gold
    )


def apply_changes(
    spark: SparkSession,
    order_changes: str,
    failure_changes: str,
    published_at: datetime,
    silver: str,
    gold: str,
) -> None:
    """Recompute the asset-days affected by the work order and failure change logs since gold was published."""
    orders = read_table(spark, order_changes, schemas.ORDER_CHANGES)
    failures = read_table(spark, failure_changes, schemas.FAILURE_CHANGES)
    log.info(
        "revised %d asset-days",
        gold_jobs.apply_changes(orders, failures, published_at, silver, gold).count(),
    )


def revise_gold(
    spark: SparkSession, orders: str, failures: str, silver: str, gold: str
) -> None:
    """Recompute the asset-days whose work orders or failures have changed since gold was built."""
    downtime_dfs = raw_files.read_work_orders(spark, orders), raw_files.read_failures(
        spark, failures
    )
    log.info(
        "revised %d asset-days",
        gold_jobs.revise_gold(*downtime_dfs, silver, gold).count(),
    )


def backfill_gold(
    spark: SparkSession,
    silver: str,
    orders: str,
    failures: str,
    gold: str,
    start: date,
    end: date,
) -> None:
    """Backfill gold for a date range, leaving other dates unchanged."""
    downtime_dfs = raw_files.read_work_orders(spark, orders), raw_files.read_failures(
        spark, failures
    )
    gold_jobs.backfill_gold(*downtime_dfs, silver, gold, start, end)


def compact_bronze(
    spark: SparkSession,
    bronze: str,
    output: str,
    file_mb: int = bronze_jobs.TARGET_FILE_MB,
) -> None:
    """Compact small bronze files into a table partitioned by arrival date."""
    show(
        bronze_jobs.compact_bronze(spark, bronze, output, file_mb).orderBy(
            "arrival_date"
        )
    )


def encode(spark: SparkSession, feed: str, inbox: str) -> None:
    """Encode the telemetry feed as messages that the streaming jobs can read."""
    silver_jobs.publish_as_messages(raw_files.read_telemetry(spark, feed), inbox)


COMMANDS = [
    build_silver,
    build_gold,
    load,
    publish,
    rebuild_silver,
    merge_silver,
    refresh_gold,
    apply_changes,
    revise_gold,
    backfill_gold,
    compact_bronze,
    encode,
]
