"""Gold layer jobs: full rebuilds, incremental updates of changed asset-days and date range backfills."""

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from wellwarden import schemas
from wellwarden.functions import times
from wellwarden.operators import cleaning, journals, kpis
from wellwarden.plans.silver import compare_with_silver
from wellwarden.sources import layers, raw_files, storage
from wellwarden.sources.scratch import materialize
from wellwarden.sources.tables import PartitionedTable

log = logging.getLogger(__name__)


def store_gold(
    silver: DataFrame, orders: DataFrame, failures: DataFrame, gold_path: str
) -> PartitionedTable:
    """Overwrite the gold table with the KPIs computed from these inputs."""
    table = layers.gold(silver.sparkSession, gold_path)
    table.replace(kpis.kpis_by_asset_day(silver, orders, failures))
    log.info("wrote gold to %s", gold_path)
    return table


def build_gold(
    spark: SparkSession,
    silver_path: str,
    orders_path: str,
    failures_path: str,
    gold_path: str,
    sample_path: str | None = None,
) -> PartitionedTable:
    """Rebuild gold from the silver table and the raw orders and failures, optionally writing a CSV sample."""
    storage.require_disjoint_paths(spark, silver_path, gold_path, sample_path)
    silver = layers.read_silver(spark, silver_path)
    orders = raw_files.read_work_orders(spark, orders_path)
    failures = raw_files.read_failures(spark, failures_path)
    table = store_gold(silver, orders, failures, gold_path)
    if sample_path:
        layers.write_gold_sample(table.read(), sample_path)
    return table


def refresh_gold(
    readings: DataFrame,
    orders: DataFrame,
    failures: DataFrame,
    silver_path: str,
    gold_path: str,
) -> DataFrame:
    """Append new cleaned readings to silver and recompute the input's asset-days that are stale in gold.

    An asset-day is stale if its reading count across all of silver differs from the count in gold, so readings
    already written by the stream are picked up too. Returns those asset-days with their ``change``, inserted or
    updated. After a partial failure, a retry brings both tables up to date.
    """
    spark = readings.sparkSession
    silver = layers.batch_silver(spark, silver_path)
    gold = layers.gold(spark, gold_path)
    gold.recover()
    incoming_readings, existing_readings = compare_with_silver(readings, silver_path)
    new_readings = materialize(
        cleaning.exclude_existing_keys(incoming_readings, existing_readings)
    )

    telemetry = kpis.telemetry_daily(
        existing_readings.unionByName(new_readings.select(existing_readings.columns))
    )
    telemetry = telemetry.join(
        incoming_readings.select(schemas.KPI_KEY).distinct(),
        schemas.KPI_KEY,
        "left_semi",
    )
    existing_kpis = gold.read_partitions(gold.partitions_of(incoming_readings))
    existing_counts = existing_kpis.groupBy(*schemas.KPI_KEY).agg(
        F.max("total_events").alias("counted")
    )
    stale_days = telemetry.join(existing_counts, schemas.KPI_KEY, "left").filter(
        ~col("counted").eqNullSafe(col("total_events"))
    )
    recomputed_kpis = kpis.with_measures(
        kpis.join_daily(stale_days, kpis.downtime_daily(orders, failures))
    )
    change_type = when(isnull("counted"), "inserted").otherwise("updated")
    changes = materialize(
        recomputed_kpis.select(*schemas.GOLD.names, change_type.alias("change"))
    )

    gold.upsert(changes.drop("change"), schemas.KPI_KEY)
    silver.append(new_readings)
    return changes.select(*schemas.KPI_KEY, "change")


def revise_gold(
    orders: DataFrame, failures: DataFrame, silver_path: str, gold_path: str
) -> DataFrame:
    """Recompute and return the existing asset-days whose orders or failures were inserted, updated or deleted.

    Changes are detected by comparing gold with the current rollups, so only the affected silver partitions are read.
    Rows whose readings are no longer in silver, such as those from an archive, are left unchanged.
    """
    spark = orders.sparkSession
    gold = layers.gold(spark, gold_path)
    gold.recover()
    metrics = struct("downtime_minutes", "repair_count", "failure_count")
    existing_metrics = gold.read().select(*schemas.KPI_KEY, metrics.alias("stored"))
    comparison_df = kpis.join_daily(
        existing_metrics, kpis.downtime_daily(orders, failures)
    )
    return _upsert_kpis(
        comparison_df.filter(col("stored") != metrics).drop("stored").distinct(),
        silver_path,
        gold,
    )


def apply_changes(
    order_changes: DataFrame,
    failure_changes: DataFrame,
    since: datetime,
    silver_path: str,
    gold_path: str,
) -> DataFrame:
    """Apply journal changes from ``since`` onwards and return the revised rows. Gold must reflect all earlier changes.

    Only the old and new asset-days of changed records are recomputed, from the records' final state rather than by
    applying deltas. The job is therefore idempotent and safe to retry after an interruption.
    """
    gold = layers.gold(order_changes.sparkSession, gold_path)
    gold.recover()
    orders = journals.orders(order_changes)
    failures = journals.failures(failure_changes)
    affected_keys = materialize(
        orders.days_changed(since).union(failures.days_changed(since)).distinct()
    )
    existing_keys = affected_keys.join(
        gold.read_partitions(gold.partitions_of(affected_keys)),
        schemas.KPI_KEY,
        "left_semi",
    )
    downtime = kpis.downtime_daily(orders.states(), failures.states())
    return _upsert_kpis(kpis.join_daily(existing_keys, downtime), silver_path, gold)


def _upsert_kpis(
    asset_days: DataFrame, silver_path: str, gold: PartitionedTable
) -> DataFrame:
    """Recompute and upsert the KPIs for ``asset_days``, which must include downtime and repair and failure counts."""
    asset_days = materialize(asset_days)
    telemetry = kpis.telemetry_daily(
        layers.read_silver(gold.spark, silver_path, gold.partitions_of(asset_days))
    )
    recomputed_kpis = materialize(
        kpis.with_measures(asset_days.join(telemetry, schemas.KPI_KEY)).select(
            schemas.GOLD.names
        )
    )
    gold.upsert(recomputed_kpis, schemas.KPI_KEY)
    return recomputed_kpis


def backfill_gold(
    orders: DataFrame,
    failures: DataFrame,
    silver_path: str,
    gold_path: str,
    start_date: date,
    end_date: date,
) -> None:
    """Recompute and overwrite only the partitions in the inclusive date range, clearing any without readings."""
    if start_date > end_date:
        raise ValueError(f"the range {start_date} to {end_date} is reversed")

    def filter_to_range(df: DataFrame, time_col: str) -> DataFrame:
        return df.filter(times.to_utc_date(time_col).between(start_date, end_date))

    spark = orders.sparkSession
    partition_dates = [
        str(start_date + timedelta(days=offset))
        for offset in range((end_date - start_date).days + 1)
    ]
    readings = layers.read_silver(spark, silver_path, partition_dates)
    recomputed_kpis = kpis.kpis_by_asset_day(
        readings,
        filter_to_range(orders, "start_ts"),
        filter_to_range(failures, "failure_ts"),
    )
    layers.gold(spark, gold_path).replace_partitions(recomputed_kpis, partition_dates)
