"""Daily KPI queries: individual metrics, the gold job, and longer-term aggregates of the gold table."""

from pyspark.sql import DataFrame, SparkSession

from wellwarden import schemas
from wellwarden.analytics import trends
from wellwarden.operators import kpis, reports
from wellwarden.plans import gold
from wellwarden.queries import layers_sql
from wellwarden.queries.inputs import Inputs
from wellwarden.queries.layers_sql import GOLD_SQL, SILVER_SQL
from wellwarden.queries.staging import StagingLake
from wellwarden.sources import layers


def kpis_by_asset_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job: read silver, the work-order CSV and the failure log, and write daily KPIs per asset."""
    stage = StagingLake(spark, data_dir)
    stage.prepare(stage.store_silver, stage.export_orders, stage.export_failures)
    table = gold.build_gold(
        spark,
        stage.silver,
        stage.orders,
        stage.failures,
        stage.gold,
        sample_path=stage.output,
    )
    return table.read()


KPIS_BY_ASSET_DAY_SQL = GOLD_SQL


def kpis_from_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job on batch and streamed silver. A reading present in both is counted twice."""
    stage = StagingLake(spark, data_dir)
    stage.prepare(stage.store_silver, stage.store_topic_silver)
    return stage.store_gold().read()


KPIS_FROM_BOTH_FEEDS_SQL = layers_sql.gold_sql(layers_sql.STACKED_SILVER_SQL)


def stored_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily KPIs to the gold table and read them back."""
    stage = StagingLake(spark, data_dir)
    return gold.store_gold(
        stage.data.silver(), stage.data.orders(), stage.data.failure_log(), stage.gold
    ).read()


STORED_GOLD_SQL = GOLD_SQL


def gold_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty KPI rows in key order."""
    return reports.gold_sample(Inputs(spark, data_dir).gold())


GOLD_SAMPLE_SQL = f"SELECT * FROM ({GOLD_SQL}) ORDER BY asset_id, event_date LIMIT 20"


def write_gold_sample_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gold sample as CSV and read it back."""
    stage = StagingLake(spark, data_dir)
    layers.write_gold_sample(stage.data.gold(), stage.output)
    return layers.read_gold_sample(spark, stage.output)


WRITE_GOLD_SAMPLE_CSV_SQL = GOLD_SAMPLE_SQL


def telemetry_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and DOWN reading counts and the mean production rate per asset and day."""
    return kpis.telemetry_daily(Inputs(spark, data_dir).silver())


TELEMETRY_DAILY_SQL = layers_sql.telemetry_days_sql(SILVER_SQL)


def down_events_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count DOWN readings per asset and day."""
    return telemetry_daily(spark, data_dir).select(*schemas.KPI_KEY, "down_events")


DOWN_EVENTS_DAILY_SQL = (
    f"SELECT asset_id, event_date, down_events FROM ({TELEMETRY_DAILY_SQL})"
)


def work_orders_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reported downtime and repair counts per asset and start date."""
    return kpis.work_orders_daily(Inputs(spark, data_dir).orders())


WORK_ORDERS_DAILY_SQL = layers_sql.ORDER_DAYS_SQL


def failures_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged failures per asset and day."""
    return kpis.failures_daily(Inputs(spark, data_dir).failure_log())


FAILURES_DAILY_SQL = layers_sql.FAILURE_DAYS_SQL


def join_daily_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily telemetry with downtime and repair counts."""
    return kpis.join_daily(
        telemetry_daily(spark, data_dir), work_orders_daily(spark, data_dir)
    )


JOIN_DAILY_MAINTENANCE_SQL = (
    f"SELECT * EXCLUDE (failure_count) FROM ({layers_sql.joined_days_sql(SILVER_SQL)})"
)


def join_daily_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily telemetry with downtime, repair counts and failure counts."""
    return kpis.join_daily(
        join_daily_maintenance(spark, data_dir), failures_daily(spark, data_dir)
    )


JOIN_DAILY_FAILURES_SQL = layers_sql.joined_days_sql(SILVER_SQL)


def availability_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute availability (uptime percentage) per asset and day."""
    return Inputs(spark, data_dir).gold().select(*schemas.KPI_KEY, "availability_pct")


AVAILABILITY_PCT_SQL = (
    f"SELECT asset_id, event_date, availability_pct FROM ({GOLD_SQL})"
)


def mttr_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean time to repair (MTTR) per asset and day."""
    return Inputs(spark, data_dir).gold().select(*schemas.KPI_KEY, "mttr_minutes")


MTTR_MINUTES_SQL = f"SELECT asset_id, event_date, mttr_minutes FROM ({GOLD_SQL})"


def mtbf_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean time between failures (MTBF) per asset and day."""
    return Inputs(spark, data_dir).gold().select(*schemas.KPI_KEY, "mtbf_minutes")


MTBF_MINUTES_SQL = f"SELECT asset_id, event_date, mtbf_minutes FROM ({GOLD_SQL})"


def production_loss_bbl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute production lost to downtime, in barrels, per asset and day."""
    return (
        Inputs(spark, data_dir).gold().select(*schemas.KPI_KEY, "production_loss_bbl")
    )


PRODUCTION_LOSS_BBL_SQL = (
    f"SELECT asset_id, event_date, production_loss_bbl FROM ({GOLD_SQL})"
)


def loss_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total production loss and mean availability per asset."""
    return reports.loss_by_asset(Inputs(spark, data_dir).gold())


LOSS_BY_ASSET_SQL = f"""
    SELECT asset_id, sum(round(production_loss_bbl * 100)) / 100 AS total_loss_bbl,
           avg(availability_pct) AS avg_availability_pct
    FROM ({GOLD_SQL}) GROUP BY asset_id"""


def top_loss_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten assets by production loss, computed from the raw inputs."""
    return reports.top_loss_assets(Inputs(spark, data_dir).gold())


TOP_LOSS_ASSETS_SQL = f"""
    SELECT CAST(row_number() OVER (ORDER BY total_loss_bbl DESC, asset_id) AS INT) AS position, *
    FROM ({LOSS_BY_ASSET_SQL}) QUALIFY position <= 10"""


def monthly_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up gold to the asset-month, asset, month and fleet levels, with pooled MTBF and MTTR."""
    return trends.monthly_rollup(Inputs(spark, data_dir).gold())


MONTHLY_KPI_ROLLUP_SQL = f"""
    SELECT ['asset_month', 'asset', 'month', 'fleet'][grouping(asset_id, month_start) + 1] AS level,
           asset_id, month_start, count(*) AS asset_days, sum(downtime_minutes) AS downtime_minutes,
           sum(production_loss_bbl) AS production_loss_bbl, CAST(sum(repair_count) AS BIGINT) AS repair_count,
           CAST(sum(failure_count) AS BIGINT) AS failure_count, avg(availability_pct) AS avg_availability_pct,
           coalesce(sum(downtime_minutes) / nullif(sum(repair_count), 0), 0) AS mttr_minutes,
           coalesce((1440 * count(*) - sum(downtime_minutes)) / nullif(sum(failure_count), 0), 0) AS mtbf_minutes
    FROM (SELECT *, CAST(date_trunc('month', event_date) AS DATE) AS month_start FROM ({GOLD_SQL}))
    GROUP BY CUBE (asset_id, month_start) HAVING count(*) > 0"""


def rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per asset and day over a trailing window of seven calendar days."""
    return trends.rolling_kpis(Inputs(spark, data_dir).gold())


ROLLING_KPIS_SQL = f"""
    WITH gold AS MATERIALIZED ({GOLD_SQL})
    SELECT g.asset_id, g.event_date, count(*) AS window_days, sum(w.downtime_minutes) AS downtime_minutes,
           sum(w.production_loss_bbl) AS production_loss_bbl, avg(w.availability_pct) AS avg_availability_pct,
           coalesce(sum(w.downtime_minutes) / nullif(sum(w.repair_count), 0), 0) AS mttr_minutes,
           coalesce((1440 * count(*) - sum(w.downtime_minutes)) / nullif(sum(w.failure_count), 0), 0) AS mtbf_minutes
    FROM gold g JOIN gold w ON w.asset_id = g.asset_id AND w.event_date BETWEEN g.event_date - 6 AND g.event_date
    GROUP BY g.asset_id, g.event_date"""
