"""Maintenance queries covering work orders, outages and downtime."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wellwarden.analytics import failures, outages, repairs
from wellwarden.operators import cleaning, kpis
from wellwarden.queries import layers_sql
from wellwarden.queries.inputs import NOW, Inputs
from wellwarden.queries.layers_sql import (
    FAILURE_DAYS_SQL,
    ORDER_DAYS_SQL,
    ORDERS_SQL,
    READINGS_SQL,
    elapsed_sql,
)

_TELEMETRY_DAYS_SQL = layers_sql.telemetry_days_sql(layers_sql.SILVER_SQL)


def work_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work orders that would distort downtime and repair KPIs, with the checks each one fails."""
    inputs = Inputs(spark, data_dir)
    return repairs.audit_orders(inputs.orders(), inputs.raw_readings())


WORK_ORDER_AUDIT_SQL = f"""
    SELECT * FROM (
        SELECT *, concat_ws(',',
            CASE WHEN work_order_id IS NULL THEN 'no_id' END,
            CASE WHEN count(work_order_id) OVER (PARTITION BY work_order_id) > 1 THEN 'repeated_id' END,
            CASE WHEN NOT EXISTS (FROM telemetry_readings r WHERE r.asset_id = o.asset_id) THEN 'unknown_asset' END,
            CASE WHEN start_ts IS NULL THEN 'no_start' END,
            CASE WHEN end_ts IS NULL THEN 'no_end' END,
            CASE WHEN end_ts < start_ts THEN 'reversed' END,
            CASE WHEN downtime_minutes IS NULL OR downtime_minutes < 0 THEN 'bad_minutes' END,
            CASE WHEN abs(downtime_minutes - {elapsed_sql("start_ts", "end_ts", 60)}) > 1 THEN 'mismatch' END
        ) AS problems
        FROM ({ORDERS_SQL}) o)
    WHERE problems <> ''"""


def unreported_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downtime and failures missing from gold because the asset has no telemetry for that day."""
    inputs = Inputs(spark, data_dir)
    readings = cleaning.parse_timestamps(inputs.raw_readings(), "event_ts")
    return repairs.unreported_downtime(readings, inputs.orders(), inputs.failure_log())


UNREPORTED_DOWNTIME_SQL = f"""
    WITH heard AS MATERIALIZED ({_TELEMETRY_DAYS_SQL})
    SELECT asset_id, event_date, coalesce(downtime_minutes, 0) AS downtime_minutes,
           coalesce(repair_count, 0) AS repair_count, coalesce(failure_count, 0) AS failure_count,
           asset_id IN (SELECT asset_id FROM heard) AS known_asset
    FROM (FROM ({ORDER_DAYS_SQL}) FULL JOIN ({FAILURE_DAYS_SQL}) USING (asset_id, event_date))
    ANTI JOIN heard USING (asset_id, event_date)"""


def maintenance_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each asset's overlapping or adjacent work orders into outages to avoid double counting downtime."""
    return outages.merge_overlapping_orders(Inputs(spark, data_dir).orders())


MAINTENANCE_OUTAGES_SQL = f"""
    WITH valid AS MATERIALIZED (FROM ({ORDERS_SQL}) WHERE asset_id IS NOT NULL AND end_ts > start_ts),
    starts AS (
        SELECT DISTINCT asset_id, start_ts AS outage_start FROM valid o WHERE NOT EXISTS (
            FROM valid e WHERE e.asset_id = o.asset_id AND e.start_ts < o.start_ts AND e.end_ts >= o.start_ts))
    SELECT o.asset_id, outage_start, max(end_ts) AS outage_end,
           {elapsed_sql("outage_start", "max(end_ts)", 60)} AS outage_minutes,
           count(*) AS order_rows, coalesce(sum(downtime_minutes), 0) AS reported_minutes
    FROM valid o ASOF JOIN starts s ON s.asset_id = o.asset_id AND o.start_ts >= outage_start
    GROUP BY o.asset_id, outage_start"""

_OUTAGE_DAYS_SQL = f"""
    SELECT asset_id, CAST(midnight AS DATE) AS event_date, greatest(outage_start, midnight) AS since,
           least(outage_end, midnight + INTERVAL 1 DAY) AS until
    FROM (SELECT *, unnest(range(date_trunc('day', outage_start), outage_end, INTERVAL 1 DAY)) AS midnight
          FROM ({MAINTENANCE_OUTAGES_SQL}))"""


def calendar_day_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily downtime and availability from merged outages split at midnight, without double counting."""
    return outages.calendar_day_downtime(maintenance_outages(spark, data_dir))


CALENDAR_DAY_DOWNTIME_SQL = f"""
    SELECT asset_id, event_date, sum({elapsed_sql("since", "until", 60)}) AS outage_minutes, count(*) AS outages,
           (1 - outage_minutes / 1440) * 100 AS availability_pct
    FROM ({_OUTAGE_DAYS_SQL}) GROUP BY asset_id, event_date"""


def concurrent_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak and mean number of assets under concurrent repair, for crew planning."""
    return outages.concurrent_repairs(maintenance_outages(spark, data_dir))


CONCURRENT_REPAIRS_SQL = f"""
    WITH pieces AS MATERIALIZED ({_OUTAGE_DAYS_SQL}),
    levels AS (
        SELECT *, (SELECT count(*) FROM pieces o
                   WHERE o.event_date = p.event_date AND o.since <= p.since AND p.since < o.until) AS assets
        FROM pieces p)
    SELECT event_date, max(assets) AS peak_assets, first(since ORDER BY assets DESC, since) AS peak_ts,
           sum({elapsed_sql("since", "until", 60)}) / 1440 AS mean_assets
    FROM levels GROUP BY event_date"""


def loss_per_outage(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Estimate each outage's production loss from the asset's latest production rate before the outage."""
    return outages.loss_per_outage(
        maintenance_outages(spark, data_dir), Inputs(spark, data_dir).readings(now)
    )


LOSS_PER_OUTAGE_SQL = f"""
    SELECT o.asset_id, outage_start, outage_minutes, max(event_ts) AS rate_ts,
           arg_max(production_rate_bbl_hr, event_ts) AS rate_bbl_hr, outage_minutes / 60 * rate_bbl_hr AS loss_bbl
    FROM ({MAINTENANCE_OUTAGES_SQL}) o
    LEFT JOIN (FROM ({READINGS_SQL}) WHERE status = 'RUNNING' AND production_rate_bbl_hr >= 0) r
      ON r.asset_id = o.asset_id AND event_ts < outage_start AND event_ts >= outage_start - INTERVAL 24 HOUR
    GROUP BY o.asset_id, outage_start, outage_minutes"""


def loss_by_failure_type(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Aggregate downtime and production loss by failure type, separating planned from unplanned outages."""
    failure_events = failures.failures_with_type(Inputs(spark, data_dir).failure_log())
    return outages.loss_by_failure_type(
        loss_per_outage(spark, data_dir, now=now), failure_events
    )


LOSS_BY_FAILURE_TYPE_SQL = f"""
    SELECT failure_ts IS NOT NULL AS unplanned, failure_type, count(*) AS outages, count(loss_bbl) AS priced_outages,
           sum(outage_minutes) AS outage_minutes, coalesce(sum(loss_bbl), 0) AS loss_bbl
    FROM (SELECT o.*, failure_ts, failure_type FROM ({LOSS_PER_OUTAGE_SQL}) o LEFT JOIN ({layers_sql.FAILURE_LOG_SQL}) f
            ON f.asset_id = o.asset_id AND failure_ts BETWEEN outage_start - INTERVAL 24 HOUR AND outage_start
          QUALIFY row_number() OVER (
              PARTITION BY o.asset_id, outage_start ORDER BY failure_ts DESC, failure_type NULLS LAST) = 1)
    GROUP BY ALL"""


def repair_effect(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Measure repair effectiveness by comparing mean RUNNING vibration in the 24 hours before and after each outage."""
    return outages.repair_effect(
        maintenance_outages(spark, data_dir), Inputs(spark, data_dir).readings(now)
    )


REPAIR_EFFECT_SQL = f"""
    SELECT o.asset_id, outage_start, outage_end,
           avg(vibration_mm_s) FILTER (event_ts < outage_start) AS vibration_before,
           avg(vibration_mm_s) FILTER (event_ts >= outage_end) AS vibration_after,
           100 * (vibration_after / nullif(vibration_before, 0) - 1) AS change_pct
    FROM ({MAINTENANCE_OUTAGES_SQL}) o LEFT JOIN (FROM ({READINGS_SQL}) WHERE status = 'RUNNING') r
      ON r.asset_id = o.asset_id AND event_ts >= outage_start - to_hours(24) AND event_ts < outage_end + to_hours(24)
    GROUP BY o.asset_id, outage_start, outage_end"""


def down_episodes(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Sessionize DOWN readings into downtime episodes, each ending at the asset's next RUNNING reading."""
    return outages.down_episodes(Inputs(spark, data_dir).readings(now))


DOWN_EPISODES_SQL = f"""
    WITH readings AS MATERIALIZED ({READINGS_SQL})
    SELECT d.asset_id, min(d.event_ts) AS start_ts, max(d.event_ts) AS last_down_ts, count(*) AS down_readings,
           r.event_ts AS recovered_ts, {elapsed_sql("min(d.event_ts)", "r.event_ts", 60)} AS minutes
    FROM (FROM readings WHERE status = 'DOWN') d
    ASOF LEFT JOIN (FROM readings WHERE status = 'RUNNING') r ON r.asset_id = d.asset_id AND d.event_ts < r.event_ts
    GROUP BY d.asset_id, r.event_ts"""


def downtime_reconciliation(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Count DOWN and RUNNING readings inside and outside work order intervals, per asset and day."""
    inputs = Inputs(spark, data_dir)
    return outages.reconcile_downtime(inputs.readings(now), inputs.orders())


DOWNTIME_RECONCILIATION_SQL = f"""
    SELECT asset_id, CAST(event_ts AS DATE) AS event_date,
           count(*) FILTER (status = 'DOWN' AND covered) AS down_covered,
           count(*) FILTER (status = 'DOWN' AND NOT covered) AS down_uncovered,
           count(*) FILTER (status = 'RUNNING' AND covered) AS running_covered,
           count(*) FILTER (status = 'RUNNING' AND NOT covered) AS running_uncovered
    FROM (SELECT *, EXISTS (FROM ({ORDERS_SQL}) o
                            WHERE o.asset_id = r.asset_id AND start_ts <= event_ts AND event_ts < end_ts) AS covered
          FROM ({READINGS_SQL}) r WHERE status IN ('DOWN', 'RUNNING'))
    GROUP BY ALL"""


def loss_by_issue_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate downtime and production loss by work order issue code."""
    inputs = Inputs(spark, data_dir)
    return repairs.loss_by_issue_code(
        inputs.orders(), kpis.telemetry_daily(inputs.silver())
    )


LOSS_BY_ISSUE_CODE_SQL = f"""
    SELECT *, loss_bbl / nullif(sum(loss_bbl) OVER (), 0) AS loss_share FROM (
        SELECT issue_code, count(*) AS order_rows, count(DISTINCT o.asset_id) AS assets,
               coalesce(sum(downtime_minutes), 0) AS downtime_minutes,
               coalesce(sum(downtime_minutes / 60 * avg_prod_rate), 0) AS loss_bbl
        FROM ({ORDERS_SQL}) o JOIN ({_TELEMETRY_DAYS_SQL}) t
          ON t.asset_id = o.asset_id AND event_date = CAST(start_ts AS DATE)
        GROUP BY issue_code)"""


def repeat_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rework rate per issue code: how often an issue recurs on the same asset within a week."""
    return repairs.repeat_repairs(Inputs(spark, data_dir).orders())


REPEAT_REPAIRS_SQL = f"""
    SELECT issue_code, count(*) AS repairs, count(*) FILTER (hours <= 168) AS recurring,
           recurring / repairs AS recurrence_rate, avg(hours) FILTER (hours <= 168) AS mean_hours_to_repeat
    FROM (SELECT issue_code, {elapsed_sql("start_ts", "lead(start_ts) OVER same", 3600)} AS hours
          FROM (SELECT DISTINCT asset_id, issue_code, start_ts FROM ({ORDERS_SQL})) WHERE COLUMNS(*) IS NOT NULL
          WINDOW same AS (PARTITION BY asset_id, issue_code ORDER BY start_ts))
    GROUP BY issue_code"""


def mttr_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean time to repair (MTTR) per issue code with a 95% bootstrap confidence interval."""
    return repairs.mttr_confidence(Inputs(spark, data_dir).orders())
