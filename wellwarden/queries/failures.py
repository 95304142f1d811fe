"""Failure log queries: intervals, bursts, survival, lifetime models, repair response, precursors and common causes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wellwarden.analytics import common_cause, failures
from wellwarden.queries.inputs import NOW, Inputs
from wellwarden.queries.layers_sql import (
    FAILURES_SQL,
    ORDERS_SQL,
    READINGS_SQL,
    elapsed_sql,
)

_NEXT_FAILURE_SQL = "lead(failure_ts) OVER (PARTITION BY asset_id ORDER BY failure_ts)"
_NOW_SQL = f"TIMESTAMP '{NOW:%Y-%m-%d %H:%M:%S}'"


def failure_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and maximum elapsed time between consecutive failures per asset."""
    return failures.failure_intervals(Inputs(spark, data_dir).failures())


FAILURE_INTERVALS_SQL = f"""
    SELECT asset_id, count(*) AS failures, min(failure_ts) AS first_failure_ts, max(failure_ts) AS last_failure_ts,
           avg(gap) AS mean_gap_minutes, median(gap) AS median_gap_minutes, max(gap) AS max_gap_minutes
    FROM (SELECT *, {elapsed_sql("failure_ts", _NEXT_FAILURE_SQL, 60)} AS gap FROM ({FAILURES_SQL}))
    GROUP BY asset_id"""


def failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect alarm floods: three or more failures of one asset, each within ten minutes of the previous one."""
    return failures.detect_bursts(Inputs(spark, data_dir).failures())


FAILURE_BURSTS_SQL = f"""
    WITH failures AS MATERIALIZED ({FAILURES_SQL}),
    ends AS (
        SELECT asset_id, failure_ts AS last_ts FROM failures
        QUALIFY ({_NEXT_FAILURE_SQL} <= failure_ts + to_minutes(10)) IS NOT TRUE)
    SELECT f.asset_id, min(failure_ts) AS first_ts, last_ts, count(*) AS failures,
           {elapsed_sql("min(failure_ts)", "last_ts", 60)} AS minutes
    FROM failures f ASOF JOIN ends e ON e.asset_id = f.asset_id AND failure_ts <= last_ts
    GROUP BY f.asset_id, last_ts HAVING count(*) >= 3"""


def failure_survival_curve(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Estimate the fleet's Kaplan-Meier curve for time to next failure, right-censoring open intervals at ``now``."""
    return failures.survival_curve(Inputs(spark, data_dir).failures(), now)


FAILURE_SURVIVAL_CURVE_SQL = f"""
    WITH spells AS MATERIALIZED (
        SELECT next_ts, ceil({elapsed_sql("failure_ts", f"coalesce(next_ts, {_NOW_SQL})", 3600)})::BIGINT AS hours
        FROM (SELECT *, {_NEXT_FAILURE_SQL} AS next_ts FROM ({FAILURES_SQL}) WHERE failure_ts < {_NOW_SQL})),
    lengths AS (
        SELECT hours, (SELECT count(*) FROM spells o WHERE o.hours >= s.hours) AS at_risk, count(next_ts) AS failed,
               count(*) - count(next_ts) AS censored
        FROM spells s GROUP BY hours)
    SELECT *, product(1 - failed / at_risk) OVER (ORDER BY hours) AS survival FROM lengths"""


def weibull_failure_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A Weibull life model of each asset's times between failures, to tell wear-out from random and early failure."""
    return failures.fit_weibull(Inputs(spark, data_dir).failures())


def failure_repair_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failure to its asset's next work order within 24 hours and compute response and restoration times."""
    inputs = Inputs(spark, data_dir)
    return failures.compute_repair_response(inputs.failures(), inputs.orders())


FAILURE_REPAIR_RESPONSE_SQL = f"""
    SELECT f.asset_id, failure_ts, work_order_id, start_ts,
           {elapsed_sql("failure_ts", "start_ts", 60)} AS response_minutes,
           CASE WHEN end_ts >= start_ts THEN {elapsed_sql("failure_ts", "end_ts", 60)} END AS restore_minutes
    FROM ({FAILURES_SQL}) f LEFT JOIN ({ORDERS_SQL}) o
      ON o.asset_id = f.asset_id AND start_ts BETWEEN failure_ts AND failure_ts + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY f.asset_id, failure_ts ORDER BY start_ts, work_order_id NULLS LAST, end_ts NULLS LAST) = 1"""


def pre_failure_conditions(
    spark: SparkSession, data_dir: str, *, now: datetime = NOW
) -> DataFrame:
    """Aggregate each asset's RUNNING sensor readings over the 24 hours before each of its failures."""
    inputs = Inputs(spark, data_dir)
    return failures.pre_failure_conditions(inputs.failures(), inputs.readings(now))


PRE_FAILURE_CONDITIONS_SQL = f"""
    SELECT f.asset_id, failure_ts, count(event_ts) AS readings, avg(temperature_c) AS avg_temperature_c,
           max(vibration_mm_s) AS max_vibration_mm_s, min(pressure_kpa) AS min_pressure_kpa,
           avg(production_rate_bbl_hr) AS avg_rate_bbl_hr, max(event_ts) AS last_reading_ts
    FROM ({FAILURES_SQL}) f LEFT JOIN (FROM ({READINGS_SQL}) WHERE status = 'RUNNING') r
      ON r.asset_id = f.asset_id AND event_ts >= failure_ts - INTERVAL 24 HOUR AND event_ts < failure_ts
    GROUP BY f.asset_id, failure_ts"""


def common_cause_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of assets that repeatedly fail within two seconds of each other."""
    return common_cause.common_cause_groups(Inputs(spark, data_dir).failures())


COMMON_CAUSE_GROUPS_SQL = f"""
    WITH RECURSIVE failures AS MATERIALIZED ({FAILURES_SQL}),
    links AS MATERIALIZED (
        SELECT a.asset_id, b.asset_id AS other FROM failures a JOIN failures b
          ON b.failure_ts BETWEEN a.failure_ts - INTERVAL 2 SECOND AND a.failure_ts + INTERVAL 2 SECOND
        WHERE a.asset_id <> b.asset_id
        GROUP BY ALL HAVING count(DISTINCT CAST(least(a.failure_ts, b.failure_ts) AS DATE)) >= 2),
    reach(asset_id, other) AS (
        FROM links UNION SELECT r.asset_id, l.other FROM reach r JOIN links l ON l.asset_id = r.other)
    SELECT asset_id, min(other) AS group_id, count(*) AS group_size,
           (SELECT count(*) FROM links l WHERE l.asset_id = r.asset_id) AS links
    FROM reach r GROUP BY asset_id"""
