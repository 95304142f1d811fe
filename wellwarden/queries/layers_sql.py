"""DuckDB SQL definitions of the data layers, used to compose each query's reference SQL."""

from wellwarden import schemas


def instant_sql(expr: str) -> str:
    """Return SQL that parses a string as a UTC timestamp, yielding null if it is invalid."""
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    offset = f"CAST({expr}[-6] || '1' AS INT) * (CAST({expr}[-5:-4] AS INT) * 60 + CAST({expr}[-2:] AS INT))"
    return rf"""
        CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d[T ]{time_pattern}(Z|[+-]\d\d:[0-5]\d)?') AND {expr} >= '0001'
        THEN TRY_CAST(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
             - to_minutes(CASE WHEN {expr}[-6] IN ('+', '-') THEN {offset} ELSE 0 END) END"""


def nan_to_null_sql(expr: str) -> str:
    """Return SQL that converts NaN to null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def round2_sql(expr: str) -> str:
    """Return SQL that rounds to two decimal places using half-even rounding."""
    return f"round_even(CAST({expr} AS DOUBLE) * 100, 0) / 100"


def elapsed_sql(start: str, end: str, unit_seconds: int = 1) -> str:
    """Return SQL for the fractional duration between two timestamps, in units of ``unit_seconds``."""
    return f"((epoch_us({end}) - epoch_us({start})) / {unit_seconds}e6)"


def parsed_sql(raw_query: str) -> str:
    """Return SQL that parses the timestamps of raw readings and converts NaN sensor values to null."""
    sensor_exprs = ", ".join(
        f"{nan_to_null_sql(name)} AS {name}" for name in schemas.SENSORS
    )
    return f"SELECT * REPLACE ({instant_sql('event_ts')} AS event_ts, {sensor_exprs}) FROM ({raw_query})"


def cleaned_sql(parsed_query: str, order_col: str) -> str:
    """Return SQL that deduplicates parsed readings, keeping the first per key, and applies silver cleaning rules."""
    return f"""
        SELECT * REPLACE (coalesce(temperature_c, 0) AS temperature_c,
                          CASE WHEN pressure_kpa >= 0 THEN pressure_kpa END AS pressure_kpa)
        FROM ({parsed_query}) QUALIFY {order_col} = min({order_col}) OVER (PARTITION BY asset_id, event_ts)"""


def telemetry_days_sql(silver: str) -> str:
    """Return SQL that aggregates cleaned readings by asset and day."""
    return f"""
        SELECT asset_id, CAST(event_ts AS DATE) AS event_date, count(*) AS total_events,
               count(*) FILTER (status = 'DOWN') AS down_events, avg(production_rate_bbl_hr) AS avg_prod_rate
        FROM ({silver}) WHERE asset_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL"""


def typed_orders_sql(raw_query: str) -> str:
    """Return SQL that parses the timestamps of raw work orders and converts empty strings and NaN to null."""
    return f"""
        SELECT * REPLACE (nullif(work_order_id, '') AS work_order_id, nullif(asset_id, '') AS asset_id,
                          {instant_sql("start_ts")} AS start_ts, {instant_sql("end_ts")} AS end_ts,
                          nullif(issue_code, '') AS issue_code, {nan_to_null_sql("downtime_minutes")} AS downtime_minutes)
        FROM ({raw_query})"""


def typed_failures_sql(raw_query: str) -> str:
    """Return SQL that parses the timestamps of raw failure events."""
    return f"SELECT * REPLACE ({instant_sql('failure_ts')} AS failure_ts) FROM ({raw_query})"


def order_days_sql(raw_query: str) -> str:
    """Return SQL that aggregates raw work orders by asset and day."""
    return f"""
        SELECT asset_id, CAST(start_ts AS DATE) AS event_date, coalesce(sum(downtime_minutes), 0) AS downtime_minutes,
               count(work_order_id) AS repair_count
        FROM ({typed_orders_sql(raw_query)}) WHERE asset_id IS NOT NULL AND start_ts IS NOT NULL GROUP BY ALL"""


def failure_days_sql(raw_query: str) -> str:
    """Return SQL that counts raw failure events by asset and day."""
    return f"""
        SELECT asset_id, CAST(failure_ts AS DATE) AS event_date, count(*) AS failure_count
        FROM ({typed_failures_sql(raw_query)}) WHERE asset_id IS NOT NULL AND failure_ts IS NOT NULL GROUP BY ALL"""


def changes_sql(changelog_table: str) -> str:
    """Return SQL that reads a changelog table with ``recorded_ts`` normalized to UTC."""
    return f"SELECT * REPLACE (make_timestamp(epoch_us(recorded_ts)) AS recorded_ts) FROM {changelog_table}"


def joined_days_sql(
    silver: str, orders: str = "FROM work_orders", failures: str = "FROM failure_events"
) -> str:
    """Return SQL that left-joins daily telemetry aggregates to daily downtime, repair counts and failure counts."""
    return f"""
        SELECT t.*, coalesce(o.downtime_minutes, 0) AS downtime_minutes, coalesce(o.repair_count, 0) AS repair_count,
               coalesce(f.failure_count, 0) AS failure_count
        FROM ({telemetry_days_sql(silver)}) t
        LEFT JOIN ({order_days_sql(orders)}) o USING (asset_id, event_date)
        LEFT JOIN ({failure_days_sql(failures)}) f USING (asset_id, event_date)"""


def gold_sql(
    silver: str, orders: str = "FROM work_orders", failures: str = "FROM failure_events"
) -> str:
    """Return SQL that computes daily KPIs from cleaned readings, raw work orders and raw failure events."""
    return f"""
        SELECT asset_id, event_date,
               {round2_sql("coalesce((1440 - downtime_minutes) / nullif(failure_count, 0), 0)")} AS mtbf_minutes,
               {round2_sql("coalesce(downtime_minutes / nullif(repair_count, 0), 0)")} AS mttr_minutes,
               downtime_minutes,
               {AVAILABILITY_SQL} AS availability_pct, {LOSS_SQL} AS production_loss_bbl,
               repair_count, failure_count, total_events
        FROM ({joined_days_sql(silver, orders, failures)})"""


def _number_sql(expr: str) -> str:
    cast_expr = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def _count_sql(expr: str) -> str:
    return f"coalesce(TRY_CAST(trunc({_number_sql(expr)}) AS BIGINT), 0)"


def _json_field_sql(name: str) -> str:
    if name not in schemas.SENSORS:
        return f"body ->> '{name}' AS {name}"
    is_number = f"json_type(body -> '{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN CAST(body ->> '{name}' AS DOUBLE) END AS {name}"


AVAILABILITY_SQL = round2_sql(
    "greatest(0, least(1, 1 - downtime_minutes / 1440)) * 100"
)
LOSS_SQL = round2_sql("(downtime_minutes / 60) * coalesce(avg_prod_rate, 0)")

SILVER_COLUMNS = ", ".join(schemas.SILVER.names)
PLAUSIBLE_SQL = "event_ts BETWEEN TIMESTAMP '2024-04-28' AND TIMESTAMP '2025-04-29'"

PARSED_FEED_SQL = parsed_sql("FROM telemetry_readings")
SILVER_SQL = f"SELECT {SILVER_COLUMNS} FROM ({cleaned_sql(PARSED_FEED_SQL, 'line_no')})"

MESSAGE_BODIES_SQL = """
    SELECT * EXCLUDE (text),
           CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body
    FROM (SELECT message_seq, make_timestamp(epoch_us(broker_ts)) AS broker_ts, payload, try(decode(payload)) AS text
          FROM telemetry_messages)"""
BRONZE_SQL = f"""
    SELECT message_seq, broker_ts, {", ".join(map(_json_field_sql, schemas.TELEMETRY.names))} FROM ({MESSAGE_BODIES_SQL})"""
PARSED_TOPIC_SQL = parsed_sql(BRONZE_SQL)
TOPIC_SILVER_SQL = (
    f"SELECT {SILVER_COLUMNS} FROM ({cleaned_sql(PARSED_TOPIC_SQL, 'message_seq')})"
)
STACKED_SILVER_SQL = f"SELECT * FROM ({SILVER_SQL}) UNION ALL FROM ({TOPIC_SILVER_SQL})"

READINGS_SQL = f"""
    SELECT asset_id, event_ts,
           CASE translate(trim(coalesce(unit_temperature, 'C'), ' '), 'cf', 'CF')
               WHEN 'C' THEN temperature_c WHEN 'F' THEN (temperature_c - 32) / 1.8 END AS temperature_c,
           vibration_mm_s,
           CASE WHEN pressure_kpa >= 0 THEN
               CASE translate(trim(coalesce(unit_pressure, 'kPa'), ' '), 'ABIKPRS', 'abikprs')
                   WHEN 'kpa' THEN pressure_kpa WHEN 'psi' THEN pressure_kpa * 6.894757
                   WHEN 'bar' THEN pressure_kpa * 100 END END AS pressure_kpa,
           production_rate_bbl_hr, status
    FROM ({PARSED_FEED_SQL}) WHERE asset_id IS NOT NULL AND {PLAUSIBLE_SQL}
    QUALIFY line_no = min(line_no) OVER (PARTITION BY asset_id, event_ts)"""

ORDERS_SQL = typed_orders_sql("FROM work_orders")
FAILURE_LOG_SQL = typed_failures_sql("FROM failure_events")
FAILURES_SQL = f"""
    SELECT DISTINCT asset_id, failure_ts FROM ({FAILURE_LOG_SQL})
    WHERE asset_id IS NOT NULL AND failure_ts IS NOT NULL"""

ORDER_DAYS_SQL = order_days_sql("FROM work_orders")
FAILURE_DAYS_SQL = failure_days_sql("FROM failure_events")
GOLD_SQL = gold_sql(SILVER_SQL)

STORED_KPIS_SQL = rf"""
    SELECT asset_id,
           CASE WHEN regexp_full_match(event_date, ' *\d{{4}}-\d\d-\d\d *') AND trim(event_date) >= '0001'
               THEN TRY_CAST(event_date AS DATE) END AS event_date,
           {", ".join(f"{_number_sql(name)} AS {name}" for name in schemas.KPI_MEASURES)},
           {", ".join(f"{_count_sql(name)} AS {name}" for name in schemas.KPI_COUNTS)}
    FROM kpi_archive"""
