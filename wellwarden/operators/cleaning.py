"""Type casting and cleaning of raw data. All steps except ``keep_first`` support both streaming and batch input."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when

from wellwarden import schemas
from wellwarden.functions import numbers, times
from wellwarden.functions.columns import pushdown_barrier

KPA_PER_PSI = 6.894757
KPA_PER_BAR = 100

# Sort order for deduplication. The timestamp goes first because sorting is fastest when the 8-byte prefix differs.
READING_ORDER = ["event_ts", "asset_id"]


def parse_timestamps(rows: DataFrame, *columns: str) -> DataFrame:
    """Parse string columns as UTC timestamps. Unparseable values become null and their rows are kept."""
    dtypes = dict(rows.dtypes)
    for name in columns:
        if dtypes[name] == "string":
            rows = rows.withColumn(
                name, pushdown_barrier(times.parse_instant(col(name)))
            )
    return rows


def null_nan_sensors(readings: DataFrame) -> DataFrame:
    """Replace NaN with null in the sensor columns that are present."""
    sensor_cols = [name for name in readings.columns if name in schemas.SENSORS]
    return readings.withColumns(
        {name: numbers.nan_to_null(name) for name in sensor_cols}
    )


def fill_temperature(readings: DataFrame) -> DataFrame:
    """Fill missing temperatures with 0."""
    return readings.withColumn(
        "temperature_c", numbers.or_zero(numbers.nan_to_null("temperature_c"))
    )


def null_negative_pressure(readings: DataFrame) -> DataFrame:
    """Replace negative pressures, which indicate a sensor fault, with null. Zero is a valid pressure."""
    pressure = numbers.nan_to_null("pressure_kpa")
    return readings.withColumn("pressure_kpa", when(pressure >= 0, pressure))


def clean_values(readings: DataFrame) -> DataFrame:
    """Apply the silver cleaning rules to the sensor values. Other columns pass through."""
    return null_negative_pressure(fill_temperature(null_nan_sensors(readings)))


def keep_first(rows: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_col``. Null keys compare equal.

    Spark plans this as a group limit before and after the shuffle, so each task shuffles only one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_col))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )


def deduplicate_readings(raw: DataFrame, arrival_col: str) -> DataFrame:
    """Parse ``event_ts`` and keep the first arrival per asset and timestamp, even if a later duplicate is cleaner."""
    return keep_first(parse_timestamps(raw, "event_ts"), READING_ORDER, arrival_col)


def build_silver(raw: DataFrame, arrival_col: str = "line_no") -> DataFrame:
    """Deduplicate readings by asset and timestamp and clean them. Null keys are kept for the quality gate to detect."""
    return clean_values(deduplicate_readings(raw, arrival_col))


def union_silver(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_silver(*dfs: DataFrame) -> DataFrame:
    """Union cleaned DataFrames and deduplicate by key, giving precedence to earlier inputs."""
    union_df = union_silver(
        *(df.withColumn("_part", lit(index)) for index, df in enumerate(dfs))
    )
    return deduplicate_readings(union_df, "_part").drop("_part")


def exclude_existing_keys(readings: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Filter deduplicated readings to those whose asset and timestamp are not in ``existing_df`` (null-safe).

    A semi join first narrows the existing keys to the incoming ones. A small batch of readings is therefore
    broadcast, and a large existing table is scanned but not shuffled.
    """
    join_condition = [
        col(f"offered.{name}").eqNullSafe(col(f"stored.{name}"))
        for name in ("event_ts", "asset_id")
    ]
    duplicate_keys = (
        existing_df.select(schemas.READING_KEY)
        .alias("stored")
        .join(readings.alias("offered"), join_condition, "left_semi")
    )
    return readings.alias("offered").join(duplicate_keys, join_condition, "left_anti")


def drop_null_keys(rows: DataFrame, time: str = "event_ts") -> DataFrame:
    """Drop rows with a null asset ID or timestamp."""
    return rows.filter(col("asset_id").isNotNull() & col(time).isNotNull())


def with_event_date(rows: DataFrame, time: str = "event_ts") -> DataFrame:
    """Add ``event_date``, the UTC date of a reading, work order start or failure."""
    return rows.withColumn("event_date", times.to_utc_date(time))


def filter_running(readings: DataFrame) -> DataFrame:
    """Return the readings taken while the asset was running."""
    return readings.filter(col("status") == schemas.RUNNING)


def type_work_orders(raw: DataFrame) -> DataFrame:
    """Parse work order timestamps and replace empty strings and NaN with null. Downtime is never recomputed."""
    empty_to_null = {
        name: nullif(col(name), lit(""))
        for name in ("work_order_id", "asset_id", "issue_code")
    }
    cleaned_df = raw.withColumns(
        {**empty_to_null, "downtime_minutes": numbers.nan_to_null("downtime_minutes")}
    )
    return parse_timestamps(cleaned_df, "start_ts", "end_ts")


def type_failures(raw: DataFrame) -> DataFrame:
    """Parse ``failure_ts``, leaving other columns unchanged."""
    return parse_timestamps(raw, "failure_ts")


def normalize_gold_types(kpis: DataFrame) -> DataFrame:
    """Coerce KPI rows to the gold schema. Invalid dates and measures become null, and invalid counts become 0."""
    dtypes = dict(kpis.dtypes)
    cleaners = {
        "date": col,
        "double": lambda name: numbers.finite(col(name)),
        "bigint": numbers.or_zero,
    }
    parsers = {
        "date": times.parse_date,
        "double": numbers.parse_number,
        "bigint": numbers.parse_count,
    }

    def coerce_column(name: str, target_type: str) -> Column:
        if dtypes[name] == target_type:
            return cleaners[target_type](name)
        if target_type == "date" and dtypes[name].startswith("timestamp"):
            return (
                times.to_utc_date(name)
                if dtypes[name] == "timestamp"
                else col(name).cast("date")
            )
        return parsers[target_type](col(name).cast("string"))

    coerced_cols = [
        coerce_column(field.name, field.dataType.simpleString()).alias(field.name)
        for field in schemas.GOLD[1:]
    ]
    return kpis.select(col("asset_id").cast("string"), *coerced_cols)


def filter_valid_readings(raw: DataFrame, now: datetime) -> DataFrame:
    """Parse ``event_ts`` and keep readings with an asset ID and a timestamp in the quality gate's valid range."""
    return drop_null_keys(parse_timestamps(raw, "event_ts")).filter(
        col("event_ts").between(*times.valid_timestamp_range(now))
    )


def normalize_units(
    raw: DataFrame, now: datetime, arrival_col: str = "line_no"
) -> DataFrame:
    """Prepare readings for sensor analysis: drop invalid keys, convert to Celsius and kilopascals, and deduplicate.

    Unlike in silver, missing temperatures stay null. Values in an unknown unit also become null.
    """

    def is_unit(column: str, unit: str) -> Column:
        return col(column).rlike(rf"(?i)^ *{unit} *\z")

    def is_default_unit(column: str, unit: str) -> Column:
        return col(column).isNull() | (col(column) == unit) | is_unit(column, unit)

    temperature = col("temperature_c")
    pressure = col("pressure_kpa")
    conversions = {
        "temperature_c": when(
            is_default_unit("unit_temperature", "C"), temperature
        ).when(is_unit("unit_temperature", "F"), (temperature - 32) / 1.8),
        "pressure_kpa": when(is_default_unit("unit_pressure", "kPa"), pressure)
        .when(is_unit("unit_pressure", "psi"), pressure * KPA_PER_PSI)
        .when(is_unit("unit_pressure", "bar"), pressure * KPA_PER_BAR),
    }
    readings = null_negative_pressure(
        null_nan_sensors(filter_valid_readings(raw, now))
    ).withColumns(conversions)
    return deduplicate_readings(readings, arrival_col).select(
        *schemas.READING_KEY, *schemas.SENSORS, "status"
    )
