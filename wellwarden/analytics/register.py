"""Asset register derived from the asset IDs in readings, work orders and failures."""

import string
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, translate, trim, when

from wellwarden.functions import times

# The hyphens and dashes from U+2010 to U+2015.
_DASHES = "".join(map(chr, range(0x2010, 0x2016)))


def normalize_asset_id(asset_id: Column) -> Column:
    """Trim spaces, uppercase ASCII letters and replace Unicode dashes with hyphens. Return null if empty."""
    normalized = translate(
        trim(asset_id),
        string.ascii_lowercase + _DASHES,
        string.ascii_uppercase + "-" * len(_DASHES),
    )
    return nullif(normalized, lit(""))


def spellings(
    readings: DataFrame, orders: DataFrame, failures: DataFrame, now: datetime
) -> DataFrame:
    """Map each ``original_id`` from the year up to ``now`` to its normalized ``asset_id`` and first/last seen times.

    Duplicates do not affect the result, so the readings need not be deduplicated first.
    """

    def select_asset_events(df: DataFrame, ts_col: str) -> DataFrame:
        return df.select(
            "asset_id",
            col(ts_col).alias("seen_ts"),
            lit(df is readings).alias("is_reading"),
        )

    events = (
        select_asset_events(readings, "event_ts")
        .union(select_asset_events(orders, "start_ts"))
        .union(select_asset_events(failures, "failure_ts"))
    )
    return (
        events.filter(col("seen_ts").between(now - times.MAX_AGE, now))
        .groupBy(col("asset_id").alias("original_id"))
        .agg(
            F.min("seen_ts").alias("first_seen_ts"),
            F.max("seen_ts").alias("last_seen_ts"),
            F.max(when(col("is_reading"), col("seen_ts"))).alias("last_reading_ts"),
        )
        .withColumn("asset_id", normalize_asset_id(col("original_id")))
        .dropna(subset="asset_id")
    )


def asset_register(
    id_variants: DataFrame, now: datetime, reporting_hours: float, silent_days: float
) -> DataFrame:
    """Aggregate the output of ``spellings`` to one row per asset, with its ``state``.

    An asset is unmonitored if it has no readings, reporting if it has one in the last ``reporting_hours``, silent if
    it appears in any source in the last ``silent_days``, and otherwise retired.
    """
    last_seen = F.max("last_seen_ts")
    last_reading = F.max("last_reading_ts")
    state = (
        when(last_reading.isNull(), "unmonitored")
        .when(last_reading >= now - timedelta(hours=reporting_hours), "reporting")
        .when(last_seen >= now - timedelta(days=silent_days), "silent")
        .otherwise("retired")
    )
    return id_variants.groupBy("asset_id").agg(
        count("*").alias("spellings"),
        F.min("first_seen_ts").alias("first_seen_ts"),
        last_seen.alias("last_seen_ts"),
        last_reading.alias("last_reading_ts"),
        state.alias("state"),
    )
