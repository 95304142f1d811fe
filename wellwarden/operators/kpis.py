"""Gold layer: daily reliability and production-loss KPIs per asset.

Each input is aggregated to asset-days before any join. Map-side partial aggregation keeps high-volume assets from
skewing the shuffle, and the joins are one-to-one on co-partitioned keys.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from wellwarden import schemas
from wellwarden.functions import measures
from wellwarden.functions.numbers import or_zero, round2, nan_to_null
from wellwarden.operators import cleaning


def group_by_asset_day(df: DataFrame, time_col: str = "event_ts") -> GroupedData:
    """Group by asset and UTC date, dropping rows where either is null."""
    return cleaning.with_event_date(
        cleaning.drop_null_keys(df, time_col), time_col
    ).groupBy(*schemas.KPI_KEY)


def telemetry_daily(silver: DataFrame) -> DataFrame:
    """Compute total and DOWN reading counts and the unweighted mean rate across all statuses per asset-day."""
    return group_by_asset_day(silver).agg(
        count("*").alias("total_events"),
        count_if(col("status") == schemas.DOWN).alias("down_events"),
        avg(nan_to_null("production_rate_bbl_hr")).alias("avg_prod_rate"),
    )


def work_orders_daily(orders: DataFrame) -> DataFrame:
    """Sum reported downtime and count repairs by asset and start date. Orders without an ID add downtime only."""
    return group_by_asset_day(orders, "start_ts").agg(
        or_zero(F.sum(nan_to_null("downtime_minutes"))).alias("downtime_minutes"),
        count("work_order_id").alias("repair_count"),
    )


def failures_daily(failures: DataFrame) -> DataFrame:
    """Count logged failures per asset-day, including duplicates."""
    return group_by_asset_day(failures, "failure_ts").agg(
        count("*").alias("failure_count")
    )


def downtime_daily(orders: DataFrame, failures: DataFrame) -> DataFrame:
    """Full outer join the daily work order and failure aggregates, leaving nulls where either side is missing."""
    return work_orders_daily(orders).join(
        failures_daily(failures), schemas.KPI_KEY, "full"
    )


def join_daily(daily_df: DataFrame, rollup_df: DataFrame) -> DataFrame:
    """Left join a daily rollup onto the asset-days, filling missing metrics with 0."""
    metrics = {
        name: or_zero(name) for name in rollup_df.columns if name not in schemas.KPI_KEY
    }
    return daily_df.join(rollup_df, schemas.KPI_KEY, "left").withColumns(metrics)


def with_measures(daily_df: DataFrame) -> DataFrame:
    """Add rounded MTBF, MTTR, availability and production loss from each asset-day's downtime, counts and mean rate."""
    downtime = col("downtime_minutes")
    return daily_df.withColumns(
        {
            "mtbf_minutes": round2(
                measures.mtbf_minutes(downtime, col("failure_count"))
            ),
            "mttr_minutes": round2(
                measures.mttr_minutes(downtime, col("repair_count"))
            ),
            "availability_pct": round2(measures.availability_pct(downtime)),
            "production_loss_bbl": round2(
                measures.production_loss_bbl(downtime, or_zero("avg_prod_rate"))
            ),
        }
    )


def compute_daily_kpis(
    daily_telemetry: DataFrame, orders: DataFrame, failures: DataFrame
) -> DataFrame:
    """Compute gold KPIs for the given asset-days, which must include ``total_events`` and ``avg_prod_rate``."""
    daily_df = join_daily(
        join_daily(daily_telemetry, work_orders_daily(orders)), failures_daily(failures)
    )
    return with_measures(daily_df).select(schemas.GOLD.names)


def kpis_by_asset_day(
    silver: DataFrame, orders: DataFrame, failures: DataFrame
) -> DataFrame:
    """Build the gold table for asset-days with telemetry. Orders and failures on other days are excluded."""
    return compute_daily_kpis(telemetry_daily(silver), orders, failures)
