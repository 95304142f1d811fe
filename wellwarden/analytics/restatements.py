"""Point-in-time history of each asset-day's KPIs as orders and failures were entered and amended."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    lag,
    lead,
)

from wellwarden import schemas
from wellwarden.functions.numbers import or_zero, nan_to_null
from wellwarden.operators import cleaning, kpis
from wellwarden.operators.journals import Journal

_MINUTES_TOLERANCE = 1e-6
_METRIC_COLUMNS = ["downtime_minutes", "repair_count", "failure_count"]


def restatement_history(
    silver_df: DataFrame, orders: Journal, failures: Journal
) -> DataFrame:
    """Return each gold row as of its event date and each restatement, valid from ``known_from`` to ``known_until``.

    Records are aggregated by asset-day and validity interval. Each version sums the intervals valid on that date
    instead of accumulating deltas, so a reverted amendment leaves no floating-point error. The row count per
    asset-day is bounded by the date range, regardless of the number of records.
    """
    order_aggs = [
        F.sum("downtime_minutes").alias("downtime_minutes"),
        count("work_order_id").alias("repair_count"),
    ]
    daily_telemetry = kpis.telemetry_daily(silver_df).withColumn(
        "known_from", col("event_date")
    )
    intervals = cleaning.union_silver(
        daily_telemetry.select(
            *schemas.KPI_KEY, "known_from", "total_events", "avg_prod_rate"
        ),
        _group_by_validity_interval(orders).agg(*order_aggs),
        _group_by_validity_interval(failures).agg(count("*").alias("failure_count")),
    )

    def is_valid_on(day: Column) -> Column:
        return (col("known_from") <= day) & (
            isnull("known_until") | (day < col("known_until"))
        )

    asset_day_window = Window.partitionBy(*schemas.KPI_KEY)
    change_dates = array_union(
        *(
            collect_set(name).over(asset_day_window)
            for name in ("known_from", "known_until")
        )
    )
    snapshots = (
        intervals.withColumn("turning_days", change_dates)
        .withColumn("known_from", explode(F.filter("turning_days", is_valid_on)))
        .groupBy(*schemas.KPI_KEY, "known_from")
        .agg(
            *(
                or_zero(F.sum(name)).alias(name)
                for name in [*_METRIC_COLUMNS, "total_events", "avg_prod_rate"]
            )
        )
        .filter(col("total_events") > 0)
    )

    version_window = asset_day_window.orderBy("known_from")
    minutes_delta, repairs_delta, failures_delta = (
        col(name) - lag(name).over(version_window) for name in _METRIC_COLUMNS
    )
    is_new_version = (
        repairs_delta.isNull()
        | (repairs_delta != 0)
        | (failures_delta != 0)
        | (F.abs(nan_to_null(minutes_delta)) > _MINUTES_TOLERANCE)
    )
    history = snapshots.withColumn("restated", is_new_version).filter("restated")
    return kpis.with_measures(
        history.withColumn("known_until", lead("known_from").over(version_window))
    ).select(
        *schemas.KPI_KEY,
        "known_from",
        "known_until",
        *_METRIC_COLUMNS,
        "availability_pct",
        "production_loss_bbl"
    )


def _group_by_validity_interval(journal: Journal) -> GroupedData:
    """Group daily states by asset-day and validity interval, clamped to start no earlier than the event date."""
    states = cleaning.with_event_date(
        cleaning.drop_null_keys(journal.daily_states(), journal.time), journal.time
    )
    states = states.withColumn("known_from", greatest("known_from", "event_date"))
    valid_states = states.filter(
        isnull("known_until") | (col("known_until") > col("known_from"))
    )
    return valid_states.groupBy(*schemas.KPI_KEY, "known_from", "known_until")
