"""Application queries over stored KPIs: pages, summaries, rankings and dashboard metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc_nulls_first,
    desc_nulls_last,
)

from wellwarden import schemas
from wellwarden.functions.numbers import to_hundredths, or_zero, round2
from wellwarden.operators import ranking

DEFAULT_PAGE_ROWS = 100
MAX_PAGE_ROWS = 5000
DASHBOARD_ROWS = 2000
SAMPLE_ROWS = 20
TOP_ASSETS = 10


def newest_first(kpis: DataFrame, undated_first: bool = True) -> list[Column]:
    """Return a deterministic sort order: date descending, then asset, then the other KPI columns as tiebreakers."""
    date_order = (
        desc_nulls_first("event_date")
        if undated_first
        else desc_nulls_last("event_date")
    )
    tiebreakers = [
        name
        for name in schemas.GOLD.names
        if name != "event_date" and name in kpis.columns
    ]
    return [date_order, *map(asc_nulls_last, tiebreakers)]


def filter_by_asset(kpis: DataFrame, asset_id: str | None) -> DataFrame:
    """Filter by exact asset ID. None or an empty string matches all assets."""
    return kpis.filter(col("asset_id") == asset_id) if asset_id else kpis


def filter_by_date_range(
    kpis: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter by optional, inclusive date bounds. Rows with a null date are dropped if either bound is set."""
    if start is not None:
        kpis = kpis.filter(col("event_date") >= start)
    if end is not None:
        kpis = kpis.filter(col("event_date") <= end)
    return kpis


def kpi_page(
    kpis: DataFrame,
    asset_id: str | None = None,
    start: date | None = None,
    end: date | None = None,
    limit: int = DEFAULT_PAGE_ROWS,
) -> DataFrame:
    """Return the newest matching rows, numbered from 1."""
    if not 1 <= limit <= MAX_PAGE_ROWS:
        raise ValueError(f"limit must be from 1 to {MAX_PAGE_ROWS}, not {limit}")
    filtered_df = filter_by_date_range(filter_by_asset(kpis, asset_id), start, end)
    return ranking.top_n_rows(filtered_df, newest_first(kpis), limit)


def dashboard_page(kpis: DataFrame) -> DataFrame:
    """Return the single large, unfiltered page that the dashboard fetches from the serving table."""
    return kpi_page(kpis, limit=DASHBOARD_ROWS).drop("position")


def kpi_view(kpis: DataFrame) -> DataFrame:
    """Return every asset-day with its five measures, numbered newest first."""
    view = kpis.select(*schemas.KPI_KEY, *schemas.KPI_MEASURES)
    return ranking.with_global_position(view, newest_first(view))


def kpi_table(kpis: DataFrame) -> DataFrame:
    """Return all rows and columns, numbered in dashboard order: newest first, null dates last."""
    return ranking.with_global_position(kpis, newest_first(kpis, undated_first=False))


def gold_sample(kpis: DataFrame, limit: int = SAMPLE_ROWS) -> DataFrame:
    """Return the first ``limit`` rows in key order."""
    return kpis.orderBy(*schemas.KPI_KEY).limit(limit)


def kpi_summary(kpis: DataFrame) -> DataFrame:
    """Return the table's total loss, mean availability and total downtime, or zeros if it is empty."""
    return kpis.agg(
        round2(or_zero(F.sum("production_loss_bbl"))).alias(
            "total_production_loss_bbl"
        ),
        round2(or_zero(avg("availability_pct"))).alias("avg_availability_pct"),
        round2(or_zero(F.sum("downtime_minutes"))).alias("total_downtime_minutes"),
    )


def headline_metrics(kpis: DataFrame) -> DataFrame:
    """Return total loss and mean availability over the dashboard's rows. Empty input gives an empty result."""
    return kpis.agg(
        count("*").alias("row_count"),
        round2(or_zero(F.sum("production_loss_bbl"))).alias("total_loss_bbl"),
        round2(avg("availability_pct")).alias("avg_availability_pct"),
    ).filter(col("row_count") > 0)


def loss_by_asset(gold: DataFrame) -> DataFrame:
    """Return total loss and unweighted mean availability per asset. Loss is summed in hundredths for exact ties."""
    return gold.groupBy("asset_id").agg(
        (F.sum(to_hundredths(col("production_loss_bbl"))) / 100).alias(
            "total_loss_bbl"
        ),
        avg("availability_pct").alias("avg_availability_pct"),
    )


def top_loss_assets(gold: DataFrame, limit: int = TOP_ASSETS) -> DataFrame:
    """Return the assets with the highest production loss, breaking ties by ascending asset ID."""
    order_by = [desc_nulls_first("total_loss_bbl"), asc_nulls_last("asset_id")]
    return ranking.top_n_rows(loss_by_asset(gold), order_by, limit)
