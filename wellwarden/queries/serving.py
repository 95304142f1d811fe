"""KPI serving queries: serving table loads, pagination, summaries and rankings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnotnull, lit

from wellwarden import schemas
from wellwarden.analytics import trends
from wellwarden.operators import paging, reports
from wellwarden.plans import publishing
from wellwarden.queries.inputs import Inputs
from wellwarden.queries.layers_sql import STORED_KPIS_SQL, round2_sql
from wellwarden.queries.staging import StagingLake
from wellwarden.sources import layers
from wellwarden.sources.serving import CatalogTable

REPORT_START = date(2025, 1, 1)
REPORT_END = date(2025, 1, 31)


def _order_sql(null_order: str, columns: list[str] = schemas.GOLD.names) -> str:
    tiebreakers = ", ".join(
        f"k.{name} NULLS LAST" for name in columns if name != "event_date"
    )
    return f"ORDER BY k.event_date DESC NULLS {null_order}, {tiebreakers}"


def _dashboard_table_sql(kpis_sql: str) -> str:
    return f"SELECT row_number() OVER ({_order_sql('LAST')}) AS position, * FROM ({kpis_sql}) k"


def _headline_sql(kpis_sql: str) -> str:
    return f"""
        SELECT count(*) AS row_count, {round2_sql("coalesce(sum(production_loss_bbl), 0)")} AS total_loss_bbl,
               {round2_sql("avg(availability_pct)")} AS avg_availability_pct
        FROM ({kpis_sql}) HAVING count(*) > 0"""


_DASHBOARD_PAGE_SQL = f"FROM ({STORED_KPIS_SQL}) k {_order_sql('FIRST')} LIMIT 2000"


def _with_source(source: str | None, df: DataFrame) -> DataFrame:
    return df.select(lit(source).cast("string").alias("source"), "*")


def normalize_gold_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the KPI archive's string columns to date and numeric types."""
    return Inputs(spark, data_dir).stored_kpis()


NORMALIZE_GOLD_TYPES_SQL = STORED_KPIS_SQL


def read_gold_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the KPI archive by path with the standard KPI reader, regardless of its stored column types."""
    return layers.read_kpis(spark, Inputs(spark, data_dir).path("kpi_archive"))


READ_GOLD_PARQUET_SQL = STORED_KPIS_SQL


def load_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the serving table with the typed KPI archive. No quality checks gate the load."""
    lake = StagingLake(spark, data_dir)
    table = lake.serving_table()
    publishing.load_serving_table(lake.data.path("kpi_archive"), table)
    return table.read()


LOAD_SERVING_TABLE_SQL = STORED_KPIS_SQL


def filter_by_asset(
    spark: SparkSession, data_dir: str, *, asset_id: str | None = None
) -> DataFrame:
    """Return the stored KPIs for one asset, defaulting to the asset with the highest production loss."""
    kpis_df = Inputs(spark, data_dir).stored_kpis()
    if asset_id is not None:
        return reports.filter_by_asset(kpis_df, asset_id)
    valid_df = kpis_df.filter(
        (col("asset_id") != "") & isnotnull("production_loss_bbl")
    )
    return kpis_df.join(
        broadcast(reports.top_loss_assets(valid_df, 1)), "asset_id", "left_semi"
    )


FILTER_BY_ASSET_SQL = f"""
    WITH kpis AS MATERIALIZED ({STORED_KPIS_SQL})
    SELECT * FROM kpis WHERE asset_id = (
        SELECT asset_id FROM kpis WHERE asset_id <> '' AND production_loss_bbl IS NOT NULL GROUP BY asset_id
        ORDER BY sum(round_even(production_loss_bbl * 100, 0)) DESC, asset_id LIMIT 1)"""


def filter_by_date_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = REPORT_START,
    end: date = REPORT_END,
) -> DataFrame:
    """Return the stored KPIs within an inclusive date range."""
    return reports.filter_by_date_range(
        Inputs(spark, data_dir).stored_kpis(), start, end
    )


FILTER_BY_DATE_RANGE_SQL = f"""
    SELECT * FROM ({STORED_KPIS_SQL}) WHERE event_date BETWEEN '{REPORT_START}' AND '{REPORT_END}'"""


def kpi_page(
    spark: SparkSession,
    data_dir: str,
    *,
    asset_id: str | None = None,
    start: date | None = REPORT_START,
    end: date | None = REPORT_END,
    limit: int = reports.DEFAULT_PAGE_ROWS,
    table: str | None = None,
) -> DataFrame:
    """Return a page of the stored KPIs or a serving table, newest first, with optional asset and date filters."""
    kpis_df = (
        Inputs(spark, data_dir).stored_kpis()
        if table is None
        else CatalogTable(spark, table).read()
    )
    return reports.kpi_page(kpis_df, asset_id, start, end, limit)


KPI_PAGE_SQL = f"""
    SELECT CAST(row_number() OVER ({_order_sql("FIRST")}) AS INT) AS position, *
    FROM ({FILTER_BY_DATE_RANGE_SQL}) k QUALIFY position <= 100"""


def kpi_page_requests(
    spark: SparkSession, data_dir: str, *, rejected_path: str | None = None
) -> DataFrame:
    """Return the page for each logged request, writing rejected requests to a separate table."""
    lake = StagingLake(spark, data_dir)
    inputs = lake.data
    return publishing.process_request_log(
        inputs.kpi_requests(), inputs.stored_kpis(), rejected_path or lake.output
    )


KPI_PAGE_REQUESTS_SQL = f"""
    SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id {_order_sql("FIRST")}) AS INT) AS position, k.*
    FROM kpi_requests r JOIN ({STORED_KPIS_SQL}) k
      ON (coalesce(r.asset_id, '') = '' OR k.asset_id = r.asset_id)
     AND (start_date IS NULL OR event_date >= start_date) AND (end_date IS NULL OR event_date <= end_date)
    WHERE coalesce(row_limit, 100) BETWEEN 1 AND 5000
    QUALIFY position <= coalesce(row_limit, 100)"""


def rejected_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged requests rejected for an out-of-range row limit."""
    return paging.rejected_requests(Inputs(spark, data_dir).kpi_requests())


REJECTED_PAGE_REQUESTS_SQL = (
    "SELECT * FROM kpi_requests WHERE row_limit NOT BETWEEN 1 AND 5000"
)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total production loss, mean availability and total downtime across all stored KPIs."""
    return reports.kpi_summary(Inputs(spark, data_dir).stored_kpis())


KPI_SUMMARY_SQL = f"""
    SELECT {round2_sql("coalesce(sum(production_loss_bbl), 0)")} AS total_production_loss_bbl,
           {round2_sql("coalesce(avg(availability_pct), 0)")} AS avg_availability_pct,
           {round2_sql("coalesce(sum(downtime_minutes), 0)")} AS total_downtime_minutes
    FROM ({STORED_KPIS_SQL})"""


def export_kpi_responses(
    spark: SparkSession, data_dir: str, *, path: str | None = None
) -> DataFrame:
    """Export each logged request's page and the KPI summary as JSON documents."""
    lake = StagingLake(spark, data_dir)
    return publishing.export_responses(
        lake.data.kpi_requests(), lake.data.stored_kpis(), path or lake.output
    )


def kpi_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five KPI measures for every stored asset-day, numbered newest first."""
    return reports.kpi_view(Inputs(spark, data_dir).stored_kpis())


KPI_VIEW_SQL = f"""
    SELECT row_number() OVER ({_order_sql("FIRST", schemas.KPI_KEY + schemas.KPI_MEASURES)}) AS position,
           * EXCLUDE ({", ".join(schemas.KPI_COUNTS)})
    FROM ({STORED_KPIS_SQL}) k"""


def kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored KPI rows and columns, numbered newest first with null dates last."""
    return reports.kpi_table(Inputs(spark, data_dir).stored_kpis())


KPI_TABLE_SQL = _dashboard_table_sql(STORED_KPIS_SQL)


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total production loss and mean availability over the page the dashboard fetches."""
    return reports.headline_metrics(
        reports.dashboard_page(Inputs(spark, data_dir).stored_kpis())
    )


HEADLINE_METRICS_SQL = _headline_sql(_DASHBOARD_PAGE_SQL)


def dashboard_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline metrics for both the served page and the full-table fallback."""
    kpis_df = Inputs(spark, data_dir).stored_kpis()
    serving_df = _with_source(
        "serving", reports.headline_metrics(reports.dashboard_page(kpis_df))
    )
    return serving_df.unionByName(
        _with_source("fallback", reports.headline_metrics(kpis_df))
    )


DASHBOARD_HEADLINE_SQL = f"""
    SELECT 'serving' AS source, * FROM ({HEADLINE_METRICS_SQL})
    UNION ALL SELECT 'fallback', * FROM ({_headline_sql(STORED_KPIS_SQL)})"""


def read_gold_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored KPIs that the dashboard falls back to when the serving table is unavailable."""
    lake = StagingLake(spark, data_dir)
    return _with_source(
        *publishing.fetch_dashboard(lake.serving_table(), lake.data.path("kpi_archive"))
    )


READ_GOLD_FALLBACK_SQL = f"SELECT 'fallback' AS source, * FROM ({STORED_KPIS_SQL})"


def dashboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard table from both a loaded serving table and the gold fallback."""
    lake = StagingLake(spark, data_dir)
    loaded_table = lake.serving_table()
    missing_table = lake.serving_table()
    kpis_df = lake.data.stored_kpis()
    lake.prepare(
        lambda: kpis_df.write.parquet(lake.gold), lambda: loaded_table.replace(kpis_df)
    )

    def format_table(source: str | None, df: DataFrame) -> DataFrame:
        return _with_source(source, reports.kpi_table(df))

    serving_df, fallback_df = lake.prepare(
        lambda: format_table(*publishing.fetch_dashboard(loaded_table, lake.gold)),
        lambda: format_table(*publishing.fetch_dashboard(missing_table, lake.gold)),
    )
    return serving_df.unionByName(fallback_df)


DASHBOARD_TABLE_SQL = f"""
    SELECT 'serving' AS source, * FROM ({_dashboard_table_sql(_DASHBOARD_PAGE_SQL)})
    UNION ALL SELECT 'fallback', * FROM ({KPI_TABLE_SQL})"""


def asset_loss_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all assets by production loss, with the cumulative share of total loss for Pareto analysis."""
    return trends.loss_pareto(Inputs(spark, data_dir).stored_kpis())


ASSET_LOSS_PARETO_SQL = f"""
    SELECT row_number() OVER worst_first AS position, *,
           sum(total_loss_bbl) OVER worst_first / nullif(round(sum(total_loss_bbl) OVER (), 2), 0) AS cumulative_share
    FROM (SELECT asset_id, {round2_sql("coalesce(sum(production_loss_bbl), 0)")} AS total_loss_bbl,
                 avg(availability_pct) AS avg_availability_pct
          FROM ({STORED_KPIS_SQL}) GROUP BY asset_id)
    WINDOW worst_first AS (ORDER BY total_loss_bbl DESC, asset_id NULLS LAST)"""


def weekly_worst_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten assets by production loss, with their rank in the previous week."""
    return trends.weekly_worst_assets(Inputs(spark, data_dir).stored_kpis())


WEEKLY_WORST_ASSETS_SQL = f"""
    WITH weekly AS (
        SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, asset_id,
               {round2_sql("coalesce(sum(production_loss_bbl), 0)")} AS loss_bbl
        FROM ({STORED_KPIS_SQL}) WHERE asset_id IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL),
    places AS (
        SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY loss_bbl DESC, asset_id) AS INT) AS position
        FROM weekly)
    SELECT p.week_start, p.position, p.asset_id, p.loss_bbl, earlier.position AS previous_position
    FROM places p LEFT JOIN places earlier ON earlier.asset_id = p.asset_id AND earlier.week_start = p.week_start - 7
    WHERE p.position <= 10"""


def availability_breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which an asset's availability was below 90%."""
    return trends.breach_streaks(Inputs(spark, data_dir).stored_kpis())


AVAILABILITY_BREACH_STREAKS_SQL = f"""
    WITH breaches AS (
        SELECT asset_id, event_date, min(availability_pct) AS lowest FROM ({STORED_KPIS_SQL})
        WHERE asset_id IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL HAVING lowest < 90),
    starts AS (
        SELECT asset_id, event_date AS first_date FROM breaches EXCEPT SELECT asset_id, event_date + 1 FROM breaches)
    SELECT b.asset_id, first_date, max(event_date) AS last_date, count(*) AS streak_days,
           min(lowest) AS lowest_availability_pct
    FROM breaches b ASOF JOIN starts s ON s.asset_id = b.asset_id AND event_date >= first_date
    GROUP BY b.asset_id, first_date"""
