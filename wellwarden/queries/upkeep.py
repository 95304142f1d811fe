"""Table maintenance queries: replays, merges, incremental refreshes, revisions, backfills and compaction."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wellwarden import schemas
from wellwarden.analytics import restatements
from wellwarden.operators import journals, kpis
from wellwarden.plans import bronze, gold, silver
from wellwarden.queries import layers_sql
from wellwarden.queries.inputs import Inputs
from wellwarden.queries.layers_sql import (
    GOLD_SQL,
    SILVER_SQL,
    STORED_KPIS_SQL,
    TOPIC_SILVER_SQL,
)
from wellwarden.queries.staging import StagingLake
from wellwarden.sources import layers
from wellwarden.sources.scratch import materialize
from wellwarden.streaming import ingest

BACKFILL_FIRST = date(2025, 4, 10)
BACKFILL_LAST = date(2025, 4, 20)
PUBLISHED_AT = datetime(2025, 4, 17, tzinfo=UTC)

_REVISED_METRICS = ["downtime_minutes", "repair_count", "failure_count"]


def rebuild_silver_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the streaming silver table from bronze in batch, keeping the first message for each key."""
    lake = StagingLake(spark, data_dir)
    layers.bronze(spark, lake.bronze).replace(lake.data.bronze())
    return silver.rebuild_from_bronze(spark, lake.bronze, lake.silver)


REBUILD_SILVER_FROM_BRONZE_SQL = f"""
    SELECT * EXCLUDE (broker_ts) FROM ({layers_sql.cleaned_sql(layers_sql.PARSED_TOPIC_SQL, "message_seq")})"""


def merge_feeds_into_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's new keys into batch silver, so a reading present in both feeds is stored once."""
    lake = StagingLake(spark, data_dir)
    lake.store_silver()
    return silver.merge_into_silver(lake.data.topic_silver(), lake.silver).drop(
        "event_date"
    )


MERGE_FEEDS_INTO_SILVER_SQL = f"""
    SELECT * FROM (
        SELECT *, 'file' AS source FROM ({SILVER_SQL}) UNION ALL SELECT *, 'topic' FROM ({TOPIC_SILVER_SQL}))
    QUALIFY source = min(source) OVER (PARTITION BY asset_id, event_ts)"""

_MERGED_GOLD_SQL = layers_sql.gold_sql(MERGE_FEEDS_INTO_SILVER_SQL)


def refresh_gold_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh gold with the topic's readings and label each row as inserted, updated or kept."""
    lake = StagingLake(spark, data_dir)
    lake.store_silver()
    table = lake.store_gold()
    inputs = lake.data
    changes_df = gold.refresh_gold(
        inputs.topic_silver(),
        inputs.orders(),
        inputs.failure_log(),
        lake.silver,
        lake.gold,
    )
    return (
        table.read()
        .join(changes_df, schemas.KPI_KEY, "left")
        .fillna({"change": "kept"})
    )


REFRESH_GOLD_INCREMENTAL_SQL = f"""
    SELECT * FROM ({_MERGED_GOLD_SQL}) JOIN (
        SELECT asset_id, CAST(event_ts AS DATE) AS event_date,
               CASE WHEN max(source) = 'file' THEN 'kept' WHEN min(source) = 'file' THEN 'updated'
                    ELSE 'inserted' END AS change
        FROM ({MERGE_FEEDS_INTO_SILVER_SQL}) GROUP BY ALL) USING (asset_id, event_date)"""


def revise_gold_downtime(
    spark: SparkSession, data_dir: str, *, published_at: datetime = PUBLISHED_AT
) -> DataFrame:
    """Apply changes recorded since ``published_at`` to gold and return it with the previously published metrics."""
    lake = StagingLake(spark, data_dir)
    lake.store_silver()
    order_cdc_df = lake.data.order_changes()
    failure_cdc_df = lake.data.failure_changes()
    snapshots = journals.orders(order_cdc_df).states(published_at), journals.failures(
        failure_cdc_df
    ).states(published_at)
    table = gold.store_gold(
        layers.read_silver(spark, lake.silver), *snapshots, lake.gold
    )
    previous_metrics = (
        col(name).alias(f"previous_{name}") for name in _REVISED_METRICS
    )
    published_df = materialize(table.read().select(*schemas.KPI_KEY, *previous_metrics))
    gold.apply_changes(
        order_cdc_df, failure_cdc_df, published_at, lake.silver, lake.gold
    )
    return table.read().join(published_df, schemas.KPI_KEY)


_CHANGELOG_KEYS = {"work_order_changes": "order_key", "failure_changes": "failure_key"}


def _gold_as_of_sql(cutoff: str) -> str:
    snapshot_queries = (
        f"""FROM ({layers_sql.changes_sql(changelog)}) WHERE recorded_ts < TIMESTAMP '{cutoff}'
            QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY recorded_ts DESC, change_seq DESC) = 1
                AND deleted IS NOT TRUE"""
        for changelog, key in _CHANGELOG_KEYS.items()
    )
    return layers_sql.gold_sql(SILVER_SQL, *snapshot_queries)


REVISE_GOLD_DOWNTIME_SQL = f"""
    SELECT revised.*, {", ".join(f"published.{name} AS previous_{name}" for name in _REVISED_METRICS)}
    FROM ({_gold_as_of_sql("infinity")}) revised
    JOIN ({_gold_as_of_sql("2025-04-17")}) published USING (asset_id, event_date)"""


def gold_restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time history of each asset-day's downtime, repairs, failures and production loss."""
    inputs = Inputs(spark, data_dir)
    orders = journals.orders(inputs.order_changes())
    failures = journals.failures(inputs.failure_changes())
    return restatements.restatement_history(inputs.silver(), orders, failures)


def _validity_intervals_sql(changelog: str) -> str:
    return f"""
        SELECT *, CAST(recorded_ts AS DATE) AS since,
               lead(since) OVER (PARTITION BY {_CHANGELOG_KEYS[changelog]} ORDER BY recorded_ts, change_seq) AS until
        FROM ({layers_sql.changes_sql(changelog)}) QUALIFY deleted IS NOT TRUE"""


GOLD_RESTATEMENT_HISTORY_SQL = f"""
    WITH records AS MATERIALIZED (
        SELECT asset_id, event_date, event_date AS since, NULL AS until, 1 AS reported, avg_prod_rate
        FROM ({layers_sql.telemetry_days_sql(SILVER_SQL)})
        UNION ALL BY NAME
        SELECT asset_id, CAST(start_ts AS DATE) AS event_date, since, until, downtime_minutes, work_order_id
        FROM ({layers_sql.typed_orders_sql(_validity_intervals_sql("work_order_changes"))})
        UNION ALL BY NAME
        SELECT asset_id, CAST(failure_ts AS DATE) AS event_date, since, until, failure_key
        FROM ({layers_sql.typed_failures_sql(_validity_intervals_sql("failure_changes"))})),
    days AS (
        SELECT DISTINCT asset_id, event_date, greatest(unnest([since, until]), event_date) AS known_from FROM records),
    known AS (
        SELECT asset_id, event_date, known_from, coalesce(sum(downtime_minutes), 0) AS downtime_minutes,
               count(work_order_id) AS repair_count, count(failure_key) AS failure_count,
               max(avg_prod_rate) AS avg_prod_rate
        FROM days JOIN records USING (asset_id, event_date)
        WHERE since <= known_from AND (until IS NULL OR known_from < until)
        GROUP BY ALL HAVING count(reported) > 0),
    restated AS (
        FROM known WINDOW so_far AS (PARTITION BY asset_id, event_date ORDER BY known_from)
        QUALIFY known_from = event_date OR abs(downtime_minutes - lag(downtime_minutes) OVER so_far) > 1e-6
             OR repair_count <> lag(repair_count) OVER so_far OR failure_count <> lag(failure_count) OVER so_far)
    SELECT asset_id, event_date, known_from,
           lead(known_from) OVER (PARTITION BY asset_id, event_date ORDER BY known_from) AS known_until,
           downtime_minutes, repair_count, failure_count,
           {layers_sql.AVAILABILITY_SQL} AS availability_pct, {layers_sql.LOSS_SQL} AS production_loss_bbl
    FROM restated"""


def backfill_gold_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = BACKFILL_FIRST,
    end: date = BACKFILL_LAST,
) -> DataFrame:
    """Backfill a date range from both feeds and return the full KPI history (archive and gold)."""
    lake = StagingLake(spark, data_dir)
    inputs = lake.data
    history_table = layers.gold(spark, lake.gold)
    lake.store_silver()
    orders_df = inputs.orders()
    failures_df = inputs.failure_log()
    file_kpis_df = kpis.kpis_by_asset_day(
        layers.read_silver(spark, lake.silver), orders_df, failures_df
    )
    history_table.replace(inputs.stored_kpis().unionByName(file_kpis_df))

    silver.merge_into_silver(inputs.topic_silver(), lake.silver)
    gold.backfill_gold(orders_df, failures_df, lake.silver, lake.gold, start, end)
    in_range = col("event_date").between(start, end)
    return history_table.read().withColumn("backfilled", coalesce(in_range, lit(False)))


_IN_BACKFILL_SQL = f"event_date BETWEEN '{BACKFILL_FIRST}' AND '{BACKFILL_LAST}'"

BACKFILL_GOLD_RANGE_SQL = f"""
    SELECT *, true AS backfilled FROM ({_MERGED_GOLD_SQL}) WHERE {_IN_BACKFILL_SQL}
    UNION ALL
    SELECT *, false FROM (FROM ({STORED_KPIS_SQL}) UNION ALL FROM ({GOLD_SQL}))
    WHERE ({_IN_BACKFILL_SQL}) IS NOT TRUE"""


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact streamed bronze by arrival date and return each day's sequence range and row, asset and file counts."""
    lake = StagingLake(spark, data_dir)
    with lake.job() as job:
        ingest.write_bronze(job, lake.topic(), lake.bronze)
    return bronze.compact_bronze(spark, lake.bronze, lake.output)


# The file count depends on the target file size, so this query covers only the other ``compact_bronze`` columns.
BRONZE_BY_ARRIVAL_DAY_SQL = f"""
    SELECT CAST(broker_ts AS DATE) AS arrival_date, count(*) AS row_count, min(message_seq) AS first_seq,
           max(message_seq) AS last_seq, count(DISTINCT asset_id) AS assets
    FROM ({layers_sql.BRONZE_SQL}) GROUP BY ALL"""
