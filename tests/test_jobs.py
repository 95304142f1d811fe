"""Test that batch jobs leave unaffected data untouched and produce the same tables when rerun after a crash."""

import json
import uuid
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, day, lit, octet_length, sha2

from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    collect_rows,
)
from tests.made_up import (
    FAILURES_SCHEMA,
    ORDERS_SCHEMA,
    Stopped,
    at,
    inject_crash_once,
    table,
)
from wellwarden import schemas
from wellwarden.plans import bronze, gold, publishing, silver
from wellwarden.queries import ingestion, quality, staging, upkeep
from wellwarden.sources import layers, raw_files, storage
from wellwarden.sources.serving import CatalogTable
from wellwarden.sources.tables import PartitionedTable

NOW = at("28")


def readings(spark, *rows):
    """Build a DataFrame of silver readings from (asset, timestamp, rate) tuples."""
    return table(
        spark,
        schemas.SILVER,
        [(asset, ts, 0.0, None, None, rate) for asset, ts, rate in rows],
    )


def select_losses(kpis):
    return kpis.select(
        "asset_id", day("event_date"), "total_events", "production_loss_bbl"
    )


@pytest.fixture
def downtime(spark):
    orders = [
        ("J1", "P", at("21 08:00"), None, None, 60.0),
        ("J2", "P", at("23 08:00"), None, None, 30.0),
    ]
    return table(spark, ORDERS_SCHEMA, orders), table(spark, FAILURES_SCHEMA, [])


@pytest.fixture
def lake(spark, tmp_path, downtime):
    """Write the initial silver and gold tables and return their paths."""
    silver_df = readings(
        spark,
        ("P", at("21"), 10.0),
        ("Q", at("21"), 10.0),
        ("P", at("22"), 10.0),
        (None, None, 10.0),
    )
    silver.store_silver(silver_df, str(tmp_path / "silver"))
    gold.store_gold(silver_df, *downtime, str(tmp_path / "gold"))
    return str(tmp_path / "silver"), str(tmp_path / "gold")


@pytest.fixture
def arrivals(spark):
    """Return two duplicates of existing keys, one late-arriving reading and one reading for a new date."""
    return readings(
        spark,
        ("Q", at("21"), 99.0),
        (None, None, 99.0),
        ("P", at("21 01:00"), 30.0),
        ("P", at("23"), 8.0),
    )


def test_batch_and_streaming_feeds_are_rebuilt_independently(spark, lake, tmp_path):
    silver_path = lake[0]
    bronze_path = str(tmp_path / "bronze")
    batch_files = list_data_files(f"{silver_path}/batch")
    layers.bronze(spark, bronze_path).add(
        table(spark, schemas.BRONZE, [(1, NOW, "T", "2025-04-21 00:00:00")]), "part"
    )
    silver.rebuild_from_bronze(spark, bronze_path, silver_path)
    assert list_data_files(f"{silver_path}/batch") == batch_files

    silver.store_silver(readings(spark, ("R", at("24"), 1.0)), silver_path)
    assert_rows_equal(
        layers.read_silver(spark, silver_path).select("asset_id"), [("R",), ("T",)]
    )


def test_invalid_target_path_does_not_overwrite_data(
    spark, lake, arrivals, downtime, tmp_path
):
    files_before = list_data_files(tmp_path)
    for target in (tmp_path, min(files_before)):
        with pytest.raises(ValueError, match="will not be overwritten"):
            gold.store_gold(arrivals, *downtime, str(target))
    with pytest.raises(ValueError, match="must be apart"):
        gold.build_gold(
            spark, lake[0], "orders", "failures", lake[1], sample_path=lake[1]
        )
    assert list_data_files(tmp_path) == files_before


def test_merge_into_silver_is_idempotent(lake, arrivals):
    expected = [("P", "file", 10.0)] * 2 + [("Q", "file", 10.0), (None, "file", 10.0)]
    expected += [("P", "topic", 30.0), ("P", "topic", 8.0)]
    for _ in range(2):
        merged = silver.merge_into_silver(arrivals, lake[0])
        assert_rows_equal(
            merged.select("asset_id", "source", "production_rate_bbl_hr"), expected
        )


EXPECTED_REFRESHED_LOSSES = [
    ("P", 21, 2, 20.0),
    ("Q", 21, 1, 0.0),
    ("P", 22, 1, 0.0),
    ("P", 23, 1, 4.0),
]


def test_refresh_upserts_only_asset_days_with_new_readings(
    spark, lake, arrivals, downtime
):
    files_before = list_data_files(f"{lake[1]}/event_date=2025-04-22")
    changes = gold.refresh_gold(arrivals, *downtime, *lake)
    assert_rows_equal(
        changes,
        [("P", date(2025, 4, 21), "updated"), ("P", date(2025, 4, 23), "inserted")],
    )
    assert_rows_equal(
        select_losses(layers.gold(spark, lake[1]).read()), EXPECTED_REFRESHED_LOSSES
    )
    assert list_data_files(f"{lake[1]}/event_date=2025-04-22") == files_before
    assert gold.refresh_gold(arrivals, *downtime, *lake).isEmpty()


def test_refresh_recovers_from_crash_between_gold_and_silver_writes(
    spark, lake, arrivals, downtime, monkeypatch
):
    inject_crash_once(monkeypatch, PartitionedTable, "append")
    with pytest.raises(Stopped):
        gold.refresh_gold(arrivals, *downtime, *lake)
    gold.refresh_gold(arrivals, *downtime, *lake)
    assert_rows_equal(
        select_losses(layers.gold(spark, lake[1]).read()), EXPECTED_REFRESHED_LOSSES
    )
    assert layers.read_silver(spark, lake[0]).count() == 6


@pytest.mark.parametrize("streamed_too", [False, True])
def test_refresh_with_streamed_silver_matches_full_rebuild(
    spark, lake, downtime, streamed_too
):
    streamed = [("P", at("21 01:00"), 40.0), ("P", at("21 02:00"), 40.0)]
    silver.store_streamed_silver(readings(spark, *streamed), lake[0])
    gold.store_gold(layers.read_silver(spark, lake[0]), *downtime, lake[1])
    incoming_df = readings(spark, *streamed, ("P", at("21 03:00"), 30.0))
    if streamed_too:
        silver.store_streamed_silver(incoming_df, lake[0])
    gold.refresh_gold(incoming_df, *downtime, *lake)
    assert_rows_equal(
        select_losses(layers.gold(spark, lake[1]).read()),
        [("P", 21, 4, 30.0), ("Q", 21, 1, 0.0), ("P", 22, 1, 0.0)],
    )
    assert layers.read_silver(spark, lake[0]).count() == 7


def test_single_day_jobs_prune_other_silver_partitions(spark, lake, downtime):
    silver.store_streamed_silver(
        readings(spark, ("S", at("21"), 1.0), ("S", at("22"), 1.0)), lake[0]
    )
    for file in list_data_files(lake[0]):
        if file.parent.name != "event_date=2025-04-21":
            file.write_bytes(b"corrupted for the test")

    silver.merge_into_silver(readings(spark, ("P", at("21 01:00"), 20.0)), lake[0])
    gold.refresh_gold(readings(spark, ("P", at("21 02:00"), 30.0)), *downtime, *lake)
    gold.backfill_gold(*downtime, *lake, date(2025, 4, 21), date(2025, 4, 21))
    expected = [
        ("P", 21, 3, 20.0),
        ("Q", 21, 1, 0.0),
        ("S", 21, 1, 0.0),
        ("P", 22, 1, 0.0),
    ]
    assert_rows_equal(select_losses(layers.gold(spark, lake[1]).read()), expected)


def test_cdc_changes_are_applied_exactly_once_after_crash(spark, lake, monkeypatch):
    versions = [(1, at("21"), 7, None, "J1", "P"), (2, at("25"), 7, None, "J1", "Q")]
    order_changes = table(
        spark,
        schemas.ORDER_CHANGES,
        [(*row, "2025-04-21 08:00:00", None, None, 60.0) for row in versions],
    )
    change_logs = order_changes, table(spark, schemas.FAILURE_CHANGES, [])
    files_before = list_data_files(f"{lake[1]}/event_date=2025-04-22")
    inject_crash_once(
        monkeypatch,
        storage,
        "write_note",
        lambda _, path, text: path.endswith("applied"),
    )
    with pytest.raises(Stopped):
        gold.apply_changes(*change_logs, at("25"), *lake)
    assert gold.apply_changes(*change_logs, at("25"), *lake).count() == 2
    assert_rows_equal(
        select_losses(layers.gold(spark, lake[1]).read()),
        [("P", 21, 1, 0.0), ("Q", 21, 1, 10.0), ("P", 22, 1, 0.0)],
    )
    assert list_data_files(f"{lake[1]}/event_date=2025-04-22") == files_before


def test_updated_orders_and_late_failures_revise_only_affected_asset_days(spark, lake):
    gold_table = layers.gold(spark, lake[1])
    archived_row = ("P", date(2025, 4, 1), 0.0, 45.0, 45.0, 96.88, 7.5, 1, 0, 24)
    gold_table.upsert(table(spark, schemas.GOLD, [archived_row]), schemas.KPI_KEY)
    files_before = list_data_files(f"{lake[1]}/event_date=2025-04-22")

    reassigned_orders = table(
        spark, ORDERS_SCHEMA, [("J1", "Q", at("21 08:00"), None, None, 120.0)]
    )
    failures = table(
        spark, FAILURES_SCHEMA, [("Q", at("21 07:00")), ("silent", at("21 07:00"))]
    )
    revised = gold.revise_gold(reassigned_orders, failures, *lake)
    assert_rows_equal(
        revised.select("asset_id", "downtime_minutes", "mtbf_minutes"),
        [("P", 0.0, 0.0), ("Q", 120.0, 1320.0)],
    )
    assert_rows_equal(
        select_losses(gold_table.read()),
        [("P", 1, 24, 7.5), ("P", 21, 1, 0.0), ("Q", 21, 1, 20.0), ("P", 22, 1, 0.0)],
    )
    assert list_data_files(f"{lake[1]}/event_date=2025-04-22") == files_before
    assert gold.revise_gold(reassigned_orders, failures, *lake).isEmpty()


def test_backfill_overwrites_only_partitions_in_date_range(
    spark, lake, arrivals, downtime
):
    files_before = list_data_files(f"{lake[1]}/event_date=2025-04-21")
    silver.store_silver(arrivals, lake[0])
    gold.backfill_gold(*downtime, *lake, date(2025, 4, 22), date(2025, 4, 24))
    expected = [("P", 21, 1, 10.0), ("Q", 21, 1, 0.0), ("P", 23, 1, 4.0)]
    assert_rows_equal(select_losses(layers.gold(spark, lake[1]).read()), expected)
    assert list_data_files(f"{lake[1]}/event_date=2025-04-21") == files_before
    with pytest.raises(ValueError, match="reversed"):
        gold.backfill_gold(*downtime, *lake, date(2025, 4, 24), date(2025, 4, 22))


def test_compaction_preserves_all_messages_in_one_file_per_day(spark, awkward):
    daily_stats = upkeep.compact_bronze(spark, awkward)
    assert_matches_sql(
        daily_stats.drop("file_count"), upkeep.BRONZE_BY_ARRIVAL_DAY_SQL, awkward
    )
    assert set(collect_rows(daily_stats.select("file_count"))) == {(1,)}


def test_compaction_splits_partition_exceeding_target_file_size(spark, tmp_path):
    padding = sha2(col("id").cast("string"), 512)
    messages = spark.range(40_000).select(
        col("id").alias("message_seq"), lit(NOW).alias("broker_ts"), padding
    )
    bronze_df = messages.toDF(*schemas.BRONZE.names[:3]).unionByName(
        table(spark, schemas.BRONZE, []), True
    )
    layers.bronze(spark, str(tmp_path / "bronze")).add(bronze_df, "part")
    stats = bronze.compact_bronze(
        spark, str(tmp_path / "bronze"), str(tmp_path / "compacted"), target_file_mb=1
    ).first()
    assert stats.row_count == 40_000 and stats.file_count > 1
    with pytest.raises(ValueError, match="must be apart"):
        bronze.compact_bronze(spark, str(tmp_path / "bronze"), str(tmp_path))


@pytest.fixture
def deployment(tmp_path):
    """Create a deployment with synthetic raw files in which three of four readings fail the quality gate."""
    keys = [
        ("P", "2025-04-21T00:00:00Z"),
        (None, "2025-04-21T00:00:00Z"),
        ("P", "soon"),
        ("P", "1970-01-02T00:00:00Z"),
    ]
    (tmp_path / "feed").write_text(
        "\n".join(json.dumps(dict(zip(schemas.READING_KEY, key))) for key in keys)
    )
    (tmp_path / "orders").write_text(",".join(schemas.WORK_ORDERS.names))
    (tmp_path / "failures").write_text("[]")
    return publishing.Deployment(
        *(
            str(tmp_path / name)
            for name in ("feed", "orders", "failures", "silver", "gold")
        )
    )


@pytest.fixture
def served(spark, tmp_path):
    serving_table = CatalogTable(
        spark, f"kpis_{uuid.uuid4().hex}", str(tmp_path / "served")
    )
    serving_table.replace(table(spark, schemas.GOLD, [("earlier",)]))
    return serving_table


def test_blocked_deployment_writes_layers_but_not_serving_table(deployment, served):
    files_before = list_data_files(served.location)
    result = publishing.publish(deployment, served, NOW)
    failed_rules = [
        "expect_silver_asset",
        "expect_silver_epoch",
        "silver_asset",
        "silver_time",
    ]
    assert (
        result == publishing.DeploymentResult(failed_rules, silver_rows=4, gold_rows=2)
        and not result.published
    )
    assert list_data_files(served.location) == files_before


def test_publish_with_quarantine_succeeds_after_crash(
    spark, deployment, served, tmp_path, monkeypatch
):
    deployment = replace(deployment, quarantine=str(tmp_path / "quarantine"))
    inject_crash_once(monkeypatch, publishing, "run_gate")
    with pytest.raises(Stopped):
        publishing.publish(deployment, served, NOW)
    assert_rows_equal(served.read().select("asset_id"), [("earlier",)])

    assert publishing.publish(deployment, served, NOW) == publishing.DeploymentResult(
        [], silver_rows=1, gold_rows=1
    )
    assert_rows_equal(select_losses(served.read()), [("P", 21, 1, 0.0)])
    reasons = spark.read.parquet(deployment.quarantine).select("asset_id", "reason")
    assert_rows_equal(
        reasons, [(None, "no_asset"), ("P", "bad_time"), ("P", "out_of_range")]
    )


@pytest.fixture
def staged(tmp_path, monkeypatch):
    """Return the staging directory where a query writes its inputs and layers."""
    monkeypatch.setattr(staging, "scratch_folder", lambda _: str(tmp_path))
    return str(tmp_path)


def assert_feed_is_complete_and_compact(spark, staging_dir, data_dir):
    feed_path = f"{staging_dir}/raw/telemetry"
    line_count, text_bytes = (
        spark.read.text(feed_path).agg(count("*"), F.sum(octet_length("value"))).first()
    )
    assert (
        line_count
        == spark.read.parquet(f"{data_dir}/telemetry_readings.parquet").count()
    )
    assert 3 * storage.size_in_bytes(spark, feed_path) < text_bytes


def test_deployment_from_compressed_feed_matches_reference_sql(spark, awkward, staged):
    assert_matches_sql(
        quality.publish_if_valid(spark, awkward), quality.PUBLISH_IF_VALID_SQL, awkward
    )
    assert_feed_is_complete_and_compact(spark, staged, awkward)


def test_silver_deduplication_keeps_first_record_across_compressed_files(
    spark, awkward, staged, monkeypatch
):
    monkeypatch.setattr(raw_files, "_READINGS_PER_FILE", 100, raising=False)
    assert_matches_sql(
        ingestion.build_silver(spark, awkward), ingestion.BUILD_SILVER_SQL, awkward
    )
    assert len(storage.glob(spark, f"{staged}/raw/telemetry/part-*")) > 1
    assert_feed_is_complete_and_compact(spark, staged, awkward)
