"""Tests that the task count scales with input size while the data per task stays bounded."""

import math
import re

import pytest

from tests.comparison import assert_matches_sql, get_query_plan
from wellwarden import queries
from wellwarden.operators import quality
from wellwarden.plans import publishing, silver
from wellwarden.queries import ingestion
from wellwarden.queries.inputs import NOW
from wellwarden.queries.staging import StagingLake
from wellwarden.session import get_shuffle_partitions
from wellwarden.sources import sizing, storage

TASK_BYTES = 32 * 2**10


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the bytes per task so that a small dataset needs more tasks than the session has shuffle partitions."""
    monkeypatch.setattr(sizing, "_BYTES_PER_TASK", TASK_BYTES)


@pytest.fixture
def counting_tasks(tiny_tasks, monkeypatch):
    """Record the scan and shuffle partition counts each time quality rules are evaluated on readings."""
    original_evaluate = quality.evaluate
    partition_counts = []

    def spy_evaluate(df, rules):
        report = original_evaluate(df, rules)
        if "event_ts" in df.columns:
            scan = df.sparkSession.read.parquet(*df.inputFiles())
            partition_counts.extend(
                [
                    scan.rdd.getNumPartitions(),
                    get_shuffle_partitions(report.sparkSession),
                ]
            )
        return report

    monkeypatch.setattr(quality, "evaluate", spy_evaluate)
    return partition_counts


def expected_task_count(spark, path):
    return math.ceil(storage.size_in_bytes(spark, path) / TASK_BYTES)


@pytest.mark.parametrize(
    "name", ["validate_silver", "run_expectation_suite", "check_duplicate_rows"]
)
def test_quality_check_tasks_scale_with_feed_size(spark, fleet, counting_tasks, name):
    query = queries.catalog()[name]
    assert_matches_sql(query(spark, fleet), queries.get_reference_sql(query), fleet)
    assert (
        min(counting_tasks)
        >= expected_task_count(spark, f"{fleet}/telemetry_readings.parquet")
        > get_shuffle_partitions(spark)
    )


def test_silver_deduplication_partitions_scale_with_feed_size(spark, fleet, tiny_tasks):
    lake = StagingLake(spark, fleet)
    lake.export_feed()
    plan = get_query_plan(silver.read_cleaned_feed(spark, lake.feed))
    (num_partitions,) = re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)
    assert (
        int(num_partitions)
        == expected_task_count(spark, lake.feed)
        > get_shuffle_partitions(spark)
    )
    assert_matches_sql(
        silver.build_silver(spark, lake.feed, lake.silver),
        ingestion.BUILD_SILVER_SQL,
        fleet,
    )


def test_quality_gate_tasks_scale_with_stored_silver_size(spark, fleet, counting_tasks):
    lake = StagingLake(spark, fleet)
    lake.store_silver()
    gold = lake.store_gold().read()
    results = publishing.run_gate(spark, lake.silver, lake.gold, NOW)
    assert (
        min(counting_tasks)
        >= expected_task_count(spark, lake.silver)
        > get_shuffle_partitions(spark)
    )
    assert sorted(results) == sorted(
        quality.gate_report(lake.data.silver(), gold, NOW).collect()
    )


def test_small_task_session_preserves_finer_partition_settings(tuned, fleet):
    base_session = tuned(
        {
            "spark.sql.shuffle.partitions": 500,
            "spark.sql.files.maxPartitionBytes": "2MB",
        }
    )
    session = sizing.create_small_task_session(base_session, fleet)
    assert get_shuffle_partitions(session) == 500
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == str(2 * 2**20)
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == str(
        16 * 2**20
    )


def test_session_is_sized_by_total_bytes_of_glob_matches(spark, tiny_tasks, tmp_path):
    (tmp_path / "feed-old").mkdir()
    for name in ("feed-old/part", "feed-new", "other"):
        (tmp_path / name).write_bytes(bytes(10 * TASK_BYTES))
    assert (
        get_shuffle_partitions(sizing.create_sized_session(spark, f"{tmp_path}/feed-*"))
        == 20
    )
    assert get_shuffle_partitions(
        sizing.create_sized_session(spark, f"{tmp_path}/nowhere")
    ) == get_shuffle_partitions(spark)
