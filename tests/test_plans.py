"""Tests for physical plan properties that results on small test datasets would not reveal."""

import re
from datetime import date

from pyspark.sql.functions import col

from tests.comparison import get_query_plan
from wellwarden.operators import reports
from wellwarden.operators.quality import Suite, run_suites
from wellwarden.queries import gold, quality, serving
from wellwarden.queries.inputs import Inputs
from wellwarden.queries.staging import StagingLake
from wellwarden.sources import layers
from wellwarden.streaming import dedupe


def get_plan_operators(df):
    """Return the physical plan's operator names, from the scans upwards."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def get_hash_aggregate_keys(df):
    """Return the grouping keys of the plan's HashAggregate operators."""
    return re.findall(
        r"^\(\d+\) HashAggregate.*\nInput.*\nKeys \[\d+\]: (.*)",
        get_query_plan(df),
        re.MULTILINE,
    )


def test_duplicates_are_dropped_before_shuffle(spark, fleet):
    operators = get_plan_operators(Inputs(spark, fleet).silver())
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_gold_has_no_python_udfs_broadcasts_or_join_shuffles(tuned, fleet):
    operators = get_plan_operators(
        Inputs(tuned({"spark.sql.autoBroadcastJoinThreshold": -1}), fleet).gold()
    )
    assert not [
        name for name in operators if re.search("Python|Pandas|Arrow|Broadcast", name)
    ]
    # One shuffle for deduplication and one for each of the three rollups.
    assert operators.count("Exchange") == 4


def test_gold_prunes_unused_columns(spark, fleet):
    columns = (
        "line_no:bigint,asset_id:string,event_ts:string,production_rate_bbl_hr:double"
    )
    assert f"ReadSchema: struct<{columns}>" in get_query_plan(
        Inputs(spark, fleet).gold()
    )


def test_pages_and_rankings_use_top_k_instead_of_global_sort(spark, fleet):
    for query in (serving.kpi_page, gold.top_loss_assets):
        plan = get_query_plan(query(spark, fleet))
        assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_filters_on_stored_layers_prune_date_partitions(spark, awkward):
    lake = StagingLake(spark, awkward)
    lake.store_silver()
    day = date(2025, 4, 21)
    plan = get_query_plan(reports.kpi_page(lake.store_gold().read(), "HOT", start=day))
    assert (
        re.search(r"PartitionFilters: .*>= 2025-04-21", plan)
        and "EqualTo(asset_id,HOT)" in plan
    )
    files = layers.read_silver(spark, lake.silver, [str(day)]).inputFiles()
    assert files and all("/event_date=2025-04-21/" in file for file in files)


def test_filters_do_not_duplicate_parsing_expressions(spark, fleet):
    readings = dedupe.parse_readings(Inputs(spark, fleet).messages(), "status")
    filtered = readings.where(dedupe.is_on_time() & (col("status") == "DOWN"))
    for parser in ("from_json", "RLIKE"):
        assert (
            get_query_plan(filtered).count(parser)
            == get_query_plan(readings).count(parser)
            > 0
        )


def test_expectations_on_unmaterialized_silver_avoid_hash_aggregation_by_key(
    spark, awkward
):
    silver = Inputs(spark, awkward).silver()
    expectation = {
        "type": "expect_compound_columns_to_be_unique",
        "kwargs": {"column_list": ["asset_id", "event_ts"]},
    }
    assert not get_hash_aggregate_keys(quality.run_expectation_suite(spark, awkward))
    assert not get_hash_aggregate_keys(
        run_suites([Suite("silver_keys", [expectation])], {"silver": silver})
    )
    # The caller's own aggregations still use hash aggregation.
    assert get_hash_aggregate_keys(silver.groupBy("event_ts", "asset_id").count())


def test_silver_validation_reuses_deduplication_sort_and_shuffle(spark, awkward):
    report = quality.validate_silver(spark, awkward)
    assert not get_hash_aggregate_keys(report)
    report_ops = get_plan_operators(report)
    silver_ops = get_plan_operators(Inputs(spark, awkward).silver())
    assert report_ops.count("Sort") == silver_ops.count("Sort")
    # The extra shuffle collects one row of partial aggregates from each task.
    assert report_ops.count("Exchange") == silver_ops.count("Exchange") + 1
