"""Test that skew-handling operators return exact results and distribute hot keys across tasks."""

import random
from datetime import timedelta
from functools import partial
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    explode,
    floor,
    lit,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    max_partition_share,
    get_query_plan,
    collect_rows,
)
from tests.made_up import FAILURES_SCHEMA, at, table, write_dataset
from wellwarden import schemas
from wellwarden.analytics import common_cause
from wellwarden.operators import components, paging, ranking
from wellwarden.operators.components import connected_components
from wellwarden.operators.hot_keys import join_per_key, salted_join
from wellwarden.queries import failures


def make_skewed_df(spark):
    key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 3 == 1, (col("id") % 200).cast("string")
    )
    return spark.range(0, 6000, numPartitions=24).select(key.alias("key"))


def make_lookup_df(spark):
    return table(
        spark, "key string, value int", [("hot", 1), ("7", 2), ("unused", 3), (None, 4)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, how):
    skewed_df = make_skewed_df(as_if_large)
    lookup_df = make_lookup_df(as_if_large)
    assert_rows_equal(
        join_per_key(skewed_df, lookup_df, "key", how),
        collect_rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_salted_join_distributes_hot_and_null_keys(as_if_large):
    skewed_df = make_skewed_df(as_if_large)
    lookup_df = make_lookup_df(as_if_large)
    assert max_partition_share(skewed_df.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        max_partition_share(join_per_key(skewed_df, lookup_df, "key", "left")) < 1 / 3
    )


def test_join_per_key_broadcasts_small_table(spark):
    assert "BroadcastHashJoin" in get_query_plan(
        join_per_key(make_skewed_df(spark), make_lookup_df(spark), "key")
    )


def test_global_position_and_running_sum_span_partitions(as_if_large):
    values = random.Random(3).sample(range(-500, 500), 300)
    df = table(as_if_large, "value bigint", [[value] for value in values])
    descending = sorted(values, reverse=True)
    numbered = ranking.with_global_position(df, [desc("value")], {"so_far": "value"})
    assert_rows_equal(numbered, zip(range(1, 301), descending, accumulate(descending)))


def test_global_position_distributes_duplicate_rows(as_if_large):
    numbered = ranking.with_global_position(
        make_skewed_df(as_if_large), [asc_nulls_last("key")]
    )
    keys = sorted(
        (key for key, in collect_rows(make_skewed_df(as_if_large))),
        key=lambda key: (key is None, key),
    )
    assert_rows_equal(numbered, enumerate(keys, 1))
    assert max_partition_share(numbered) < 1 / 4


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(4).sample(range(40), 40)
    edges = [sorted(pair) for pair in pairwise(chain)] + [
        (100, 102),
        (101, 102),
        (100, 101),
        (200, 201),
    ]
    expected = [(node, 0) for node in chain] + [
        (100, 100),
        (101, 100),
        (102, 100),
        (200, 200),
        (201, 200),
    ]
    assert_rows_equal(
        connected_components(table(spark, "low int, high int", edges)), expected
    )


def test_connected_components_avoids_join_skew_on_star_graph(as_if_large, monkeypatch):
    partition_shares = []

    def salted_join_spy(*args, **kwargs):
        partition_shares.append(
            max_partition_share(joined := salted_join(*args, **kwargs))
        )
        return joined

    monkeypatch.setattr(components, "salted_join", salted_join_spy)
    star_edges = table(
        as_if_large,
        "low int, high int",
        [(0, 1), *((1, leaf) for leaf in range(2, 5000))],
    )
    assert_rows_equal(
        connected_components(star_edges), [(node, 0) for node in range(5000)]
    )
    assert partition_shares and max(partition_shares) < 1 / 3


def test_single_fleet_outage_links_only_assets_that_fail_together_on_another_day(spark):
    outage = spark.range(50_000).select(
        col("id").cast("string").alias("asset_id"), lit(at("21 10:00"))
    )
    repeat_failures = [
        ("1", at("22")),
        ("2", at("22") + timedelta(seconds=2)),
        ("3", at("22") + timedelta(seconds=4.000001)),
    ]
    groups = common_cause.common_cause_groups(
        table(spark, FAILURES_SCHEMA, repeat_failures).union(outage)
    )
    assert_rows_equal(groups, [("1", "1", 2, 1), ("2", "1", 2, 1)])


def test_groups_repeated_site_outages_without_materializing_all_pairs(spark):
    outage_times = [at("21 10:00"), at("22 10:00")]
    site = spark.range(50_000).select(
        col("id").cast("string").alias("asset_id"), explode(lit(outage_times))
    )
    delays = {"next door": 2, "down the line": 4}
    other_failures = [
        (asset, ts + timedelta(seconds=delay))
        for asset, delay in delays.items()
        for ts in outage_times
    ]
    other_failures += [(asset, at("23")) for asset in ("once at midnight", "its twin")]
    groups = common_cause.common_cause_groups(
        table(spark, FAILURES_SCHEMA, other_failures).union(site)
    )
    expected = [
        ("0", 50_002, 50_000, 50_000),
        ("0", 50_002, 50_001, 1),
        ("0", 50_002, 1, 1),
    ]
    assert_rows_equal(
        groups.groupBy("group_id", "group_size", "links").count(), expected
    )


def test_groups_jittered_outages_without_materializing_all_pairs(spark):
    outage_ts = explode(lit([at("21 10:00:01"), at("22 23:59:59.5")])).alias("trip")
    site = spark.range(50_000).select(
        col("id").cast("string").alias("asset_id"), "id", outage_ts
    )
    # Jitter of up to 1.5 seconds makes the second outage span midnight. The late asset links only to the last third.
    jittered = site.select(
        "asset_id", timestamp_micros(unix_micros("trip") + 30 * col("id"))
    )
    late_failures = [("late", at("21 10:00:04")), ("late", at("23 00:00:02.5"))]
    groups = common_cause.common_cause_groups(
        table(spark, FAILURES_SCHEMA, late_failures).union(jittered)
    )
    expected = [
        ("0", 50_001, 49_999, 33_334),
        ("0", 50_001, 50_000, 16_666),
        ("0", 50_001, 16_666, 1),
    ]
    assert_rows_equal(
        groups.groupBy("group_id", "group_size", "links").count(), expected
    )


def test_groups_outages_and_paired_failures_without_materializing_all_pairs(spark):
    site = spark.range(50_000).select(col("id").cast("string").alias("asset_id"), "id")
    pair_failure_ts = timestamp_seconds(
        unix_seconds(lit(at("01"))) + 10 * floor(col("id") / 2)
    )
    failure_log = site.select(
        "asset_id",
        explode(array(lit(at("21 10:00")), lit(at("22 10:00")), pair_failure_ts)),
    )
    # This asset is in only one outage, so it links only to the two assets it also fails with on another day.
    extra_failures = [("guest", at("01")), ("guest", at("21 10:00"))]
    groups = common_cause.common_cause_groups(
        table(spark, FAILURES_SCHEMA, extra_failures).union(failure_log)
    )
    expected = [
        ("0", 50_001, 49_999, 49_998),
        ("0", 50_001, 50_000, 2),
        ("0", 50_001, 2, 1),
    ]
    assert_rows_equal(
        groups.groupBy("group_id", "group_size", "links").count(), expected
    )


def test_identical_page_requests_are_distributed_across_partitions(as_if_large):
    requests = table(
        as_if_large, schemas.KPI_REQUESTS, [(i, 1) for i in range(2000)]
    ).repartition(24)
    pages = paging.paginate_requests(
        requests, table(as_if_large, schemas.GOLD, [("P",), ("Q",)])
    )
    assert_rows_equal(
        pages.select("request_id", "position", "asset_id"),
        [(i, 1, "P") for i in range(2000)],
    )
    assert max_partition_share(pages) < 1 / 2


@pytest.mark.parametrize("small_crowd", [0, 2, 4, 32])
def test_grouping_identical_histories_near_midnight_matches_pairwise_sql(
    spark, tmp_path, monkeypatch, small_crowd
):
    group_failures = partial(common_cause.common_cause_groups, small_crowd=small_crowd)
    monkeypatch.setattr(common_cause, "common_cause_groups", group_failures)
    rng, failure_log = random.Random(5), []
    for history_id in range(160):
        midnights = [
            at("01") + timedelta(days=3 * (history_id // 4) + rng.randrange(3))
            for _ in range(3)
        ]
        timestamps = [
            midnight + timedelta(seconds=rng.randint(-8, 8) / 2)
            for midnight in midnights
        ]
        failure_log += [
            (f"{i}-{history_id}", ts.isoformat())
            for i in range(rng.randint(1, 3))
            for ts in timestamps
        ]
    data_dir = write_dataset(tmp_path, failure_events=failure_log)
    assert_matches_sql(
        failures.common_cause_groups(spark, data_dir),
        failures.COMMON_CAUSE_GROUPS_SQL,
        data_dir,
    )
