"""Tests that approximate aggregates and samples stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.comparison import assert_rows_equal, collect_rows, run_sql
from wellwarden.analytics import sketches
from wellwarden.queries import feeds, layers_sql
from wellwarden.queries.inputs import Inputs

BOTH_FEEDS_SQL = f"""
    SELECT asset_id, event_ts FROM ({layers_sql.PARSED_FEED_SQL})
    UNION ALL SELECT asset_id, event_ts FROM ({layers_sql.PARSED_TOPIC_SQL})"""


@pytest.fixture(params=["awkward", "fleet", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_cardinalities_are_within_five_percent(spark, data_dir):
    keys_by_period = defaultdict(list)
    for asset, ts in run_sql(BOTH_FEEDS_SQL, data_dir).fetchall():
        if asset is not None and ts is not None:
            for period in [
                ("day", ts.date()),
                ("week", ts.date() - timedelta(ts.weekday())),
                ("all", None),
            ]:
                keys_by_period[period].append((asset, ts))

    rows = collect_rows(feeds.approx_feed_cardinality(spark, data_dir))
    assert len(rows) == len(keys_by_period)
    for level, start, row_count, approx_assets, approx_readings in rows:
        keys = keys_by_period[level, start]
        assert row_count == len(keys)
        assert approx_assets == pytest.approx(
            len({asset for asset, _ in keys}), rel=0.05, abs=2
        )
        assert approx_readings == pytest.approx(len(set(keys)), rel=0.05, abs=2)


def test_finds_all_heavy_hitter_assets(spark, data_dir):
    counts = Counter(
        asset
        for asset, _ in run_sql(BOTH_FEEDS_SQL, data_dir).fetchall()
        if asset is not None
    )
    expected = [
        (asset, count, counts.total())
        for asset, count in counts.items()
        if 100 * count >= counts.total()
    ]
    assert_rows_equal(feeds.approx_chatty_assets(spark, data_dir), expected)


def test_finds_heavy_hitters_at_threshold_in_high_cardinality_input(spark):
    row_id = col("id")
    asset = (
        when(row_id % 100 == 0, "steady")
        .when(row_id < 1011, "early")
        .otherwise(row_id.cast("string"))
    )
    heavy_hitters = sketches.find_heavy_hitter_assets(
        spark.range(100_000).select(asset.alias("asset_id"))
    )
    assert_rows_equal(
        heavy_hitters, [("steady", 1000, 100_000), ("early", 1000, 100_000)]
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward):
    silver = Inputs(spark, awkward).silver()
    sample = set(collect_rows(sketches.sample_per_asset(silver)))
    assert set(collect_rows(sketches.sample_per_asset(silver.repartition(3)))) == sample
    assert set(collect_rows(sketches.sample_per_asset(silver, seed=1))) != sample
