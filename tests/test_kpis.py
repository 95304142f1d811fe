"""Test the daily KPIs against small, hand-calculated cases."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_distinct

from tests.made_up import at, table
from wellwarden import schemas
from wellwarden.operators import cleaning, kpis
from wellwarden.queries.inputs import Inputs

DAY = date(2025, 4, 21)

# Each case holds the day's production rates, work orders as (id, minutes), failure count and expected KPIs:
# MTBF, MTTR, downtime, availability, production loss, and the repair, failure and reading counts.
CASES = {
    "quiet day": ([100.0], [], 0, (0, 0, 0, 100, 0, 0, 0, 1)),
    "one repair": (
        [100.0, 100.0],
        [("a", 120.0)],
        1,
        (1320, 120, 120, 91.67, 200, 1, 1, 2),
    ),
    "orders add up": (
        [70.0],
        [("a", 60.0), ("b", 120.0)],
        1,
        (1260, 90, 180, 87.5, 210, 2, 1, 1),
    ),
    "repeats all count": (
        [60.0],
        [("a", 30.0), ("a", 30.0)],
        3,
        (460, 30, 60, 95.83, 60, 2, 3, 1),
    ),
    "order without id": ([100.0], [(None, 60.0)], 0, (0, 0, 60, 95.83, 100, 0, 0, 1)),
    "order without minutes": (
        [100.0],
        [("a", None), ("b", math.nan)],
        0,
        (0, 0, 0, 100, 0, 2, 0, 1),
    ),
    "longer than a day": (
        [100.0],
        [("a", 1500.0)],
        1,
        (-60, 1500, 1500, 0, 2500, 1, 1, 1),
    ),
    "negative minutes": ([100.0], [("a", -30.0)], 0, (0, -30, -30, 100, -50, 1, 0, 1)),
    "missing rates are skipped": (
        [100.0, 0.0, None, math.nan],
        [("a", 60.0)],
        0,
        (0, 60, 60, 95.83, 50, 1, 0, 4),
    ),
    "no rate at all": ([None], [("a", 60.0)], 0, (0, 60, 60, 95.83, 0, 1, 0, 1)),
    "tie rounds to even": (
        [0.125],
        [("a", 60.0)],
        0,
        (0, 60, 60, 95.83, 0.12, 1, 0, 1),
    ),
}


@pytest.fixture(scope="module")
def gold(spark):
    readings = [
        (name, at("21 08:00"), "DOWN", rate)
        for name, case in CASES.items()
        for rate in case[0]
    ]
    orders = [
        (order_id, name, at("21 09:00"), minutes)
        for name, case in CASES.items()
        for order_id, minutes in case[1]
    ]
    failures = [
        (name, at("21 08:30")) for name, case in CASES.items() for _ in range(case[2])
    ]

    readings += [
        ("overnight", at("21"), None, 60.0),
        ("overnight", at("22"), None, 60.0),
    ]
    readings += [(None, at("21")), ("timeless", None)]
    orders += [
        ("a", "overnight", at("21 23:30"), 120.0),
        ("b", "silent", at("21"), 5.0),
        ("c", None, at("21"), 5.0),
    ]
    failures += [("silent", at("21")), (None, at("21")), ("quiet day", None)]
    gold_df = kpis.kpis_by_asset_day(
        table(
            spark,
            "asset_id string, event_ts timestamp, status string, production_rate_bbl_hr double",
            readings,
        ),
        table(
            spark,
            "work_order_id string, asset_id string, start_ts timestamp, downtime_minutes double",
            orders,
        ),
        table(spark, "asset_id string, failure_ts timestamp", failures),
    )
    assert gold_df.columns == schemas.GOLD.names
    return {row[:2]: row for row in gold_df.collect()}


@pytest.mark.parametrize("name", CASES)
def test_asset_day_kpis_match_expected(gold, name):
    assert gold[name, DAY][2:] == CASES[name][3]


def test_all_downtime_is_attributed_to_order_start_date(gold):
    assert gold["overnight", DAY].downtime_minutes == 120
    assert gold["overnight", date(2025, 4, 22)].downtime_minutes == 0


def test_only_readings_with_non_null_keys_produce_rows(gold):
    assert {asset for asset, _ in gold} == {*CASES, "overnight"}


def test_gold_counts_each_reading_with_non_null_keys_once(spark, awkward):
    inputs = Inputs(spark, awkward)
    totals = inputs.gold().agg(
        F.sum("total_events").alias("readings"),
        (count("*") == count_distinct(*schemas.KPI_KEY)).alias("unique"),
        bool_and(col("availability_pct").between(0, 100)).alias("in_range"),
    )
    assert totals.first() == (
        cleaning.drop_null_keys(inputs.silver()).count(),
        True,
        True,
    )
