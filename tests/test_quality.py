"""Tests covering passing and failing cases for each data quality rule."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, row_number

from tests.comparison import assert_rows_equal, get_query_plan
from tests.made_up import at, table
from wellwarden import schemas
from wellwarden.operators import quality

NOW = at("28")
EARLIEST = NOW - timedelta(days=365)
LATEST = NOW + timedelta(days=1)
ONE_MICROSECOND = timedelta(microseconds=1)

# Each case has silver rows (asset, timestamp), gold rows (asset, availability), and violation counts per failing rule.
GATE_CASES = {
    "empty": ([], [], {}),
    "on the bounds": ([("", EARLIEST), ("", LATEST)], [("", 0.0), ("", 100.0)], {}),
    "no asset": (
        [(None, NOW)],
        [(None, 50.0)],
        {
            "silver_asset": 1,
            "expect_silver_asset": 1,
            "gold_asset": 1,
            "expect_gold_asset": 1,
        },
    ),
    "out of range": (
        [("P", EARLIEST - ONE_MICROSECOND), ("P", LATEST + timedelta(seconds=1))],
        [("P", -0.01), ("P", 100.01)],
        {
            "silver_time": 2,
            "expect_silver_epoch": 2,
            "gold_availability": 2,
            "expect_gold_availability": 2,
        },
    ),
    "what expectations let through": (
        [("P", None), ("P", LATEST + ONE_MICROSECOND)],
        [("P", None), ("P", math.nan)],
        {"silver_time": 2, "gold_availability": 2},
    ),
    "three copies": (
        [("P", NOW)] * 3 + [("p", NOW)],
        [],
        {"silver_duplicates": 2, "expect_silver_unique": 3},
    ),
    "null keys repeat": (
        [("P", None)] * 2,
        [],
        {"silver_time": 2, "silver_duplicates": 1, "expect_silver_unique": 2},
    ),
}


@pytest.mark.parametrize("case", GATE_CASES)
def test_quality_gate_reports_expected_violations(spark, case):
    silver, gold, expected_violations = GATE_CASES[case]
    tables = table(spark, schemas.SILVER, silver), table(
        spark, "asset_id string, availability_pct double", gold
    )
    report = quality.gate_report(*tables, NOW).collect()
    assert len(report) == 10
    assert {
        row.rule: row.violations for row in report if not row.passed
    } == expected_violations


def test_rules_on_different_keys_are_all_evaluated(spark):
    df = table(spark, "a int, b int", [(1, 1), (1, 2), (None, 2), (3, 2)])
    rules = [
        quality.unique("a", ["a"]),
        quality.unique("b", ["b"]),
        quality.unique("both", ["b", "a"]),
    ]
    report = quality.evaluate(df, [*rules, quality.not_null("present", "a")])
    assert_rows_equal(
        report,
        [
            ("a", 4, 2, False),
            ("b", 4, 3, False),
            ("both", 4, 0, True),
            ("present", 4, 1, False),
        ],
    )


def test_sort_aggregate_counts_all_rows_of_presorted_input(spark):
    df = table(
        spark,
        "a int, b int",
        [(1, 1), (1, None), (1, 3), (None, 4), (None, None), (3, 6)],
    )
    sorted_df = df.withColumn(
        "place", row_number().over(Window.partitionBy("a").orderBy("b"))
    )
    key_rules = [quality.unique("all", ["a"]), quality.no_duplicates("further", ["a"])]
    row_rules = [
        quality.not_null("present", "b"),
        quality.between("early", col("place"), high=2),
    ]
    report = quality.evaluate(sorted_df, key_rules + row_rules)
    assert "SortAggregate" in get_query_plan(report)
    assert_rows_equal(
        report.drop("passed"),
        [("all", 6, 5), ("further", 6, 3), ("present", 6, 2), ("early", 6, 1)],
    )


def test_invalid_rule_does_not_block_other_rules(spark):
    silver = table(
        spark,
        schemas.SILVER,
        [("P", NOW, 20.0), ("P", NOW + ONE_MICROSECOND, 200.0), ("Q", None, None)],
    )
    cases = [
        (("silver", "not_null", ["asset_id"]), "pass", 0),
        (("silver", "between", ["temperature_c"], None, 150.0), "fail", 1),
        (("silver", "between", ["temperature_c"]), "pass", 0),
        (("silver", "unique", ["asset_id", "event_ts_epoch"]), "fail", 2),
        (("gold", "unique", ["asset_id"]), "pass", 0),
        (("silver", "between", ["status"], 0.0), "error", None),
        (("silver", "not_null", ["asset_id", "event_ts"]), "error", None),
        (("silver", "not_null", ["ASSET_ID"]), "error", None),
        (("silver", "unique", []), "error", None),
        (("silver", "increasing", ["event_ts"]), "error", None),
        (("bronze", "not_null", ["asset_id"]), "error", None),
    ]
    rules = table(
        spark,
        schemas.QUALITY_RULES,
        [(rule_id, *rule) for rule_id, (rule, *_) in enumerate(cases)],
    )
    report = quality.run_declared_rules(
        rules, quality.suites(silver, table(spark, schemas.GOLD, []))
    )
    assert_rows_equal(
        report, [(rule_id, *expected) for rule_id, (_, *expected) in enumerate(cases)]
    )


def test_all_declared_rules_are_reported_across_batches(spark):
    valid_rules = [
        (3000 * limit, "gold", "between", ["value"], None, float(limit))
        for limit in range(5)
    ]
    invalid_rules = [(rule_id,) for rule_id in range(12_000) if rule_id % 3000]
    rules = table(spark, schemas.QUALITY_RULES, sorted(valid_rules + invalid_rules))
    report = quality.run_declared_rules(
        rules, {"gold": spark.range(5).toDF("value")}, at_once=5000
    )
    expected = [
        (rule[0], "fail" if count else "pass", count)
        for rule, count in zip(valid_rules, [4, 3, 2, 1, 0])
    ]
    assert_rows_equal(
        report, expected + [(rule_id, "error", None) for rule_id, in invalid_rules]
    )
