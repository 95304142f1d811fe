"""Tests for parsing, date arithmetic and rounding."""

import math
from datetime import date, datetime

import numpy as np
from pyspark.sql.functions import col

from tests.comparison import assert_rows_equal, collect_rows
from tests.made_up import INVALID_TIMESTAMPS, at, table
from wellwarden.functions import numbers, times


def assert_maps(spark, data_type, function, cases):
    input_df = table(spark, f"given {data_type}", [[value] for value in cases])
    assert_rows_equal(
        input_df.select("given", function(col("given"))), cases.items(), tolerance=0
    )


def test_parses_supported_timestamp_formats(spark):
    cases = {
        "2025-04-21T06:30:00": at("21 06:30"),
        "2025-04-21 06:30:00": at("21 06:30"),
        "2025-04-21T06:30:00Z": at("21 06:30"),
        "2025-04-21T06:30:00+00:00": at("21 06:30"),
        "2025-04-21T06:30:00-00:00": at("21 06:30"),
        "2025-04-21T12:00:00+05:30": at("21 06:30"),
        "2025-04-20T23:30:00-07:00": at("21 06:30"),
        "2025-04-21T06:30:00.5": at("21 06:30:00.500000"),
        "2025-04-21 06:30:00.000001Z": at("21 06:30:00.000001"),
        "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
    }
    assert_maps(spark, "string", times.parse_instant, cases)


def test_invalid_timestamps_parse_to_null(spark):
    assert_maps(spark, "string", times.parse_instant, dict.fromkeys(INVALID_TIMESTAMPS))


def test_parse_date(spark):
    cases = {"2025-02-28": date(2025, 2, 28), "  2024-02-29 ": date(2024, 2, 29)}
    cases |= dict.fromkeys(
        [
            "2025-02-29",
            "2025-2-3",
            "2025-02",
            "2025-02-28T00:00:00",
            "\t2025-02-28",
            "",
            None,
        ]
    )
    assert_maps(spark, "string", times.parse_date, cases)


def test_to_utc_date_before_and_after_epoch(spark):
    cases = {
        "2026-02-15T23:30:00-02:00": date(2026, 2, 16),
        "2026-02-15T23:59:59.999999Z": date(2026, 2, 15),
        "1970-01-01T00:00:00Z": date(1970, 1, 1),
        "1969-12-31T23:59:59.999999Z": date(1969, 12, 31),
    }
    assert_maps(
        spark,
        "string",
        lambda text: times.to_utc_date(times.parse_instant(text)),
        cases,
    )


def test_weeks_start_on_monday(spark):
    cases = {date(2025, 1, 5): date(2024, 12, 30), date(2025, 1, 6): date(2025, 1, 6)}
    assert_maps(spark, "date", times.week_start, cases)


def test_parse_number(spark):
    cases = {
        "12.5": 12.5,
        " -3 ": -3.0,
        "+.5": 0.5,
        "7.": 7.0,
        "1.5e1": 15.0,
        "1E-2": 0.01,
    }
    cases |= dict.fromkeys(
        [
            "",
            ".",
            "n/a",
            "NaN",
            "Infinity",
            "1e999",
            "1,204.5",
            "0x10",
            "1d",
            "1 2",
            "٣",
            None,
        ]
    )
    assert_maps(spark, "string", numbers.parse_number, cases)


def test_parse_count_truncates_toward_zero(spark):
    cases = {
        "2": 2,
        "2.7": 2,
        "-2.5": -2,
        "1.5e1": 15,
        str(2**63 - 1): 2**63 - 1,
        str(2**53 + 1): 2**53 + 1,
    }
    cases |= dict.fromkeys(["x", "", str(2**63), "1e30", None], 0)
    assert_maps(spark, "string", numbers.parse_count, cases)


def test_round2_scales_then_rounds_half_to_even(spark):
    assert_maps(
        spark,
        "double",
        numbers.round2,
        {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, 2.675: 2.68, -0.125: -0.12},
    )


def test_round2_matches_numpy(spark):
    thousandths = col("id") / 1000
    inputs, rounded = zip(
        *collect_rows(
            spark.range(-20_000, 20_000).select(
                thousandths, numbers.round2(thousandths)
            )
        )
    )
    assert list(rounded) == np.round(inputs, 2).tolist()


def test_non_finite_values_become_null(spark):
    assert_maps(
        spark,
        "double",
        numbers.finite,
        {1.5: 1.5} | dict.fromkeys([math.inf, -math.inf, math.nan, None]),
    )


def test_clamp_preserves_null(spark):
    cases = {-1.0: 0.0, 0.5: 0.5, 2.0: 1.0, None: None}
    assert_maps(spark, "double", lambda value: numbers.clamp(value, 0.0, 1.0), cases)
