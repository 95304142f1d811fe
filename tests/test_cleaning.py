"""Tests for raw-to-silver cleaning and for casting exported KPIs to the gold schema."""

import math
from datetime import date, datetime

from tests.comparison import assert_rows_equal, collect_rows
from tests.made_up import at, table
from wellwarden import schemas
from wellwarden.operators import cleaning
from wellwarden.sources.dataset import Dataset

PARTIAL_FEED_SCHEMA = "line_no bigint, asset_id string, event_ts string, temperature_c double, pressure_kpa double"
NOON = "2025-04-21T12:00:00Z"


def test_deduplication_keeps_first_record_even_with_invalid_values(spark):
    raw_rows = [
        (9, "P", "2025-04-21T13:00:00+01:00", 71.0, 880.0),
        (4, "P", NOON, None, -3.0),
    ]
    assert_rows_equal(
        cleaning.build_silver(table(spark, PARTIAL_FEED_SCHEMA, raw_rows)),
        [(4, "P", at("21 12:00"), 0.0, None)],
    )


def test_nan_is_treated_as_missing_and_zero_pressure_is_valid(spark):
    raw_rows = [(1, "P", NOON, math.nan, math.nan), (2, "Q", NOON, -40.0, 0.0)]
    silver_df = cleaning.build_silver(table(spark, PARTIAL_FEED_SCHEMA, raw_rows))
    assert_rows_equal(
        silver_df.drop("line_no", "event_ts"), [("P", 0.0, None), ("Q", -40.0, 0.0)]
    )


def test_deduplication_uses_exact_null_safe_key_matching(spark):
    keys = [
        ("P", NOON),
        ("p", NOON),
        ("P ", NOON),
        ("", NOON),
        (None, NOON),
        (None, NOON),
        ("P", "soon"),
        ("P", None),
    ]
    silver_df = cleaning.build_silver(
        table(
            spark,
            PARTIAL_FEED_SCHEMA,
            [(line_no, *key) for line_no, key in enumerate(keys)],
        )
    )
    assert_rows_equal(silver_df.select("line_no"), [(0,), (1,), (2,), (3,), (4,), (6,)])


def test_cleaning_is_idempotent_and_independent_of_partitioning(spark, awkward):
    raw_df = Dataset(spark, awkward).raw_readings()
    expected = collect_rows(cleaning.build_silver(raw_df))
    assert_rows_equal(
        cleaning.build_silver(cleaning.build_silver(raw_df)), expected, tolerance=0
    )
    assert_rows_equal(
        cleaning.build_silver(raw_df.repartition(5)), expected, tolerance=0
    )


def test_union_keeps_duplicates_and_merge_prefers_first_table(spark):
    batch_df = table(
        spark,
        "asset_id string, event_ts timestamp, status string",
        [("P", at("21"), "DOWN")],
    )
    streamed_df = table(
        spark, "event_ts timestamp, asset_id string", [(at("21"), "P"), (at("22"), "P")]
    )
    batch_row = ("P", at("21"), "DOWN")
    duplicate_row = ("P", at("21"), None)
    new_row = ("P", at("22"), None)
    assert_rows_equal(
        cleaning.union_silver(batch_df, streamed_df),
        [batch_row, duplicate_row, new_row],
    )
    assert_rows_equal(
        cleaning.merge_silver(batch_df, streamed_df), [batch_row, new_row]
    )


def test_converts_units_and_nulls_values_with_unknown_units(spark):
    units = {
        "usual": (None, None),
        "imperial": (" f ", "PSI"),
        "metric": ("c", "Bar"),
        "unknown": ("K", ""),
    }
    raw_rows = [
        (1, asset, NOON, 212.0, 1.0, 2.0, 3.0, "RUNNING", *unit_pair)
        for asset, unit_pair in units.items()
    ]
    readings_df = cleaning.normalize_units(
        table(spark, schemas.FILE_FEED, [*raw_rows, (2, "blank", NOON)]), at("28")
    )
    expected = [
        ("usual", 212.0, 2.0),
        ("imperial", 100.0, 13.789514),
        ("metric", 212.0, 200.0),
    ]
    expected += [("unknown", None, None), ("blank", None, None)]
    assert_rows_equal(
        readings_df.select("asset_id", "temperature_c", "pressure_kpa"), expected
    )


def test_valid_timestamp_range_includes_both_bounds(spark):
    valid_timestamps = ["2024-04-28T00:00:00Z", "2025-04-29T00:00:00Z"]
    invalid_timestamps = [
        "2024-04-27T23:59:59.999999Z",
        "2025-04-29T00:00:00.000001Z",
        "soon",
    ]
    raw_df = table(
        spark,
        "asset_id string, event_ts string",
        [(ts, ts) for ts in valid_timestamps + invalid_timestamps],
    )
    assert_rows_equal(
        cleaning.filter_valid_readings(raw_df, at("28")).select("asset_id"),
        [(ts,) for ts in valid_timestamps],
    )


def test_casts_exported_strings_to_gold_schema(spark):
    export_rows = [
        (" P", "2025-01-09", "640.25", " 45 ", "9e1", "n/a", "", "2.7", "x", None)
    ]
    typed_df = cleaning.normalize_gold_types(
        table(spark, schemas.KPI_EXPORT, export_rows)
    )
    assert typed_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in schemas.GOLD
    ]
    assert_rows_equal(
        typed_df, [(" P", date(2025, 1, 9), 640.25, 45.0, 90.0, None, None, 2, 0, 0)]
    )


def test_casts_drifted_types_to_gold_schema(spark):
    dtypes = [
        "string",
        "timestamp_ntz",
        "double",
        "float",
        "bigint",
        "double",
        "double",
        "double",
        "int",
        "bigint",
    ]
    drifted_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in zip(schemas.GOLD.names, dtypes)
    )
    export_rows = [
        ("P", datetime(2025, 1, 9), math.nan, 0.5, 90, 93.75, None, 2.0, 1, None)
    ]
    typed_df = cleaning.normalize_gold_types(table(spark, drifted_schema, export_rows))
    assert_rows_equal(
        typed_df, [("P", date(2025, 1, 9), None, 0.5, 90.0, 93.75, None, 2, 1, 0)]
    )
