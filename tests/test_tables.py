"""Tests for table storage: partition-scoped writes and recovery from interrupted writes."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_rows_equal, list_data_files
from tests.made_up import Stopped, at, inject_crash_once, table
from wellwarden import schemas
from wellwarden.plans.silver import store_streamed_silver
from wellwarden.session import with_settings
from wellwarden.sources import layers, scratch, storage
from wellwarden.sources.tables import (
    AppendTable,
    PartitionedTable,
    build_date_range_filter,
)

COUNTS_SCHEMA = schemas.build_schema(
    event_date=schemas.DATE, asset_id=schemas.STRING, readings=schemas.LONG
)
MONDAY = date(2025, 4, 21)
TUESDAY = date(2025, 4, 22)
EXISTING_ROWS = [(MONDAY, "P", 1), (MONDAY, "Q", 2), (TUESDAY, "P", 3), (None, "P", 4)]


@pytest.fixture
def days(spark, tmp_path):
    daily_table = PartitionedTable(spark, str(tmp_path / "days"), COUNTS_SCHEMA)
    daily_table.replace(table(spark, COUNTS_SCHEMA, EXISTING_ROWS))
    return daily_table


def added_up(stored, changes):
    return (
        stored.union(changes)
        .groupBy("event_date", "asset_id")
        .sum("readings")
        .toDF(*COUNTS_SCHEMA.names)
    )


def test_replace_drops_all_existing_partitions(spark, days):
    days.replace(table(spark, COUNTS_SCHEMA, EXISTING_ROWS[:1]))
    assert_rows_equal(days.read(), EXISTING_ROWS[:1])
    days.replace(table(spark, COUNTS_SCHEMA, []))
    assert_rows_equal(days.read(), [])


def test_upsert_rewrites_only_affected_partitions(spark, days):
    tuesday_files = list_data_files(f"{days.path}/event_date={TUESDAY}")
    changes = [(MONDAY, "P", 10), (MONDAY, "R", 20)]
    days.upsert(table(spark, COUNTS_SCHEMA, changes), ["event_date", "asset_id"])
    assert_rows_equal(days.read(), EXISTING_ROWS[1:] + changes)
    assert list_data_files(f"{days.path}/event_date={TUESDAY}") == tuesday_files


def test_replace_partitions_clears_partitions_with_no_new_rows(spark, days):
    days.replace_partitions(
        table(spark, COUNTS_SCHEMA, [(TUESDAY, "R", 5)]),
        [str(MONDAY), str(TUESDAY), "2025-04-23"],
    )
    assert_rows_equal(days.read(), [(TUESDAY, "R", 5), (None, "P", 4)])


@pytest.mark.parametrize("note", ["planned", "_SUCCESS", "applied"])
def test_additive_merge_is_idempotent_after_crash_at_any_step(
    spark, days, monkeypatch, note
):
    changes_df = table(spark, COUNTS_SCHEMA, [(MONDAY, "P", 10), (None, "P", 10)])
    inject_crash_once(
        monkeypatch, storage, "write_note", lambda _, path, text: path.endswith(note)
    )
    with pytest.raises(Stopped):
        days.merge(changes_df, added_up, "batch-1")
    for _ in range(2):
        days.merge(changes_df, added_up, "batch-1")
    assert_rows_equal(
        days.read(), [(MONDAY, "P", 11), *EXISTING_ROWS[1:3], (None, "P", 14)]
    )


def test_recover_restores_partition_lost_during_overwrite(spark, days, monkeypatch):
    inject_crash_once(
        monkeypatch,
        storage,
        "write_note",
        lambda _, path, text: path.endswith("applied"),
    )
    with pytest.raises(Stopped):
        days.merge(table(spark, COUNTS_SCHEMA, [(MONDAY, "P", 10)]), added_up)
    shutil.rmtree(f"{days.path}/event_date={MONDAY}")
    days.recover()
    assert_rows_equal(days.read(), [(MONDAY, "P", 11), *EXISTING_ROWS[1:]])


@pytest.mark.parametrize(
    "asked", [[], [None], [7], [3, 4, 5, 90, None], range(0, 100, 2)]
)
def test_date_range_filter_includes_all_requested_dates(spark, asked):
    def make_df(day_offsets):
        return table(
            spark,
            COUNTS_SCHEMA,
            [
                (None if n is None else MONDAY + timedelta(n), str(n))
                for n in day_offsets
            ],
        )

    matched_ids = {
        row.asset_id
        for row in make_df([None, *range(120)])
        .filter(build_date_range_filter(make_df(asked)))
        .collect()
    }
    allowed_extras = range(99) if len(asked) > 16 else []
    assert (
        set(map(str, asked)) <= matched_ids <= set(map(str, [*asked, *allowed_extras]))
    )


def test_appends_are_idempotent_and_visible_only_after_commit(
    spark, tmp_path, monkeypatch
):
    append_table = AppendTable(spark, str(tmp_path / "appends"), COUNTS_SCHEMA)
    assert not append_table.exists()
    append_table.replace(table(spark, COUNTS_SCHEMA, EXISTING_ROWS[:1]))
    for part, row in [
        ("a", EXISTING_ROWS[1]),
        ("b", EXISTING_ROWS[2]),
        ("b", EXISTING_ROWS[2]),
    ]:
        append_table.add(table(spark, COUNTS_SCHEMA, [row]), part)
    inject_crash_once(
        monkeypatch, storage, "write_note", lambda _, path, text: text == "[]"
    )
    with pytest.raises(Stopped):
        append_table.add(table(spark, COUNTS_SCHEMA, EXISTING_ROWS[3:]), "c")
    append_table.add(table(spark, COUNTS_SCHEMA, []), "d")
    assert_rows_equal(append_table.read(), EXISTING_ROWS[:3])


def test_read_silver_includes_plain_parquet_and_fills_missing_columns_with_null(
    spark, tmp_path
):
    external_df = table(
        spark,
        "event_ts timestamp, asset_id string, status string",
        [(at("21"), "P", "DOWN")],
    )
    pq.write_table(external_df.toArrow(), tmp_path / "earlier.parquet")
    store_streamed_silver(
        table(spark, schemas.SILVER, [("P", at("21"), 5.0)]), str(tmp_path)
    )
    readings_df = layers.read_silver(spark, str(tmp_path)).select(
        "asset_id", "event_ts", "temperature_c", "status"
    )
    assert_rows_equal(
        readings_df, [("P", at("21"), None, "DOWN"), ("P", at("21"), 5.0, None)]
    )
    assert [
        layers.read_silver(spark, str(tmp_path), [str(day)]).count()
        for day in (MONDAY, TUESDAY)
    ] == [2, 0]


def test_read_silver_rejects_incomplete_batch_write_even_with_streamed_data(
    spark, tmp_path
):
    store_streamed_silver(
        table(spark, schemas.SILVER, [("P", at("21"))]), str(tmp_path)
    )
    (tmp_path / "batch" / "_temporary").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="completely written"):
        layers.read_silver(spark, str(tmp_path))


@pytest.mark.parametrize("folder", ["batch", "stream/run-00000001"])
def test_read_silver_rejects_data_not_partitioned_by_date(spark, tmp_path, folder):
    table(spark, schemas.SILVER, [("P", at("21"))]).write.parquet(
        str(tmp_path / folder)
    )
    with pytest.raises(ValueError, match="not stored by day"):
        layers.read_silver(spark, str(tmp_path), [str(MONDAY)])


@pytest.mark.parametrize(
    "rows",
    [[], [("P", None)], [("P", MONDAY), ("P", None)]],
    ids=["none", "undated", "both"],
)
def test_read_kpis_returns_rows_written_to_gold(spark, tmp_path, rows):
    layers.gold(spark, str(tmp_path / "gold")).replace(table(spark, schemas.GOLD, rows))
    assert_rows_equal(
        layers.read_kpis(spark, str(tmp_path / "gold")).select(schemas.KPI_KEY), rows
    )


def test_paths_overlap_only_when_nested(spark):
    storage.require_disjoint_paths(
        spark, "/lake/bronze", "/lake/bronze-compacted", None
    )
    with pytest.raises(ValueError, match="must be apart"):
        storage.require_disjoint_paths(
            spark, "/lake/bronze", "file:/lake/bronze/compacted"
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_create_temp_dir_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        storage.create_temp_dir(spark, str(tmp_path))


def test_with_settings_isolates_overrides_and_inherits_other_config(tuned):
    session = tuned(
        {"spark.sql.shuffle.partitions": 3, "spark.wellwarden.sliceSeconds": 60}
    )
    result_df = with_settings(session.range(5), {"spark.sql.shuffle.partitions": "2"})
    assert (
        result_df.count(),
        result_df.sparkSession.conf.get("spark.wellwarden.sliceSeconds"),
    ) == (5, "60")
    assert [
        s.conf.get("spark.sql.shuffle.partitions")
        for s in (session, result_df.sparkSession)
    ] == ["3", "2"]


def test_double_buffer_reuses_two_directories(spark):
    buffer, df, directories = scratch.DoubleBuffer(spark), spark.range(1), set()
    for _ in range(4):
        df = buffer.write(df.selectExpr("id + 1 AS id"))
        directories |= {Path(file).parent for file in df.inputFiles()}
    assert (df.first().id, len(directories)) == (4, 2)


def test_append_table_replace_rejects_non_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a table")
    with pytest.raises(ValueError, match="other than a table"):
        AppendTable(spark, str(tmp_path), COUNTS_SCHEMA).replace(
            table(spark, COUNTS_SCHEMA, EXISTING_ROWS)
        )
    assert (tmp_path / "notes.txt").exists()
