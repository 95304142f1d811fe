"""Tests for raw files in external systems' formats. The files are synthetic, and some are deliberately malformed."""

import csv
import gzip
import json

import pytest
from py4j.protocol import Py4JJavaError

from tests.comparison import assert_rows_equal, collect_rows
from tests.made_up import at, table
from wellwarden import schemas
from wellwarden.plans import silver
from wellwarden.sources import layers, raw_files

READERS = [
    raw_files.read_telemetry,
    raw_files.read_work_orders,
    raw_files.read_failures,
    raw_files.stream_failures,
    layers.read_silver,
    layers.read_kpis,
]


@pytest.mark.parametrize("read", READERS)
def test_missing_input_error_includes_path(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read(spark, str(tmp_path / "nowhere"))


def test_unnumbered_lines_are_deduplicated_in_file_and_line_order_across_splits(
    tuned, tmp_path
):
    def make_jsonl(start, count):
        readings = [
            {
                "asset_id": f"P{line % 7}",
                "event_ts": "2025-04-21T00:00:00Z",
                "temperature_c": line,
            }
            for line in range(start, start + count)
        ]
        return "".join(json.dumps(reading) + "\n" for reading in readings)

    (tmp_path / "b.jsonl").write_text(make_jsonl(4, 200))
    (tmp_path / "a.jsonl").write_text(make_jsonl(0, 4))
    readings = silver.read_cleaned_feed(
        tuned({"spark.sql.files.maxPartitionBytes": 1000}), str(tmp_path)
    )
    assert_rows_equal(
        readings.select("asset_id", "temperature_c"),
        [(f"P{line}", float(line)) for line in range(7)],
    )


def test_malformed_line_is_kept_as_null_row_for_quality_gate(spark, tmp_path):
    feed = tmp_path / "feed.jsonl"
    feed.write_text(
        '{"asset_id": "P", "event_ts": "2025-04-21T00:00:00Z"}\n\n{"asset_id": "Q", "even\n'
    )
    assert_rows_equal(
        silver.read_cleaned_feed(spark, str(feed)).select(schemas.READING_KEY),
        [("P", at("21")), (None, None)],
    )


def write_csv(path, header, rows, line_terminator="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_terminator).writerows([header, *rows])


def test_work_orders_preserve_whitespace_and_special_characters(spark, tmp_path):
    note = ' see "log", line\\2 点検\rone\ntwo\r\nthree '
    write_csv(
        tmp_path / "a.csv",
        schemas.WORK_ORDERS.names,
        [("J1", "P", "2025-04-21 08:00:00", "", note, 45)],
    )
    write_csv(
        tmp_path / "b.csv",
        schemas.WORK_ORDERS.names,
        [("", "#Q", "soon", "2025-04-21T09:00:00Z", "", "NaN")],
    )
    expected = [
        ("J1", "P", at("21 08:00"), None, note, 45.0),
        (None, "#Q", None, at("21 09:00"), None, None),
    ]
    assert_rows_equal(raw_files.read_work_orders(spark, str(tmp_path)), expected)


def test_reads_work_orders_with_crlf_line_endings(spark, tmp_path):
    write_csv(
        tmp_path / "a.csv",
        schemas.WORK_ORDERS.names,
        [("J1", "P", "", "", "one\r\ntwo", 45)],
        "\r\n",
    )
    assert_rows_equal(
        raw_files.read_work_orders(spark, str(tmp_path)),
        [("J1", "P", None, None, "one\ntwo", 45.0)],
    )


def test_swapped_columns_raise_header_error(spark, tmp_path):
    header = ["asset_id", "work_order_id", *schemas.WORK_ORDERS.names[2:]]
    write_csv(tmp_path / "orders.csv", header, [("P", "J1", "", "", "", 45)])
    with pytest.raises(Py4JJavaError, match="header"):
        raw_files.read_work_orders(spark, str(tmp_path)).collect()


def test_reads_failures_from_json_array_or_json_lines(spark, tmp_path):
    log = [
        {"asset_id": "P", "failure_ts": "2025-04-21T08:00:00Z", "failure_type": "SEAL"},
        {"failure_ts": "soon"},
    ]
    (tmp_path / "log.json").write_text(json.dumps(log, indent=2))
    (tmp_path / "none.json").write_text("[]")
    (tmp_path / "log.jsonl").write_text("\n".join(map(json.dumps, log)))
    for pattern in ("*.json", "*.jsonl"):
        failures = raw_files.read_failures(spark, str(tmp_path / pattern))
        assert_rows_equal(failures, [("P", at("21 08:00"), "SEAL"), (None, None, None)])


def test_exported_failures_are_json_arrays_of_bounded_size(spark, tmp_path):
    log = [(f"P{i}", None, 'two\n"lines"') for i in range(25)]
    raw_files.write_failures(
        table(spark, schemas.FAILURES, log).coalesce(1),
        str(tmp_path / "log"),
        rows_per_file=10,
    )
    arrays = [
        json.loads(text)
        for path in (tmp_path / "log").glob("part-*")
        if (text := path.read_text())
    ]
    assert sorted(map(len, arrays)) == [5, 10, 10]
    assert sorted(
        tuple(failure.values()) for array in arrays for failure in array
    ) == sorted(log)


def test_exported_feed_is_compressed_into_files_of_bounded_size(spark, tmp_path):
    feed = [
        (None, f"P{line % 7}", "2025-04-21T00:00:00Z", float(line))
        for line in range(60_000)
    ]
    raw_files.write_telemetry(
        table(spark, schemas.FILE_FEED, feed).coalesce(1), str(tmp_path / "feed")
    )
    compressed = [
        path.read_bytes() for path in sorted((tmp_path / "feed").glob("part-*"))
    ]
    decompressed = [gzip.decompress(content) for content in compressed]
    assert [content.count(b"\n") for content in decompressed] == [50_000, 10_000]
    assert 5 * sum(map(len, compressed)) < sum(map(len, decompressed))
    reloaded_df = raw_files.read_telemetry(spark, str(tmp_path / "feed")).orderBy(
        "arrival"
    )
    assert collect_rows(reloaded_df.select(schemas.FILE_FEED.names[:4])) == feed
