"""Tests for restoring global message order across topic partitions, using synthetic messages."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_rows_equal
from tests.made_up import Stopped, at, inject_crash_once, table
from wellwarden.sources import storage
from wellwarden.streaming.job import StreamJob
from wellwarden.streaming.resequence import RECORDS_SCHEMA, Resequencer
from wellwarden.streaming.sources import FolderSource


@pytest.fixture
def deliver(tuned, tmp_path):
    """Return a function that appends (partition, offset, hour, asset) records and runs the job from its checkpoints."""
    spark = tuned({"spark.sql.shuffle.partitions": 2})
    input_dir = str(tmp_path / "inbox")

    def run_batch(*batch):
        records = [
            (*position, at(f"21 0{hour}"), json.dumps({"asset_id": asset}).encode())
            for *position, hour, asset in batch
        ]
        if records:
            table(spark, RECORDS_SCHEMA, records).coalesce(1).write.mode(
                "append"
            ).parquet(input_dir)
        with StreamJob(spark, str(tmp_path / "checkpoints")) as job:
            resequencer = Resequencer(
                job, str(tmp_path / "ordered"), partitions=2, shards=2
            )
            resequencer.start(
                FolderSource(input_dir, schema=RECORDS_SCHEMA).read(spark)
            )
        return resequencer

    return run_batch


def read_sequence_numbers(resequencer):
    return resequencer.released.read().select(
        "topic_partition", "topic_offset", "asset_id", "asset_seq"
    )


@pytest.mark.parametrize("stopped_before", ["planned", "progress"])
def test_messages_are_buffered_for_lagging_partition_and_sequenced_exactly_once(
    deliver, monkeypatch, stopped_before
):
    assert not deliver(
        (1, 0, 2, "P"), (1, 1, 3, None), (1, 2, 5, "P")
    ).released.exists()

    inject_crash_once(
        monkeypatch,
        storage,
        "write_note",
        lambda _, path, text: stopped_before in path.rpartition("/")[2],
    )
    with pytest.raises(StreamingQueryException, match=Stopped.__name__):
        deliver((0, 0, 1, "P"), (0, 1, 3, None))
    # Partition 0 may still deliver more messages timestamped 03:00, which would sort before partition 1's.
    released_rows = [(0, 0, "P", 1), (1, 0, "P", 2), (0, 1, None, 1)]
    assert_rows_equal(read_sequence_numbers(deliver()), released_rows)

    resequencer = deliver((0, 2, 3, None), (0, 3, 4, "P"))
    for _ in range(2):
        resequencer.flush()
    assert_rows_equal(
        read_sequence_numbers(resequencer),
        [
            *released_rows,
            (0, 2, None, 2),
            (1, 1, None, 3),
            (0, 3, "P", 3),
            (1, 2, "P", 4),
        ],
    )
    assert resequencer.released.read().filter("payload IS NULL").isEmpty()
