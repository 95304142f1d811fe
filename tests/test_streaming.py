"""Fault-tolerance tests for the streaming jobs: restarts, replayed batches, write failures and clock skew."""

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, assert_rows_equal, list_data_files
from tests.made_up import FAILURES_SCHEMA, ORDERS_SCHEMA, Stopped, at, message, table
from wellwarden import schemas
from wellwarden.plans import silver
from wellwarden.queries import streams
from wellwarden.queries.staging import StagingLake
from wellwarden.sources import layers, raw_files
from wellwarden.streaming import dedupe, events, ingest, live_tables, sources
from wellwarden.streaming.job import StreamJob

HOUR = timedelta(hours=1)
PRE_EPOCH_TS = at("21").replace(year=1969)
KAFKA_RECORD_SCHEMA = "partition int, offset long, timestamp timestamp, value binary"


@pytest.fixture
def session(tuned):
    return tuned({"spark.sql.shuffle.partitions": 2})


def start_silver(job, topic, stage):
    ingest.ingest(job, topic, stage.bronze, stage.silver)
    return layers.streamed_silver(stage.spark, stage.silver)


def start_dead_letters(job, topic, stage):
    ingest.route_dead_letters(job, topic, stage.bronze, stage.output)
    return ingest.dead_letter_table(stage.spark, stage.output)


def start_live_kpis(job, topic, stage):
    live_tables.live_kpis(
        job, topic, stage.data.orders(), stage.data.failure_log(), stage.gold
    )
    return layers.gold(stage.spark, stage.gold)


def start_unexplained_down(job, topic, stage):
    return events.unexplained_down(job, topic, stage.data.orders(), stage.output)


def start_confirmation(job, topic, stage):
    return events.failure_confirmation(
        job, topic, raw_files.stream_failures(stage.spark, stage.failures), stage.output
    )


def bind_stage_output(start_fn):
    return lambda job, topic, stage: start_fn(job, topic, stage.output)


# Job name -> (start function, storage-only columns, SQL for the expected table after all messages are processed).
JOBS = {
    "silver": (
        start_silver,
        "event_date message_seq run_id",
        streams.STREAM_INGEST_SQL,
    ),
    "dead letters": (start_dead_letters, "", streams.STREAM_DEAD_LETTERS_SQL),
    "live kpis": (start_live_kpis, "", streams.STREAM_LIVE_KPIS_SQL),
    "unexplained down": (
        start_unexplained_down,
        "",
        streams.STREAM_UNEXPLAINED_DOWN_SQL,
    ),
    "confirmation": (
        start_confirmation,
        "event_date",
        streams.STREAM_FAILURE_CONFIRMATION_SQL,
    ),
    "feed health": (
        bind_stage_output(live_tables.feed_health),
        "event_date",
        streams.STREAM_FEED_HEALTH_SQL,
    ),
    "latest state": (
        bind_stage_output(live_tables.latest_state),
        "shard",
        streams.STREAM_LATEST_STATE_SQL,
    ),
    "alerts": (
        bind_stage_output(live_tables.vibration_alerts),
        "event_date",
        streams.STREAM_VIBRATION_ALERTS_SQL,
    ),
    "sessions": (
        bind_stage_output(live_tables.reporting_sessions),
        "event_date",
        streams.STREAM_REPORTING_SESSIONS_SQL,
    ),
    "status changes": (
        bind_stage_output(events.status_changes),
        "",
        streams.STREAM_STATUS_CHANGES_SQL,
    ),
}


def delete_last_commits(checkpoint_dir):
    """Delete each query's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in checkpoint_dir.glob("*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_after_restart_is_exactly_once(session, awkward, tmp_path, name):
    start_fn, storage_columns, expected_sql = JOBS[name]
    stage = StagingLake(session, awkward)
    stage.export_failures()
    for messages_df in stage.messages_around(at("21 07:15")):
        delete_last_commits(tmp_path)
        topic = sources.replay(
            messages_df, stage.inbox, ["message_seq"], batches=1
        ).read(session)
        with StreamJob(session, str(tmp_path)) as job:
            output_table = start_fn(job, topic, stage)
    assert [progress.batchId for progress in job.queries[0].recentProgress] == [0, 1]
    assert_matches_sql(
        output_table.read().drop(*storage_columns.split()), expected_sql, awkward
    )


def make_message_stream(session, base_dir, *batches):
    """Return a stream with one micro-batch per list of messages."""
    for batch in batches:
        table(session, schemas.MESSAGES, batch).coalesce(1).write.mode(
            "append"
        ).parquet(str(base_dir / "inbox"))
    return sources.FolderSource(str(base_dir / "inbox"), files_per_batch=1).read(
        session
    )


def test_ingest_deduplicates_by_earliest_batch_and_accepts_late_readings(
    session, tmp_path
):
    first = [
        message(5, at("21"), "P", status="first"),
        message(6, at("21"), "P", status="same batch"),
    ]
    second = [
        message(1, at("30"), "P", at("21"), status="repeat"),
        message(7, at("30"), "P", at("12"), status="late"),
    ]
    with StreamJob(session, str(tmp_path / "checkpoints")) as job:
        topic = make_message_stream(session, tmp_path, first, second)
        ingest.ingest(job, topic, str(tmp_path / "bronze"), str(tmp_path / "silver"))
    assert layers.bronze(session, str(tmp_path / "bronze")).read().count() == 4
    assert_rows_equal(
        layers.read_silver(session, str(tmp_path / "silver")).select("status"),
        [("first",), ("late",)],
    )


def test_on_time_silver_is_stateless_and_keeps_all_on_time_readings(session, tmp_path):
    noon = at("21 12:00")
    far_future = at("21").replace(year=2044)
    batches = [
        [
            message(1, noon, "P", noon + HOUR),
            message(2, noon, "P", noon - HOUR),
            message(3, noon, "P", far_future),
        ],
        [message(4, noon, "P")],
        [message(5, noon, "P", noon - HOUR), message(6, noon, "Q", noon - HOUR)],
        [message(7, at("22"), "P"), message(8, at("22"), "Q", noon)],
        [message(9, at("23"), "P")],
        [
            message(10, noon, "P"),
            message(11, noon, "lagging"),
            message(12, PRE_EPOCH_TS, "P"),
        ],
    ]
    with StreamJob(session, str(tmp_path / "checkpoints")) as job:
        topic = make_message_stream(session, tmp_path, *batches)
        ingest.write_on_time_silver(
            job, topic, str(tmp_path / "silver"), str(tmp_path / "untimely")
        )

    expected = [
        ("P", ts) for ts in (noon - HOUR, noon, noon + HOUR, at("22"), at("23"))
    ] + [("Q", noon - HOUR)]
    expected += [("lagging", noon), ("P", PRE_EPOCH_TS)]
    assert_rows_equal(
        layers.read_silver(session, str(tmp_path / "silver")).select(
            schemas.READING_KEY
        ),
        expected,
    )
    assert_rows_equal(
        layers.bronze(session, str(tmp_path / "untimely")).read().select("message_seq"),
        [(3,), (8,)],
    )
    assert job.queries[0].lastProgress.stateOperators == []


def test_failed_query_stops_other_queries(session, tmp_path):
    def fail(*_):
        raise Stopped

    topic = make_message_stream(session, tmp_path, [message(1, at("21"), "P")])
    with pytest.raises(StreamingQueryException), StreamJob(
        session, str(tmp_path / "checkpoints"), "1 second"
    ) as job:
        ingest.write_bronze(job, topic, str(tmp_path / "bronze"))
        job.process("failing", topic, fail)
    assert job.queries and not any(query.isActive for query in job.queries)


def test_terminated_query_stops_other_queries(session, tmp_path):
    topic = make_message_stream(session, tmp_path, [message(1, at("21"), "P")])
    with StreamJob(session, str(tmp_path / "checkpoints"), "1 second") as job:
        ingest.ingest(job, topic, str(tmp_path / "bronze"), str(tmp_path / "silver"))
        job.catch_up()
        job.queries[0].stop()
    assert job.queries and not any(query.isActive for query in job.queries)


def test_replay_delivers_all_rows_in_order_across_batches(session, tmp_path):
    batches = []
    shuffled_df = session.range(300).orderBy(F.hash("id"))
    with StreamJob(session, str(tmp_path / "checkpoints")) as job:
        stream = sources.replay(
            shuffled_df, str(tmp_path / "inbox"), ["id"], batches=4
        ).read(session)
        job.process(
            "noting",
            stream,
            lambda batch, _: batches.append(sorted(row.id for row in batch.collect())),
        )
    assert len(batches) == 4 and sum(batches, []) == list(range(300))


def test_topic_source_starts_at_latest_offset_unless_timestamp_is_given():
    subscription = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "readings",
    }
    default_source = sources.TopicSource(*subscription.values())
    assert default_source.options() == {**subscription, "startingOffsets": "latest"}
    assert sources.TopicSource(
        *subscription.values(), since=at("21"), messages_per_batch=500
    ).options() == {
        **subscription,
        "startingTimestamp": "1745193600000",
        "startingOffsetsByTimestampStrategy": "latest",
        "maxOffsetsPerTrigger": "500",
    }


def test_converts_kafka_records_to_messages_in_offset_order(spark):
    records = [(0, 7, at("21"), b"a"), (1, 7, at("21"), b"b"), (0, 8, at("21"), None)]
    messages_df = sources.as_messages(table(spark, KAFKA_RECORD_SCHEMA, records))
    assert (
        messages_df.drop("topic_partition", "topic_offset").schema == schemas.MESSAGES
    )
    assert [row.payload for row in messages_df.orderBy("message_seq").collect()] == [
        b"a",
        b"b",
        None,
    ]


def test_processes_messages_in_arrival_order_across_partitions(session, tmp_path):
    sent = [
        (0, 1, "21 01:00", "RUNNING"),
        (1, 900, "21 02:00", "DOWN"),
        (0, 3, "21 03:00", "RUNNING"),
    ]
    records = [
        (*partition_offset, *message(0, at(ts), "P", status=status)[1:])
        for *partition_offset, ts, status in sent
    ]
    records.append(
        (0, 2, *message(0, at("21 02:01"), "P", at("21 02:00"), status="repeat")[1:])
    )
    table(session, KAFKA_RECORD_SCHEMA, records).write.parquet(str(tmp_path / "topic"))
    topic = sources.as_messages(
        session.readStream.schema(KAFKA_RECORD_SCHEMA).parquet(str(tmp_path / "topic"))
    )
    with StreamJob(session, str(tmp_path / "checkpoints")) as job:
        changes = events.status_changes(job, topic, str(tmp_path / "changes"))
        ingest.ingest(job, topic, str(tmp_path / "bronze"), str(tmp_path / "silver"))
    streamed_df = layers.read_silver(session, str(tmp_path / "silver"))
    for df in (
        changes.read(),
        streamed_df,
        silver.read_cleaned_bronze(session, str(tmp_path / "bronze")),
    ):
        assert_rows_equal(
            df.select("event_ts", "status"),
            [(at(ts), status) for *_, ts, status in sent],
        )


def test_counts_late_messages_and_quarantines_those_past_state_retention(
    session, tmp_path
):
    times = [
        [PRE_EPOCH_TS],
        [at("10"), at("21 12:00")],
        [at("21 06:00"), at("21 12:00"), at("10 01:00")],
    ]
    topic = make_message_stream(
        session,
        tmp_path,
        *([message(0, ts, "P", vibration_mm_s=5) for ts in batch] for batch in times),
    )
    with StreamJob(session, str(tmp_path / "checkpoints")) as job:
        sessions = live_tables.reporting_sessions(
            job, topic, str(tmp_path / "sessions")
        )
        alerts = live_tables.vibration_alerts(
            job, topic, str(tmp_path / "alerts"), window_hours=1
        )

    expected = [
        (ts, 1) for ts in (PRE_EPOCH_TS, at("10"), at("21 06:00"), at("21 12:00"))
    ]
    assert_rows_equal(sessions.read().select("session_start", "readings"), expected)
    assert_rows_equal(alerts.read().select("window_start", "high_readings"), expected)
    for sink in (sessions, alerts):
        assert_rows_equal(
            dedupe.late_readings_table(session, sink.path).read().select("event_ts"),
            [(at("10 01:00"),)],
        )
    dedupe_keys_df = session.read.parquet(
        str(tmp_path / "checkpoints" / "reporting_sessions" / "keys")
    )
    assert_rows_equal(
        dedupe_keys_df.select("event_ts"), [(at("21 06:00"),), (at("21 12:00"),)]
    )


def test_from_latest_skips_backlog_only_on_first_run(session, tmp_path):
    def run_job(*messages):
        with StreamJob(session, str(tmp_path / "checkpoints")) as job:
            source = sources.FolderSource(str(tmp_path / "inbox")).from_latest(
                session, job.checkpoints
            )
            make_message_stream(session, tmp_path, messages)
            ingest.write_bronze(job, source.read(session), str(tmp_path / "bronze"))

    make_message_stream(session, tmp_path, [message(1, at("25"), "backlog")])
    run_job(message(2, at("21"), "live"))
    make_message_stream(session, tmp_path, [message(3, at("22"), "while stopped")])
    run_job()
    bronze = layers.bronze(session, str(tmp_path / "bronze"))
    assert_rows_equal(bronze.read().select("asset_id"), [("live",), ("while stopped",)])

    corrupt_files(tmp_path.glob("bronze/*/arrival_date=2025-04-21/*.parquet"))
    assert_rows_equal(
        bronze.read(date(2025, 4, 22)).select("asset_id"), [("while stopped",)]
    )


def corrupt_files(files):
    """Overwrite the files with invalid data so that any read fails, and return their paths."""
    corrupted = set(files)
    assert corrupted
    for file in corrupted:
        file.write_bytes(b"corrupted for the test")
    return corrupted


def test_single_asset_batch_does_not_read_or_write_other_partitions(session, tmp_path):
    def run_job(*messages):
        topic = make_message_stream(session, tmp_path, messages)
        failure_stream = session.readStream.schema(FAILURES_SCHEMA).parquet(
            str(tmp_path / "log")
        )
        with StreamJob(session, str(tmp_path / "checkpoints")) as job:
            return (
                live_tables.latest_state(
                    job, topic, str(tmp_path / "latest"), shards=64 * messages[0][0]
                ),
                events.status_changes(job, topic, str(tmp_path / "changes"), shards=64),
                events.failure_confirmation(
                    job, topic, failure_stream, str(tmp_path / "confirmed")
                ),
            )

    table(session, FAILURES_SCHEMA, [("other", at("18"))]).write.parquet(
        str(tmp_path / "log")
    )
    run_job(message(1, at("18"), "other", status="DOWN"))
    corrupted = corrupt_files(tmp_path.glob("**/*=*/*.parquet"))
    table(session, FAILURES_SCHEMA, [("P", at("21"))]).write.mode("append").parquet(
        str(tmp_path / "log")
    )
    latest, changes, confirmed = run_job(message(2, at("21 01:00"), "P", status="DOWN"))

    assert (
        corrupted <= list_data_files(tmp_path)
        and latest.shards == 64
        and len(latest.partitions()) == 2
    )
    assert_rows_equal(changes.read(date(2025, 4, 21)).select("asset_id"), [("P",)])
    assert_rows_equal(
        confirmed.read_partitions(["2025-04-21"]).select("asset_id", "down_readings"),
        [("P", 1)],
    )


def test_unexplained_down_reads_orders_from_matching_shard_only(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(events, "scratch_folder", lambda _: str(tmp_path / "scratch"))
    orders_df = table(session, ORDERS_SCHEMA, [("J", "other", at("20"), at("22"))])
    topic = make_message_stream(session, tmp_path, [])
    with StreamJob(session, str(tmp_path / "checkpoints"), "200 milliseconds") as job:
        alerts = events.unexplained_down(
            job, topic, orders_df, str(tmp_path / "alerts"), shards=64
        )
        corrupt_files(list_data_files(tmp_path / "scratch"))
        make_message_stream(
            session, tmp_path, [message(1, at("21"), "P", status="DOWN")]
        )
        job.catch_up()
        job.stop()
    assert_rows_equal(alerts.read(), [("P", at("21"), None)])
