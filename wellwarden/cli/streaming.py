"""Commands that run a streaming job on the telemetry topic."""

from pyspark.sql import DataFrame

from wellwarden import schemas
from wellwarden.sources import raw_files
from wellwarden.streaming import events, history, ingest, live_tables
from wellwarden.streaming.job import StreamJob
from wellwarden.streaming.resequence import Resequencer
from wellwarden.streaming.sources import FolderSource, TopicSource


def stream_ingest(
    job: StreamJob, messages: DataFrame, bronze: str, silver: str | None = None
) -> None:
    """Ingest the topic into bronze and, optionally, the streaming silver table."""
    with job:
        ingest.write_bronze(job, messages, bronze)
        if silver:
            ingest.write_silver(job, messages, silver)


def stream_timely_silver(
    job: StreamJob, messages: DataFrame, silver: str, untimely: str
) -> None:
    """Ingest the topic into the streaming silver table, quarantining messages that are too late or too early."""
    with job:
        ingest.write_on_time_silver(job, messages, silver, untimely)


def stream_dead_letters(
    job: StreamJob, messages: DataFrame, bronze: str, quarantine: str
) -> None:
    """Write valid messages to bronze and route the rest to a dead-letter table with a rejection reason."""
    with job:
        ingest.route_dead_letters(job, messages, bronze, quarantine)


def stream_kpis(
    job: StreamJob, messages: DataFrame, orders: str, failures: str, output: str
) -> None:
    """Incrementally update a separate gold KPI table from the topic."""
    downtime_dfs = raw_files.read_work_orders(
        job.spark, orders
    ), raw_files.read_failures(job.spark, failures)
    with job:
        live_tables.live_kpis(job, messages, *downtime_dfs, output)


def stream_health(job: StreamJob, messages: DataFrame, output: str) -> None:
    """Maintain hourly volume and lag metrics for the topic."""
    with job:
        live_tables.feed_health(job, messages, output)


def stream_latest(
    job: StreamJob, messages: DataFrame, output: str, shards: int | None = None
) -> None:
    """Maintain a table of the latest reading for each asset."""
    with job:
        live_tables.latest_state(job, messages, output, shards)


def stream_vibration_alerts(job: StreamJob, messages: DataFrame, output: str) -> None:
    """Maintain high-vibration alerts over sliding windows."""
    with job:
        live_tables.vibration_alerts(job, messages, output)


def stream_sessions(job: StreamJob, messages: DataFrame, output: str) -> None:
    """Sessionize each asset's readings into periods of continuous reporting."""
    with job:
        live_tables.reporting_sessions(job, messages, output)


def stream_status_changes(
    job: StreamJob, messages: DataFrame, output: str, shards: int | None = None
) -> None:
    """Append an event whenever an asset goes down or recovers."""
    with job:
        events.status_changes(job, messages, output, shards)


def stream_unexplained_down(
    job: StreamJob, messages: DataFrame, orders: str, output: str
) -> None:
    """Append an alert for each DOWN reading that no work order covers."""
    with job:
        events.unexplained_down(
            job, messages, raw_files.read_work_orders(job.spark, orders), output
        )


def stream_confirmations(
    job: StreamJob, messages: DataFrame, failures: str, output: str
) -> None:
    """Match failures streamed from a directory to the DOWN readings that confirm them."""
    with job:
        events.failure_confirmation(
            job, messages, raw_files.stream_failures(job.spark, failures), output
        )


def stream_order_history(
    job: StreamJob,
    order_changes: str,
    output: str,
    batch_size: int | None = None,
    shards: int | None = None,
) -> None:
    """Maintain the full version history of each work order from change records streamed from a directory."""
    change_source = FolderSource(
        order_changes, files_per_batch=batch_size, schema=schemas.ORDER_CHANGES
    )
    with job:
        history.work_order_history(job, change_source.read(job.spark), output, shards)


def stream_resequence(
    job: StreamJob,
    servers: str,
    topic: str,
    partitions: int,
    output: str,
    shards: int | None = None,
) -> None:
    """Assign per-asset sequence numbers to messages in arrival order across the partitions of a Kafka topic."""
    with job:
        Resequencer(job, output, partitions, shards).start(
            TopicSource(servers, topic).read(job.spark)
        )


def flush_resequence(job: StreamJob, partitions: int, output: str) -> None:
    """Flush the messages still buffered by stream-resequence, once the topic has ended."""
    Resequencer(job, output, partitions).flush()


COMMANDS = [
    stream_ingest,
    stream_timely_silver,
    stream_dead_letters,
    stream_kpis,
    stream_health,
    stream_latest,
    stream_vibration_alerts,
    stream_sessions,
    stream_status_changes,
    stream_unexplained_down,
    stream_confirmations,
    stream_order_history,
    stream_resequence,
    flush_resequence,
]
