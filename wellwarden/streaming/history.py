"""Work order version history (SCD Type 2), built from a change stream that may have late or duplicate records."""

from pyspark.sql import DataFrame

from wellwarden import schemas
from wellwarden.operators import journals
from wellwarden.operators.hot_keys import join_per_key
from wellwarden.schemas import LONG, TIMESTAMP, DOUBLE, STRING, build_schema
from wellwarden.streaming.job import StreamJob
from wellwarden.streaming.shards import ShardedTable

_VERSIONS_SCHEMA = build_schema(
    build_schema(
        order_key=LONG,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        work_order_id=STRING,
        asset_id=STRING,
    ),
    build_schema(
        start_ts=TIMESTAMP, end_ts=TIMESTAMP, issue_code=STRING, downtime_minutes=DOUBLE
    ),
)


def work_order_history(
    job: StreamJob, changes: DataFrame, path: str, shards: int | None = None
) -> ShardedTable:
    """Maintain each order's versions with their validity intervals.

    A late change can turn a no-op update into a real version, so the raw changes are stored alongside the history.
    Each batch appends to this journal and rebuilds the versions of its own orders, so replays are idempotent.
    """
    history = ShardedTable.open(job, path, _VERSIONS_SCHEMA, "order_key", shards)
    journal = ShardedTable.open(
        job,
        f"{path}/_journal/changes",
        schemas.ORDER_CHANGES,
        "order_key",
        history.shards,
    )

    def apply_changes(batch_df: DataFrame, batch_label: str) -> None:
        if history.recover() == batch_label:
            return
        journal.append(batch_df)
        affected_shards = history.partitions_of(batch_df)
        order_keys = batch_df.select("order_key").distinct()
        unchanged_versions = join_per_key(
            history.read_partitions(affected_shards),
            order_keys,
            "order_key",
            "left_anti",
            history.scratch,
        )
        rebuilt_versions = history.with_shard(
            journals.orders(journal.read_for(batch_df)).versions()
        )
        history.replace_partitions(
            unchanged_versions.unionByName(rebuilt_versions),
            affected_shards,
            batch_label,
        )

    job.process("work_order_history", history.with_shard(changes), apply_changes)
    return history
