"""Change data capture (CDC) journals for work orders and failures, with one row per insert, update or delete.

Each row is the full record after the change. The latest ``recorded_ts`` wins, with ties broken by the highest
``change_seq``. Every view aggregates before the shuffle, so frequently updated records do not cause skew.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lead,
    max_by,
    struct,
    when,
)

from wellwarden import schemas
from wellwarden.functions import times
from wellwarden.functions.columns import named_struct
from wellwarden.operators import cleaning, timeline


@dataclass(frozen=True)
class Journal:
    """A log of ``changes`` to records with a ``key`` and ``fields``, cast by ``typed`` and dated by column ``time``."""

    changes: DataFrame
    key: str
    fields: list[str]
    time: str
    typed: Callable[[DataFrame], DataFrame]

    def states(self, before: datetime | None = None) -> DataFrame:
        """Return the latest typed state of each non-deleted record, optionally from changes prior to ``before``."""
        changes = (
            self.changes
            if before is None
            else self.changes.filter(col("recorded_ts") < before)
        )
        return self._standing(
            changes.groupBy(self.key).agg(self._latest().alias("state"))
        )

    def days_changed(self, since: datetime) -> DataFrame:
        """Return the old and new asset-days of records whose latest state differs from that just before ``since``."""
        snapshots = self.changes.groupBy(self.key).agg(
            self._latest(col("recorded_ts") < since).alias("before"),
            self._latest().alias("after"),
        )
        changed_df = snapshots.filter(~col("before").eqNullSafe(col("after")))
        states = self._standing(
            changed_df.select(explode(array("before", "after")).alias("state"))
        )
        return cleaning.with_event_date(
            cleaning.drop_null_keys(states, self.time), self.time
        ).select(schemas.KPI_KEY)

    def daily_states(self) -> DataFrame:
        """Return each record's typed end-of-day state per change date, valid from ``known_from`` to ``known_until``."""
        change_date = times.to_utc_date("recorded_ts").alias("known_from")
        daily_df = self.changes.groupBy(self.key, change_date).agg(
            self._latest().alias("state")
        )
        record_window = Window.partitionBy(self.key).orderBy("known_from")
        return self._standing(
            daily_df.withColumn("known_until", lead("known_from").over(record_window))
        )

    def versions(self) -> DataFrame:
        """Return each record's SCD Type 2 history with ``valid_from`` and ``valid_to``, ignoring no-op updates."""
        states = self.changes.groupBy(self.key, "recorded_ts").agg(
            self._latest().alias("state")
        )
        typed_df = self.typed(
            states.select(
                self.key, "recorded_ts", isnotnull("state").alias("stands"), "state.*"
            )
        )
        versioned_df = typed_df.withColumn("version", struct("stands", *self.fields))
        runs = timeline.runs(
            versioned_df,
            [self.key],
            "recorded_ts",
            "version",
            keep=col("version.stands"),
        )
        validity_cols = [
            col("first_ts").alias("valid_from"),
            col("next_ts").alias("valid_to"),
        ]
        return runs.select(self.key, *validity_cols, "version.*").drop("stands")

    def _latest(self, condition: Column | None = None) -> Column:
        """Return an aggregate of the fields after the latest change, or null if it is a delete or there is none."""
        sort_key = named_struct(
            recorded_ts=col("recorded_ts"), change_seq=col("change_seq")
        )
        fields = when(~col("deleted").eqNullSafe(True), struct(*self.fields))
        return max_by(
            fields, sort_key if condition is None else when(condition, sort_key)
        )

    def _standing(self, states: DataFrame) -> DataFrame:
        return self.typed(
            states.filter(isnotnull("state")).select("*", "state.*").drop("state")
        )


def orders(changes: DataFrame) -> Journal:
    """Build the journal of work order changes from the maintenance system."""
    return Journal(
        changes,
        "order_key",
        schemas.WORK_ORDERS.names,
        "start_ts",
        cleaning.type_work_orders,
    )


def failures(changes: DataFrame) -> Journal:
    """Build the journal of failure log changes."""
    return Journal(
        changes,
        "failure_key",
        schemas.FAILURES.names,
        "failure_ts",
        cleaning.type_failures,
    )
