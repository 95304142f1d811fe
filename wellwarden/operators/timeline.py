"""Skew-resistant time series operators that never process a key's full history in a single task.

A window partitioned by asset would run the busiest asset on a single core. These operators instead bucket time into
slices and run in two phases: a window per key and slice, then a window per key over only each slice's aggregate or
boundary rows. Results do not depend on the slice width.

Timestamps must not be null.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from wellwarden.functions import times
from wellwarden.session import get_shuffle_partitions

SLICE_SETTING = "spark.wellwarden.sliceSeconds"

_SLICE = "_slice"
_WIDTHS = [60, 120, 300, 600, 1200, 1800, 3600, 7200, 10800, 21600]

# F.sum, F.min or F.max: an aggregate that gives the same result when applied again to its partial results.
Aggregator = Callable[[str], Column]


def slice_seconds(spark: SparkSession) -> int:
    """Return the configured slice width, or a default that shrinks as the shuffle partition count grows.

    Narrower slices shift work from the first phase to the second. The phases are balanced when the number of slices
    grows with the square root of the data size.
    """
    if configured := spark.conf.get(SLICE_SETTING, None):
        return int(configured)
    max_width = times.DAY / math.sqrt(get_shuffle_partitions(spark))
    return max((width for width in _WIDTHS if width <= max_width), default=_WIDTHS[0])


def _with_time_slice(
    df: DataFrame, time_col: str, width: int | None = None
) -> DataFrame:
    return df.withColumn(
        _SLICE,
        times.time_bucket_index(time_col, width or slice_seconds(df.sparkSession)),
    )


def _cumulative_window(window: WindowSpec, offset: int = 0) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _aggregate_columns(
    aggregators: Mapping[str, Aggregator], window: WindowSpec | None = None
) -> list[Column]:
    return [
        (agg(name).over(window) if window else agg(name)).alias(name)
        for name, agg in aggregators.items()
    ]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregators: Mapping[str, Aggregator],
    ties: Sequence[Column] = (),
    reverse: bool = False,
    include_own: bool = True,
) -> DataFrame:
    """Replace each column in ``aggregators`` with its running aggregate per key.

    ``reverse`` accumulates from the latest row backwards, and ``ties`` orders rows with the same timestamp.
    """
    direction = desc if reverse else asc
    sliced_df = _with_time_slice(df, time_col)
    prior_slices_window = _cumulative_window(
        Window.partitionBy(*keys).orderBy(direction(_SLICE)), -1
    )
    carryover_df = (
        sliced_df.groupBy(_SLICE, *keys)
        .agg(*_aggregate_columns(aggregators))
        .select(_SLICE, *keys, *_aggregate_columns(aggregators, prior_slices_window))
    )

    slice_window = Window.partitionBy(_SLICE, *keys).orderBy(
        "_own", direction(time_col), *ties
    )
    running_window = _cumulative_window(slice_window, 0 if include_own else -1)
    return (
        sliced_df.withColumn("_own", lit(True))
        .unionByName(
            carryover_df.withColumn("_own", lit(False)), allowMissingColumns=True
        )
        .withColumns(
            {name: agg(name).over(running_window) for name, agg in aggregators.items()}
        )
        .filter("_own")
        .select(df.columns)
    )


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    max_lag: int = 1,
    reverse: bool = False,
) -> DataFrame:
    """Add window columns that look at most ``max_lag`` rows back, or ahead if ``reverse``.

    Timestamps must be unique per key. Only the first ``max_lag`` rows of a slice depend on other slices, and only on
    their last ``max_lag`` rows.
    """
    order_by = desc(time_col) if reverse else asc(time_col)
    slice_window = Window.partitionBy(_SLICE, *keys).orderBy(order_by)
    flagged_df = _with_time_slice(df, time_col).withColumns(
        {
            "_head": lag(time_col, max_lag).over(slice_window).isNull(),
            "_tail": lead(time_col, max_lag).over(slice_window).isNull(),
        }
    )
    # Slices with at most max_lag rows are left to the second phase to avoid computing them twice.
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    long_slices = (
        flagged_df.withColumn("_long", count("*").over(full_slice_window) > max_lag)
        .filter("_long")
        .drop("_long")
    )
    interior_rows = (
        (flagged_df if max_lag == 1 else long_slices)
        .withColumns(build_columns(slice_window))
        .filter(~col("_head"))
    )
    boundary_rows = flagged_df.filter(col("_head") | col("_tail"))
    head_rows = boundary_rows.withColumns(
        build_columns(Window.partitionBy(*keys).orderBy(order_by))
    ).filter("_head")
    return interior_rows.unionByName(head_rows).drop(_SLICE, "_head", "_tail")


def with_next_time(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Add ``next_ts``, the key's next timestamp, or null on its last row. Timestamps must be unique per key."""
    return with_preceding(
        df,
        keys,
        time_col,
        lambda window: {"next_ts": lag(time_col).over(window)},
        reverse=True,
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    event_time_col: str,
    within: int,
    forward: bool = False,
    same_instant: bool = True,
) -> DataFrame:
    """Join each probe row to the nearest earlier event with the same key, or the nearest later one if ``forward``.

    Event columns are null if there is no match within a tolerance of ``within`` seconds. Events must be unique per
    key and timestamp. Both sides are unioned into one timeline, which avoids generating candidate pairs.
    """
    payload_cols = [
        event_time_col,
        *(name for name in events.columns if name not in (*keys, event_time_col)),
    ]
    event_rows = events.select(
        *keys, col(event_time_col).alias("_at"), struct(*payload_cols).alias("_event")
    )
    combined_df = probes.withColumn("_at", col(probe_time_col)).unionByName(
        event_rows, allowMissingColumns=True
    )
    is_probe = isnotnull(probe_time_col)
    nearest_df = with_running_aggregates(
        combined_df,
        keys,
        "_at",
        {"_event": F.min if forward else F.max},
        ties=[is_probe.asc() if same_instant else is_probe.desc()],
        reverse=forward,
    )
    event = col("_event")
    in_tolerance = F.abs(times.elapsed("_at", event[event_time_col])) <= within
    return nearest_df.filter(is_probe).select(
        *probes.columns,
        *(when(in_tolerance, event[name]).alias(name) for name in payload_cols),
    )


def aggregate_time_ranges(
    probes: DataFrame,
    samples: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    sample_time_col: str,
    offsets: tuple[int, int],
    aggregations: Mapping[str, tuple[Aggregator, Column]],
    include_end: bool = False,
) -> DataFrame:
    """For each probe row, aggregate its key's samples from ``offsets[0]`` to ``offsets[1]`` seconds after it.

    Each entry in ``aggregations`` pairs an aggregate function with its input expression. The result is null if the
    range has no samples. Probes must be unique per key and timestamp.

    A range is split into a suffix of one slice, zero or more full slices and a prefix of another. These partial
    aggregates are shared by all ranges, so each sample is processed once however many ranges contain it.
    """
    start, end = offsets
    aggregators = {name: agg for name, (agg, _) in aggregations.items()}
    values = [value.alias(name) for name, (_, value) in aggregations.items()]
    width = math.gcd(slice_seconds(probes.sparkSession), end - start)
    start_role = 0
    sample_role = 2
    end_role = 3 if include_end else 1
    role = col("_role")

    def make_endpoint(offset: int, endpoint_role: int) -> Column:
        return struct(
            times.add_seconds(probe_time_col, offset).alias("_at"),
            lit(endpoint_role).alias("_role"),
        )

    endpoints = probes.select(
        *keys,
        probe_time_col,
        inline(array(make_endpoint(start, start_role), make_endpoint(end, end_role))),
    )
    sample_rows = samples.select(
        *keys,
        col(sample_time_col).alias("_at"),
        lit(sample_role).alias("_role"),
        *values,
    )
    combined_df = _with_time_slice(
        endpoints.unionByName(sample_rows, allowMissingColumns=True), "_at", width
    )

    if num_full_slices := (end - start) // width - 1:
        prior_slices_window = (
            Window.partitionBy(*keys).orderBy(_SLICE).rangeBetween(-num_full_slices, -1)
        )
        carryover_df = (
            combined_df.groupBy(_SLICE, *keys)
            .agg(
                bool_or(role == end_role).alias("_closes"),
                *_aggregate_columns(aggregators),
            )
            .select(
                _SLICE,
                *keys,
                "_closes",
                *_aggregate_columns(aggregators, prior_slices_window),
            )
            .filter("_closes")
            .drop("_closes")
        )
        # The carryover row's null timestamp sorts first in its slice, so range ends include it and range starts do not.
        combined_df = combined_df.unionByName(carryover_df, allowMissingColumns=True)

    slice_window = Window.partitionBy(_SLICE, *keys)
    prefix_window = _cumulative_window(slice_window.orderBy("_at", "_role"))
    suffix_window = _cumulative_window(slice_window.orderBy(desc("_at"), desc("_role")))
    partial_aggs = {
        name: when(role == start_role, agg(name).over(suffix_window)).otherwise(
            agg(name).over(prefix_window)
        )
        for name, agg in aggregators.items()
    }
    endpoint_slices = combined_df.withColumn(
        "_edges", count(probe_time_col).over(slice_window)
    ).filter(col("_edges") > 0)
    return (
        endpoint_slices.withColumns(partial_aggs)
        .filter(isnotnull(probe_time_col))
        .groupBy(*keys, probe_time_col)
        .agg(*_aggregate_columns(aggregators))
    )


def runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    from_first: Sequence[str] = (),
    keep: Column | None = None,
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows with the same non-null ``value_col`` (gaps and islands).

    Each run has ``first_ts``, ``last_ts``, a ``samples`` count, ``next_ts`` from the row that follows it, and the
    ``from_first`` columns of its first row. ``keep`` filters runs on these columns and is applied as early as
    possible. Timestamps must be unique per key.
    """
    keep = lit(True) if keep is None else keep
    slice_window = Window.partitionBy(_SLICE, *keys).orderBy(time_col)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    change_points = (
        _with_time_slice(df, time_col)
        .withColumns(
            {
                "_changed": ~lag(value_col)
                .over(slice_window)
                .eqNullSafe(col(value_col)),
                "_previous_ts": lag(time_col).over(slice_window),
                "_place": row_number().over(slice_window),
                "_size": count("*").over(full_slice_window),
                "_end": F.max(time_col).over(full_slice_window),
            }
        )
        .filter("_changed")
    )
    segments = change_points.select(
        _SLICE,
        *keys,
        value_col,
        *from_first,
        (col("_place") == 1).alias("_head"),
        col(time_col).alias("first_ts"),
        coalesce(lead("_previous_ts").over(slice_window), "_end").alias("last_ts"),
        (
            coalesce(lead("_place").over(slice_window), col("_size") + 1)
            - col("_place")
        ).alias("samples"),
        lead(time_col).over(slice_window).alias("next_ts"),
    )

    # Boundary segments are merged in one window partition per key. The others are complete runs and stay distributed.
    is_boundary = col("_head") | isnull("next_ts")
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("first_ts")
    is_continuation = col("_head") & lag(value_col).over(merge_window).eqNullSafe(
        col(value_col)
    )
    return (
        segments.filter(is_boundary | keep)
        .withColumn("_lane", when(~is_boundary, col(_SLICE)))
        .withColumns(
            {
                "_opens": ~is_continuation,
                "next_ts": coalesce("next_ts", lead("first_ts").over(merge_window)),
            }
        )
        .withColumn(
            "_run",
            F.sum(col("_opens").cast("int")).over(_cumulative_window(merge_window)),
        )
        .groupBy(*keys, "_lane", "_run", value_col)
        .agg(
            *(min_by(name, "first_ts").alias(name) for name in from_first),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("samples").alias("samples"),
            max_by("next_ts", "first_ts").alias("next_ts"),
        )
        .drop("_lane", "_run")
        .filter(keep)
    )


def sessions(spans: DataFrame, keys: Sequence[str], max_gap_seconds: int) -> DataFrame:
    """Sessionize each key's spans by merging those at most ``max_gap_seconds`` apart.

    A span has ``first_ts``, ``last_ts`` and a ``samples`` count, and may have zero length. The slice width equals the
    maximum gap, so spans that start in the same slice always share a session and the first phase is a plain
    aggregation.
    """
    span_aggs = _aggregate_columns(
        {"first_ts": F.min, "last_ts": F.max, "samples": F.sum}
    )
    partial_sessions = (
        _with_time_slice(spans, "first_ts", max_gap_seconds)
        .groupBy(_SLICE, *keys)
        .agg(*span_aggs)
    )
    key_window = Window.partitionBy(*keys).orderBy("first_ts")
    gap_seconds = times.elapsed(
        F.max("last_ts").over(_cumulative_window(key_window, -1)), "first_ts"
    )
    return (
        partial_sessions.withColumn("_opens", gap_seconds > max_gap_seconds)
        .withColumn("_session", count_if("_opens").over(key_window))
        .groupBy(*keys, "_session")
        .agg(*span_aggs)
        .drop("_session")
    )


def as_spans(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Convert each row to a single-sample span, the input format of ``sessions``."""
    return df.select(
        *keys,
        col(time_col).alias("first_ts"),
        col(time_col).alias("last_ts"),
        lit(1).alias("samples"),
    )


def split_at_midnight(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Split each interval into one row per UTC ``event_date``, clipped to that day. Durations must be positive."""
    inclusive_end = times.add_seconds(end_col, -1 / times.MICROS_PER_SECOND)
    days = sequence(
        times.time_bucket_index(start_col, times.DAY),
        times.time_bucket_index(inclusive_end, times.DAY),
    )
    day = col("_day")
    daily_cols = {
        "event_date": times.epoch_day_to_date(day),
        start_col: greatest(start_col, times.period_start(day, times.DAY)),
        end_col: least(end_col, times.period_start(day + 1, times.DAY)),
    }
    return (
        intervals.withColumn("_day", explode(days)).withColumns(daily_cols).drop("_day")
    )
