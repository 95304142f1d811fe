"""Group assets that repeatedly fail together, which suggests a common cause such as a shared power supply.

Finding links between assets requires a self-join. Six optimizations limit its output size and skew:

* Timestamps that have exactly the same neighbours within the tolerance, such as those of a mass failure no longer
  than the tolerance, are normalized to the earliest of them. This preserves all co-occurrences.
* Failures are aggregated to one row per asset and time bucket (``moment``), however many alarms the asset raises in
  it. The bucket width equals the tolerance.
* Only sparse buckets, whose asset count (``crowd``) is at most ``small_crowd``, are self-joined directly. The rest
  are dense buckets.
* A link requires two days, so each asset probes dense buckets on all days except its peak day (``crowded_day``). A
  single fleet-wide failure therefore generates no pairs; that day is only checked for pairs found on another day.
* Equivalent assets (``twins``), which have identical rows in dense buckets, are collapsed into one node for that
  join, regardless of their other failures. A site that always fails as a whole therefore generates no internal pairs.
* The join on dense buckets is salted to spread each bucket across multiple tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from wellwarden.functions import times
from wellwarden.functions.columns import named_struct
from wellwarden.functions.numbers import or_zero
from wellwarden.operators import timeline
from wellwarden.operators.components import connected_components
from wellwarden.operators.hot_keys import join_per_key
from wellwarden.sources.scratch import materialize

_SEARCHERS_PER_TASK = 256
_BOTH_WAYS = [("low", "high"), ("high", "low")]


def common_cause_groups(
    failures: DataFrame, tolerance_seconds: int = 2, small_crowd: int = 32
) -> DataFrame:
    """Return each linked asset with its group id (the lowest asset id), group size and degree (``links``).

    Two assets are linked if they failed within the tolerance of each other on two or more UTC days. ``small_crowd``
    is the maximum asset count for a time bucket to be self-joined directly; it affects performance, not the result.
    """
    if times.DAY % tolerance_seconds:
        raise ValueError("the tolerance must divide a day")
    buckets = materialize(
        _find_shared_time_buckets(
            _normalize_failure_times(failures, tolerance_seconds), tolerance_seconds
        )
    )
    dense_buckets = buckets.filter(col("crowd") > small_crowd)
    sparse_buckets = buckets.filter(col("crowd") <= small_crowd)
    dense_degrees, dense_edges = _build_trip_links(dense_buckets, tolerance_seconds)
    additional_edges = materialize(
        _find_additional_links(sparse_buckets, dense_buckets, tolerance_seconds)
    )

    degrees = dense_degrees.union(
        additional_edges.select(explode(array("low", "high")), lit(1))
    )
    degrees = degrees.groupBy("asset_id").agg(F.sum("links").alias("links"))
    components = connected_components(dense_edges.union(additional_edges)).toDF(
        "asset_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    grouped = join_per_key(components, group_sizes, "group_id").join(
        degrees, "asset_id"
    )
    return grouped.select("asset_id", "group_id", "group_size", "links")


def _build_trip_links(
    dense_buckets: DataFrame, tolerance_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Return asset degrees (``links``) from dense buckets alone, and a reduced edge set with the same connectivity."""
    asset_buckets = materialize(_with_asset_summary(dense_buckets))
    assets = asset_buckets.select("asset_id", "history", "recurs").distinct()
    by_history = assets.groupBy("history", "recurs")
    nodes = materialize(
        by_history.agg(F.min("asset_id").alias("node"), count("*").alias("twins"))
    )
    representatives = nodes.select(col("node").alias("asset_id"), "twins")
    links = materialize(
        _find_linked_pairs(
            join_per_key(asset_buckets, representatives, "asset_id"), tolerance_seconds
        )
    )

    linked_assets = join_per_key(assets, _with_degree(nodes, links), "history")
    node_edges = links.select(
        col("low.asset_id").alias("low"), col("high.asset_id").alias("high")
    )
    member_edges = linked_assets.filter(col("node") < col("asset_id")).select(
        "node", "asset_id"
    )
    return linked_assets.select("asset_id", "links"), node_edges.union(member_edges)


def _find_additional_links(
    sparse_buckets: DataFrame, dense_buckets: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Return the (``low``, ``high``) pairs that are linked only when sparse buckets are included.

    Each pair's dense buckets are looked up from the asset that has fewer of them.
    """
    sparse_buckets = join_per_key(
        sparse_buckets, dense_buckets.groupBy("asset_id").count(), "asset_id", "left"
    )
    smaller_side_first = struct("a.count", "a.asset_id") < struct(
        "b.count", "b.asset_id"
    )
    sparse_pairs = sparse_buckets.alias("a").join(sparse_buckets.alias("b"), "moment")
    pair_day_cols = ["a.asset_id", col("b.asset_id").alias("partner"), "a.day"]
    sparse_pairs = materialize(
        sparse_pairs.filter(smaller_side_first & _is_co_occurrence(tolerance_seconds))
        .select(pair_day_cols)
        .distinct()
    )

    candidates = join_per_key(
        sparse_pairs.select("asset_id", "partner").distinct(), dense_buckets, "asset_id"
    )
    join_condition = [
        col("a.partner") == col("b.asset_id"),
        col("a.moment") == col("b.moment"),
    ]
    dense_pairs = (
        candidates.alias("a")
        .join(dense_buckets.alias("b"), join_condition)
        .filter(_is_co_occurrence(tolerance_seconds))
    )
    pair_days = sparse_pairs.unionByName(
        dense_pairs.select(*pair_day_cols, col("a.day").alias("trip_day")),
        allowMissingColumns=True,
    )
    is_additional = (F.min("day") < F.max("day")) & F.min("trip_day").eqNullSafe(
        F.max("trip_day")
    )
    pair_key = [
        least("asset_id", "partner").alias("low"),
        greatest("asset_id", "partner").alias("high"),
    ]
    return (
        pair_days.groupBy(pair_key)
        .agg(is_additional.alias("is_further"))
        .filter("is_further")
        .select("low", "high")
    )


def _is_co_occurrence(tolerance_seconds: int) -> Column:
    """Check whether rows ``a`` and ``b`` are different assets with a co-occurrence starting in their shared bucket."""

    def within_tolerance(left: str, right: str) -> Column:
        return col(f"{right}.first_ts") <= times.add_seconds(
            f"{left}.last_own_ts", tolerance_seconds
        )

    return (col("a.asset_id") != col("b.asset_id")) & (
        within_tolerance("a", "b") | within_tolerance("b", "a")
    )


def _normalize_failure_times(failures: DataFrame, seconds: int) -> DataFrame:
    """Map each failure to the first timestamp on its UTC day with the same earliest and latest neighbours.

    Neighbours are timestamps within ``seconds``. Only distinct timestamps are compared, so the rows per task are
    bounded by the number of microseconds in the tolerance.
    """
    ts = col("failure_ts")
    timestamps = materialize(failures.select(ts).distinct())
    bound_aggs = {"earliest": (F.min, ts), "latest": (F.max, ts)}
    bounds = timeline.aggregate_time_ranges(
        timestamps,
        timestamps,
        [],
        "failure_ts",
        "failure_ts",
        (-seconds, seconds),
        bound_aggs,
        True,
    )
    bounds_window = Window.partitionBy(*bound_aggs, times.to_utc_date(ts))
    ts_mapping = bounds.select(
        ts, F.min(ts).over(bounds_window).alias("event_ts")
    ).filter(col("event_ts") != ts)
    joined = join_per_key(failures, ts_mapping, "failure_ts", "left")
    return joined.select("asset_id", coalesce("event_ts", ts).alias("failure_ts"))


def _with_degree(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add the per-asset degree (``links``) to each node and drop nodes with degree zero.

    An asset links to all assets of adjacent nodes, and to the others in its own node if their failures recur.
    """
    directed_edges = [
        named_struct(node=col(f"{src}.asset_id"), partners=col(f"{dst}.twins"))
        for src, dst in _BOTH_WAYS
    ]
    external_degrees = (
        links.select(inline(array(*directed_edges)))
        .groupBy("node")
        .agg(F.sum("partners").alias("partners"))
    )
    degree = or_zero("partners") + when(col("recurs"), col("twins") - 1).otherwise(0)
    return (
        nodes.join(external_degrees, "node", "left")
        .withColumn("links", degree)
        .filter(col("links") > 0)
    )


def _find_linked_pairs(asset_buckets: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Return linked pairs as ``low`` and ``high`` structs, each holding ``asset_id`` and the node size (``twins``)."""
    node_fields = ["crowded_moments", "asset_id", "crowded_day", "twins"]
    node_structs = [
        struct(*(f"{side}.{name}" for name in node_fields)) for side in "ab"
    ]
    salt = pmod(xxhash64("asset_id"), ceil(col("crowd") / _SEARCHERS_PER_TASK))
    salted = asset_buckets.filter(col("day") != col("crowded_day")).withColumn(
        "task", salt
    )
    bucket_salts = salted.groupBy("moment").agg(collect_set("task").alias("tasks"))
    replicated = (
        join_per_key(asset_buckets, bucket_salts, "moment")
        .withColumn("task", explode("tasks"))
        .drop("tasks")
    )
    candidates = materialize(
        salted.alias("a")
        .join(replicated.alias("b"), ["moment", "task"])
        .filter(_is_co_occurrence(tolerance_seconds))
        .groupBy(
            least(*node_structs).alias("quieter"),
            greatest(*node_structs).alias("busier"),
        )
        .agg((F.min("a.day") < F.max("a.day")).alias("linked"))
    )

    unconfirmed = candidates.filter(
        ~col("linked") & (col("quieter.crowded_day") == col("busier.crowded_day"))
    )
    peak_day_buckets = asset_buckets.filter(col("day") == col("crowded_day"))
    join_condition = [
        col("busier.asset_id") == col("b.asset_id"),
        col("a.moment") == col("b.moment"),
    ]
    confirmed = (
        unconfirmed.join(
            peak_day_buckets.alias("a"), col("quieter.asset_id") == col("a.asset_id")
        )
        .join(peak_day_buckets.alias("b"), join_condition)
        .filter(_is_co_occurrence(tolerance_seconds))
    )
    endpoints = [
        struct(f"{side}.asset_id", f"{side}.twins") for side in ("quieter", "busier")
    ]
    pair_key = [least(*endpoints).alias("low"), greatest(*endpoints).alias("high")]
    return (
        candidates.filter("linked")
        .select(pair_key)
        .unionByName(confirmed.select(pair_key).distinct())
    )


def _find_shared_time_buckets(failures: DataFrame, seconds: int) -> DataFrame:
    """Return one row per asset and time bucket, for buckets shared by multiple assets.

    Each failure is also assigned to the previous bucket to detect co-occurrences across a boundary. Buckets with no
    failures of their own are dropped.
    """
    bucket_index = times.time_bucket_index("failure_ts", seconds)
    in_bucket_ts = when(col("moment") == bucket_index, col("failure_ts"))
    asset_buckets = (
        failures.withColumn("moment", explode(array(bucket_index, bucket_index - 1)))
        .groupBy("moment", "asset_id")
        .agg(
            F.min("failure_ts").alias("first_ts"),
            F.max(in_bucket_ts).alias("last_own_ts"),
        )
    )
    bucket_counts = asset_buckets.groupBy("moment").agg(
        count("*").alias("crowd"), count("last_own_ts").alias("starters")
    )
    shared_buckets = bucket_counts.filter(
        (col("crowd") > 1) & (col("starters") > 0)
    ).drop("starters")
    return join_per_key(asset_buckets, shared_buckets, "moment").withColumn(
        "day", floor(col("moment") * seconds / times.DAY)
    )


def _with_asset_summary(asset_buckets: DataFrame) -> DataFrame:
    """Add per-asset summary columns and drop assets that appear on only one day.

    ``crowded_day`` is the asset's peak day by total bucket size, and ``crowded_moments`` is its bucket count that day.
    ``recurs`` is true if it has in-bucket failures on multiple days. ``history`` is a 128-bit hash of all its rows,
    which is identical for equivalent assets.
    """
    digests = {
        name: xxhash64(lit(name), "moment", "first_ts", "last_own_ts")
        for name in ("upper", "lower")
    }
    daily_stats = asset_buckets.groupBy("asset_id", "day").agg(
        F.sum("crowd").alias("crowd"),
        count("*").alias("moments"),
        F.max("last_own_ts").alias("last_own_ts"),
        *(bit_xor(digest).alias(name) for name, digest in digests.items()),
    )
    asset_window = Window.partitionBy("asset_id")
    peak = F.max(struct("crowd", "day", "moments")).over(asset_window)
    summaries = daily_stats.select(
        "asset_id",
        "day",
        peak["day"].alias("crowded_day"),
        peak["moments"].alias("crowded_moments"),
        (count("last_own_ts").over(asset_window) > 1).alias("recurs"),
        named_struct(
            **{name: bit_xor(name).over(asset_window) for name in digests}
        ).alias("history"),
        count("*").over(asset_window).alias("days"),
    )
    return asset_buckets.join(
        summaries.filter(col("days") > 1).drop("days"), ["asset_id", "day"]
    )
