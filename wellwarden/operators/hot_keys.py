"""Skew-tolerant joins and per-key iteration for data where a hot key has a large share of the rows."""

import math
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from wellwarden import schemas
from wellwarden.functions.columns import pushdown_barrier
from wellwarden.session import (
    get_setting_in_bytes,
    get_shuffle_partitions,
    create_local_df,
)
from wellwarden.sources.scratch import (
    DoubleBuffer,
    materialize,
    materialize_with_size,
    scratch_folder,
)

IN_ROW_SETTING = "spark.wellwarden.inRowValues"
_DEFAULT_IN_ROW_VALUES = 50_000

# Maximum in-row iterations. Keys that need more continue with distributed aggregations.
_IN_ROW_STEPS = 1_000

# Salt buckets collide when hashed to partitions, so load balances only if each is much smaller than a partition.
_SALTS_PER_PARTITION = 8


def _broadcast_limit(spark: SparkSession) -> int:
    return get_setting_in_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def join_per_key(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    scratch: str | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with a small, bounded row count per key, such as a model per asset.

    The lookup table is materialized to measure its size. Spark broadcasts it if it is within the session's broadcast
    threshold. Otherwise, keys with more than one shuffle partition's share of the rows are salted in proportion to
    their size. Iterative callers should pass their own ``scratch`` directory to reuse in every iteration.
    """
    spark = df.sparkSession
    lookup_df, size_bytes = materialize_with_size(lookup_df, scratch)
    if size_bytes <= _broadcast_limit(spark):
        return df.join(lookup_df, key, how)

    # There are always fewer hot keys than shuffle partitions, which bounds the rows to collect.
    top_counts = (
        df.rollup(key)
        .count()
        .orderBy(desc("count"))
        .limit(get_shuffle_partitions(spark) + 1)
        .collect()
    )
    total_rows = max((count for _, count in top_counts), default=0)
    return salted_join(
        df, lookup_df, key, how, compute_salt_counts(spark, top_counts, total_rows)
    )


def compute_salt_counts(
    spark: SparkSession, counts: Iterable[tuple[object, int]], total_rows: int
) -> dict[object, int]:
    """Return the salt bucket count for each key with more than one shuffle partition's share of ``total_rows``."""
    num_partitions = get_shuffle_partitions(spark)
    hot_keys = (
        (key, count)
        for key, count in counts
        if key is not None and num_partitions * count > total_rows
    )
    return {
        key: math.ceil(_SALTS_PER_PARTITION * num_partitions * count / total_rows)
        for key, count in hot_keys
    }


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    salt_counts: Mapping[object, int],
    split_by: str | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Join on ``key``, salting hot keys with the bucket counts in ``salt_counts``. ``strategy`` is an optional join hint.

    The salt comes from ``split_by``, a column that varies within a key, or else from the source partition ID, which
    can spread even identical rows. Both are deterministic across task retries.
    """
    spark = df.sparkSession
    num_salts = lit(1)
    if salt_counts:
        salt_schema = schemas.build_schema(
            **{key: df.schema[key].dataType}, _ways=schemas.LONG
        )
        salt_counts_df = broadcast(
            create_local_df(spark, list(salt_counts.items()), salt_schema)
        )
        df = df.join(salt_counts_df, key, "left")
        lookup_df = lookup_df.join(salt_counts_df, key, "left")
        num_salts = coalesce("_ways", num_salts)

    salt_source = xxhash64(split_by) if split_by else spark_partition_id()
    salt = pmod(
        salt_source,
        when(isnull(key), get_shuffle_partitions(spark)).otherwise(num_salts),
    )
    salted_df = df.withColumn("_salt", salt).drop("_ways")
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    ).drop("_ways")
    return salted_df.join(
        replicated_df.hint(strategy) if strategy else replicated_df, [key, "_salt"], how
    ).drop("_salt")


def iterate_per_key(
    df: DataFrame,
    key: str,
    initial_state: Column,
    terms: Callable[[Column, Column], dict[str, Column]],
    step: Callable[[Column, Column], Column],
) -> DataFrame:
    """Iteratively update a ``state`` struct per key from sums over ``value``, until its ``done`` field is true.

    Duplicate values are first counted into ``copies``. ``initial_state`` aggregates ``value`` and ``copies`` into the
    first state, ``terms(state, value)`` returns the named expressions to sum, and ``step(state, sums)`` returns the
    next state. There is no iteration limit, so ``step`` must guarantee termination.

    Keys with a bounded number of distinct values iterate within a single row. Larger keys, and any that have not
    converged by then, run each iteration as a distributed aggregation of the same expressions.
    """
    spark = df.sparkSession
    max_in_row_values = int(spark.conf.get(IN_ROW_SETTING, str(_DEFAULT_IN_ROW_VALUES)))
    value_counts = materialize(
        df.groupBy(key, "value").agg(F.count("*").alias("copies"))
    )
    initial_df = value_counts.groupBy(key).agg(
        initial_state.alias("state"), F.count("*").alias("distinct_values")
    )
    large_key_states = initial_df.filter(
        col("distinct_values") > max_in_row_values
    ).select(key, "state")
    if large_key_states.isEmpty():
        states = _iterate_in_rows(value_counts, key, initial_state, terms, step)
    else:
        small_key_values = join_per_key(
            value_counts, large_key_states.select(key), key, "left_anti"
        )
        states = _iterate_in_rows(
            small_key_values, key, initial_state, terms, step
        ).unionByName(large_key_states)

    states = materialize(states)
    state = col("state")
    remaining_df = states.filter(~state["done"])
    if remaining_df.isEmpty():
        return states

    value_counts = materialize(
        join_per_key(value_counts, remaining_df.select(key), key)
    )
    sums = struct(
        *(
            F.sum(term * col("copies")).alias(name)
            for name, term in terms(state, col("value")).items()
        )
    )
    buffer = DoubleBuffer(spark)
    scratch = scratch_folder(spark)
    while not (unconverged_df := remaining_df.filter(~state["done"])).isEmpty():
        joined_df = join_per_key(value_counts, unconverged_df, key, scratch=scratch)
        updated_df = joined_df.groupBy(key, "state").agg(sums.alias("sums"))
        updated_df = updated_df.select(key, step(state, col("sums")).alias("state"))
        remaining_df = buffer.write(
            remaining_df.filter(state["done"]).unionByName(updated_df)
        )
    return states.filter(state["done"]).unionByName(remaining_df)


def _iterate_in_rows(
    value_counts: DataFrame,
    key: str,
    initial_state: Column,
    terms: Callable[[Column, Column], dict[str, Column]],
    step: Callable[[Column, Column], Column],
) -> DataFrame:
    zeros = struct(
        *(lit(0.0).alias(name) for name in terms(col("state"), col("value")))
    )

    def update_state(state: Column, _: Column) -> Column:
        def add_terms(acc: Column, item: Column) -> Column:
            item_terms = terms(state, item["value"]).items()
            return struct(
                *(
                    (acc[name] + term * item["copies"]).alias(name)
                    for name, term in item_terms
                )
            )

        return when(state["done"], state).otherwise(
            aggregate("items", zeros, add_terms, lambda sums: step(state, sums))
        )

    items = collect_list(struct("value", "copies"))
    grouped_df = value_counts.groupBy(key).agg(
        initial_state.alias("state"), items.alias("items")
    )
    final_state = aggregate(
        sequence(lit(1), lit(_IN_ROW_STEPS)), col("state"), update_state
    )
    return grouped_df.select(key, pushdown_barrier(final_state).alias("state"))
