"""Assign records to shards by weighted rendezvous hashing, using only native Spark expressions.

Each shard scores a key as ``-weight / ln(u)``, where ``u`` is a uniform hash of the key and the shard, and the key goes
to the highest-scoring shard. Shards therefore receive keys in proportion to their weights. No score depends on the
other shards, so adding a shard only moves records into it, and removing one only moves that shard's records.
"""

import math
from collections import Counter
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    floor,
    lit,
    ln,
    row_number,
    struct,
    xxhash64,
    zip_with,
)

from wellwarden.functions.columns import named_struct
from wellwarden.llm.sampling import uniform
from wellwarden.operators.ranking import with_global_position
from wellwarden.session import get_shuffle_partitions, create_local_df

Shards = int | Mapping[int, float]

_RANGES_PER_PARTITION = 16


def shard_weights(shards: Shards) -> dict[int, float]:
    """Return validated weights by shard id. An integer means that many equally weighted shards, numbered from 0."""
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and every weight must be positive and finite"
        )
    return {shard: float(weight) for shard, weight in sorted(weights.items())}


def shard_for_key(key: Column, shards: Shards) -> Column:
    """Return the highest-scoring shard for a key. Keys of any type are hashed as strings, and null is a valid key."""
    weights = shard_weights(shards)
    key_hash = xxhash64(key.cast("string"))

    def score_shard(shard: Column, weight: Column) -> Column:
        return named_struct(bid=-weight / ln(uniform(key_hash, shard)), shard=shard)

    return array_max(
        zip_with(lit(list(weights)), lit(list(weights.values())), score_shard)
    )["shard"]


def assign_shards(df: DataFrame, shards: Shards, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard ordered by key hash.

    Rows with equal keys, including null, share a shard and get consecutive slots in unspecified order. Only the key
    affects the assignment, and empty input gives an empty result. The keys are read twice and must be deterministic.

    To avoid sending a whole shard to one task, each shard is split into hash ranges, which are counted from the key
    column and then numbered in parallel. If a hot key makes a range too large, numbering falls back to a range sort
    that can split the key across partitions, with the same result.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    ranges_per_shard = math.ceil(
        _RANGES_PER_PARTITION * num_partitions / len(shard_weights(shards))
    )
    key_str = col(key).cast("string")
    slot_hash = uniform(lit("slot"), key_str)
    sharded = df.select(
        struct("*").alias("row"),
        shard_for_key(key_str, shards).alias("shard"),
        floor(slot_hash * ranges_per_shard).alias("range"),
        named_struct(place=slot_hash, name=key_str).alias("order"),
    )

    # Safe to collect: one row per shard and range, so the size is bounded by configuration rather than data volume.
    counts_df = sharded.groupBy("shard", "range").count()
    range_counts = sorted(counts_df.collect())
    shard_sizes, range_offsets = Counter(), []
    for shard, range_id, count in range_counts:
        range_offsets.append((shard, range_id, shard_sizes[shard]))
        shard_sizes[shard] += count

    if any(
        count > max(shard_sizes.total() / num_partitions, _RANGES_PER_PARTITION)
        for _, _, count in range_counts
    ):
        shard_offsets = list(
            zip(shard_sizes, accumulate(shard_sizes.values(), initial=0))
        )
        offsets_df = create_local_df(
            spark, shard_offsets, counts_df.drop("range").schema
        )
        with_offsets = with_global_position(sharded, [col("shard"), col("order")]).join(
            broadcast(offsets_df), "shard"
        )
        slot = col("position") - col("count") - 1
    else:
        with_offsets = sharded.join(
            broadcast(create_local_df(spark, range_offsets, counts_df.schema)),
            ["shard", "range"],
        )
        slot = (
            col("count")
            + row_number().over(Window.partitionBy("shard", "range").orderBy("order"))
            - 1
        )
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return (
        with_offsets.withColumn("slot", slot)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def plan_rebalance(
    df: DataFrame, old_shards: Shards, new_shards: Shards, key: str = "doc_id"
) -> DataFrame:
    """Return rows that move when shards or weights change, with ``from_shard`` and ``to_shard``, without a shuffle."""
    assignments = df.withColumns(
        {
            "from_shard": shard_for_key(col(key), old_shards),
            "to_shard": shard_for_key(col(key), new_shards),
        }
    )
    return assignments.filter(col("from_shard") != col("to_shard"))


def write_shards(df: DataFrame, path: str, shards: Shards, key: str = "doc_id") -> None:
    """Write a new Parquet table partitioned by shard. Large shards are split across multiple tasks and files."""
    sharded = df.withColumn("shard", shard_for_key(col(key), shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
