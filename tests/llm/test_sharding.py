import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when
from xxhash import xxh64_intdigest

from tests.comparison import (
    assert_rows_equal,
    max_partition_share,
    get_query_plan,
    collect_rows,
)
from tests.llm.made_up import documents, make_edge_case_documents
from wellwarden.llm import sharding

WEIGHTS = {0: 1.0, 1: 1.0, 7: 2.0}


def keys(spark, count=6000):
    return spark.range(count, numPartitions=8).toDF("doc_id")


def reference_rendezvous_shard(key):
    key_hash = xxh64_intdigest(
        xxh64_intdigest(str(key).encode(), 42).to_bytes(8, "little"), 42
    )
    uniform_hashes = {
        shard: ((xxh64_intdigest(shard.to_bytes(4, "little"), key_hash) >> 12) + 0.5)
        / 2**52
        for shard in WEIGHTS
    }
    return max(
        WEIGHTS, key=lambda shard: -WEIGHTS[shard] / math.log(uniform_hashes[shard])
    )


def assert_contiguous_slots(sharded_df, expected_count):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sum(map(len, slots_by_shard.values())) == expected_count


def test_assignment_matches_rendezvous_hashing_and_respects_weights(spark):
    sharded_df = sharding.assign_shards(keys(spark), WEIGHTS)
    expected = [(key, reference_rendezvous_shard(key)) for key in range(6000)]
    assert_rows_equal(sharded_df.select("doc_id", "shard"), expected)
    assert Counter(shard for _, shard in expected) == pytest.approx(
        {0: 1500, 1: 1500, 7: 3000}, rel=0.08
    )
    assert_contiguous_slots(sharded_df, 6000)
    assert "Python" not in get_query_plan(sharded_df)


def test_rebalance_moves_records_only_to_or_from_changed_shard(spark):
    target_shards = collect_rows(
        sharding.plan_rebalance(keys(spark), 16, 17).select("to_shard")
    )
    assert set(target_shards) == {(16,)} and len(target_shards) == pytest.approx(
        6000 / 17, rel=0.2
    )
    assert set(
        collect_rows(
            sharding.plan_rebalance(keys(spark), WEIGHTS, {0: 1, 7: 2}).select(
                "from_shard"
            )
        )
    ) == {(1,)}
    assert set(
        collect_rows(
            sharding.plan_rebalance(keys(spark), WEIGHTS, WEIGHTS | {0: 3}).select(
                "to_shard"
            )
        )
    ) == {(0,)}


def test_slots_are_independent_of_partitioning_and_key_type(spark, tuned):
    string_keys_df = (
        keys(tuned({"spark.sql.shuffle.partitions": 3}))
        .select(col("doc_id").cast("string"))
        .repartition(5)
    )
    sharded_df = sharding.assign_shards(string_keys_df, 4).withColumn(
        "doc_id", col("doc_id").cast("long")
    )
    assert_rows_equal(sharded_df, collect_rows(sharding.assign_shards(keys(spark), 4)))


def test_slot_assignment_spreads_skewed_key_across_partitions(as_if_large):
    skewed_df = keys(as_if_large).withColumn(
        "doc_id", when(col("doc_id") % 2 == 0, col("doc_id"))
    )
    sharded_df = sharding.assign_shards(skewed_df, 2)
    assert_contiguous_slots(sharded_df, 6000)
    assert max_partition_share(sharded_df) < 1 / 3


def test_assigns_slots_to_all_edge_case_rows(spark):
    sharded_df = sharding.assign_shards(
        make_edge_case_documents(spark, "shard", "slot", "range", "order"), 3
    )
    assert_contiguous_slots(sharded_df, 8)
    assert (
        sharded_df.filter("doc_id = 5")
        .select("shard", "range", "`a.b`")
        .distinct()
        .count()
        == 1
    )
    assert sharding.assign_shards(documents(spark, []), 3).isEmpty()


def test_output_is_partitioned_by_shard(spark, tmp_path):
    sharding.write_shards(keys(spark, 200), str(tmp_path / "shards"), WEIGHTS)
    expected = [(key,) for key in range(200) if reference_rendezvous_shard(key) == 7]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards" / "shard=7")), expected
    )


@pytest.mark.parametrize("shards", [0, {}, {0: 0.0}, {0: math.nan}, {0: math.inf}])
def test_rejects_invalid_weights(shards):
    with pytest.raises(ValueError):
        sharding.shard_weights(shards)
