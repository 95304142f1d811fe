"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

Based on Pagh, "Locality-sensitive Hashing without False Negatives" (2016). For a radius r, each bit position gets a
non-zero vector of r + 1 bits, and each non-zero vector v selects the positions that are not orthogonal to it. Any r
positions are all orthogonal to some v, so two fingerprints that differ only there are equal under that mask.

Identical fingerprints are deduplicated into one graph node. Oversized buckets are split recursively on their unmasked
bits until they fit the size limit. No matching pair is missed, and pairwise comparison is limited to bounded buckets.
"""

from itertools import chain, cycle, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    create_map,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from wellwarden.functions.columns import named_struct
from wellwarden.llm.tasks import encode_utf8, with_computed_columns
from wellwarden.operators.components import connected_components
from wellwarden.operators.hot_keys import join_per_key
from wellwarden.schemas import LONG, build_schema
from wellwarden.sources.scratch import materialize

BITS = 64
SEED = 42
FINGERPRINTS = build_schema(fingerprint=LONG)

_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed SimHash: the bits set in more than half of the XXH64 hashes of the text's word shingles."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shifted = (
            words[start + shift : start + shift + _SHINGLE_BATCH_SIZE]
            for shift in range(shingle_size)
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add a 64-bit ``fingerprint`` of each full text, after lowercasing A to Z and splitting on ASCII whitespace.

    Every occurrence of a shingle counts. A text shorter than a shingle is one shingle; null or blank text gives zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [[simhash(text, shingle_words) for text in texts.to_pylist()]]

    return with_computed_columns(
        docs, encode_utf8(text_col), compute_fingerprints, FINGERPRINTS
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return signed masks extending ``base_mask``, so that any ``radius`` of its unset bits stay unset in some mask."""
    free_bits = [bit for bit in range(BITS) if not base_mask >> bit & 1]
    # Unit vectors come first, so that every mask gains a bit as long as more than ``radius`` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    bit_values = [-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in free_bits]
    extensions = (
        sum(
            value
            for value, u in zip(bit_values, cycle(vectors))
            if (u & v).bit_count() % 2
        )
        for v in vectors
    )
    return sorted({base_mask | extension for extension in extensions})


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = 128
) -> DataFrame:
    """Return all fingerprint pairs ``low`` < ``high`` within Hamming distance ``max_distance``. Pairs may repeat."""
    if max_distance < 0 or 2**max_distance > bucket_size:
        raise ValueError(
            "max_distance must be at least 0, and bucket_size at least 2 to that power"
        )
    pending, masks, pairs = (
        fingerprints.select("fingerprint", _long(0).alias("mask")),
        [0],
        None,
    )
    while masks:
        mask_entries = (
            (_long(mask), array(*map(_long, covering_masks(max_distance, mask))))
            for mask in masks
        )
        hashed = pending.select(
            "fingerprint",
            explode(create_map(*chain(*mask_entries))[col("mask")]).alias("mask"),
        )
        if pairs is not None:
            # Deduplicate: different masks can extend to the same mask, and a bucket of duplicates would never shrink.
            hashed = hashed.distinct()
        hashed = hashed.withColumn(
            "bucket", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
        )
        # Drop singleton buckets, which make up nearly all buckets in a corpus.
        candidate_buckets = hashed.groupBy("bucket").count().filter(col("count") > 1)
        members = materialize(join_per_key(hashed, candidate_buckets, "bucket"))
        new_pairs = _pairs_in_buckets(
            members.filter(col("count") <= bucket_size), max_distance
        )
        pairs = new_pairs if pairs is None else pairs.union(new_pairs)
        pending = members.filter(col("count") > bucket_size)
        masks = [row.mask for row in pending.select("mask").distinct().collect()]
    return pairs


def near_duplicate_groups(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    key: str = "doc_id",
    text_col: str = "text",
    bucket_size: int = 128,
) -> DataFrame:
    """Return each input row's key, ``fingerprint`` and ``component_id``, the smallest key in its connected component.

    Fingerprints match within Hamming distance ``max_distance``. Null and blank texts have fingerprint zero and are
    matched normally. Duplicate rows are preserved. Rows with null keys are matched too but never supply the component
    id, so it is null only if all keys in the group are. Empty input gives an empty result. Other columns are ignored.
    """
    fingerprints = with_fingerprints(
        docs.select(col(key).alias("id"), col(text_col).alias("text")), shingle_words
    )
    fingerprints = materialize(fingerprints.drop("text"))
    components = (
        _assign_components(fingerprints, max_distance, bucket_size)
        .filter("shared")
        .drop("shared")
    )
    grouped = join_per_key(fingerprints, components, "fingerprint", "left")
    return grouped.select(
        col("id").alias(key),
        "fingerprint",
        coalesce("first", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    key: str = "doc_id",
    text_col: str = "text",
    bucket_size: int = 128,
) -> DataFrame:
    """Keep exactly one row per group of ``near_duplicate_groups``, with its columns unchanged.

    The row with the smallest key is kept, with nulls ordered last. Ties are broken by a hash of the text, and exact
    duplicates are reduced to one row.
    """
    row_id = named_struct(
        unnamed=isnull(key), key=col(key), content=xxhash64(encode_utf8(text_col))
    )
    keyed = docs.select(
        row_id.alias("id"), col(text_col).alias("text"), struct("*").alias("row")
    )
    fingerprints = materialize(
        with_fingerprints(keyed, shingle_words).select("id", "fingerprint")
    )
    components = _assign_components(fingerprints, max_distance, bucket_size)
    # A string join key has the same type on both sides, so the join reuses the deduplication shuffle.
    join_key = concat_ws(":", "id.content", "id.key").alias("name")
    canonical_keys = (
        components.filter(col("first") == col("own"))
        .withColumnRenamed("own", "id")
        .select(join_key)
    )
    row_num = row_number().over(Window.partitionBy("name").orderBy("no_text"))
    deduplicated = (
        keyed.select(join_key, "row", isnull("text").alias("no_text"))
        .withColumn("copy", row_num)
        .filter("copy = 1")
    )
    return deduplicated.join(canonical_keys, "name", "left_semi").select("row.*")


def _assign_components(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Assign each distinct fingerprint to a connected component.

    ``own`` is the fingerprint's smallest id, ``first`` is the component's, and ``shared`` flags multi-row components.
    """
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("own"), count("*").alias("copies")
        )
    )
    roots = connected_components(
        find_similar_pairs(nodes, max_distance, bucket_size)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = materialize(nodes.join(roots, "fingerprint", "left"))
    connected = with_roots.filter(isnotnull("root"))
    isolated = with_roots.filter(isnull("root"))
    connected = join_per_key(
        connected, connected.groupBy("root").agg(F.min("own").alias("first")), "root"
    )
    all_nodes = connected.unionByName(isolated.withColumn("first", col("own")))
    return all_nodes.select(
        "fingerprint",
        "own",
        "first",
        (isnotnull("root") | (col("copies") > 1)).alias("shared"),
    )


def _pairs_in_buckets(members: DataFrame, max_distance: int) -> DataFrame:
    """Compare fingerprints pairwise within each bucket's array, so only matching pairs are exploded into rows."""

    def find_matches(low: Column) -> Column:
        matches = F.filter(
            "members",
            lambda high: (low < high)
            & (bit_count(low.bitwiseXOR(high)) <= max_distance),
        )
        return transform(matches, lambda high: named_struct(low=low, high=high))

    buckets = members.groupBy("bucket").agg(
        collect_list("fingerprint").alias("members")
    )
    return buckets.select(inline(flatten(transform("members", find_matches))))


def _long(value: int) -> Column:
    return lit(value).cast("long")
