import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.made_up import table
from wellwarden.llm import digests


def decode_bucket_levels(digest):
    high, low = (
        np.unpackbits(np.frombuffer(bytes.fromhex(digest[4:]), np.uint8))
        .reshape(2, -1)
        .astype(int)
    )
    return 2 * high + low


def reference_digest_distance(left, right):
    length_diff, q1_diff, median_diff = (
        abs(int(left[a:b], 16) - int(right[a:b], 16))
        for a, b in [(0, 2), (2, 3), (3, 4)]
    )
    bucket_distance = sum(
        6 if diff == 3 else diff
        for diff in abs(decode_bucket_levels(left) - decode_bucket_levels(right))
    )
    return min(
        6 * length_diff + q1_diff + median_diff + bucket_distance, digests.MAX_DISTANCE
    )


def compare_pairs(spark, pairs, metric):
    return table(spark, "a string, b string", pairs).select(
        "a", "b", metric(col("a"), col("b"))
    )


@pytest.mark.parametrize("length", [0, 1, 4, 300, 70_000])
def test_bucket_counts_include_all_triplets_in_each_window(length):
    text = random.Random(1).randbytes(length)
    tables = digests.hash_tables().tolist()
    padded = bytes(4) + text
    expected = [0] * digests.BUCKETS
    for start in range(length):
        for triplet_idx, triplet in enumerate(digests.TRIPLETS):
            first, second, third = (
                tables[offset][padded[start + offset]][triplet_idx]
                for offset in triplet
            )
            expected[first ^ second ^ third] += 1
    assert digests.bucket_counts(text).tolist() == expected


def test_bucket_counts_are_quantized_by_quartile():
    levels = decode_bucket_levels(digests.digest(LONG_TEXT.encode()))
    levels_by_count = levels[np.argsort(digests.bucket_counts(LONG_TEXT.encode()))]
    assert levels_by_count.tolist() == [level for level in range(4) for _ in range(64)]


def test_distance_matches_reference_and_is_capped(spark):
    rng = random.Random(2)
    hashes = [
        digests.digest(generate_text(rng, n_words, lang).encode())
        for n_words in (0, 1, 30, 3000)
        for lang in ("aa", "cc")
    ]
    pairs = [(a, b) for a in hashes for b in hashes]
    expected = [(a, b, reference_digest_distance(a, b)) for a, b in pairs]
    assert {0, digests.MAX_DISTANCE} < {distance for _, _, distance in expected}
    assert_rows_equal(
        compare_pairs(spark, [*pairs, (None, hashes[0])], digests.difference),
        [*expected, (None, hashes[0], None)],
    )


def test_similarity_decreases_as_more_text_is_replaced(spark):
    rng = random.Random(3)
    text = generate_text(rng, 900)[:4000]
    replacement = generate_text(rng, 900, "bb")
    hashes = [
        digests.digest((replacement[:n_chars] + text[n_chars:]).encode())
        for n_chars in (0, 40, 400, 2000, 4000)
    ]
    scores = {
        b: score
        for _, b, score in collect_rows(
            compare_pairs(spark, [(hashes[0], b) for b in hashes], digests.likeness)
        )
    }
    similarities = [scores[digest] for digest in hashes]
    assert (
        similarities == sorted(set(similarities), reverse=True)
        and similarities[0] == 1
        and similarities[-1] < 0.2
    )


def test_with_digests_hashes_full_text_of_edge_case_rows(spark):
    result_df = digests.with_digests(
        make_edge_case_documents(spark, "fingerprint")
    ).select("doc_id", "fingerprint")
    assert_rows_equal(
        result_df,
        [
            (doc_id, digests.digest(text.encode()) if text else "0" * 132)
            for doc_id, text, *_ in EDGE_CASE_ROWS
        ],
    )
    assert digests.with_digests(documents(spark, [])).isEmpty()
