import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.comparison import assert_rows_equal
from tests.llm.brute_force import label_connected_components
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.made_up import table
from wellwarden.llm import simhash


def reference_simhash(*shingles):
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def pairwise_hamming_distances(fingerprints):
    unsigned = np.array(fingerprints, np.int64).view(np.uint64)
    return np.bitwise_count(unsigned[:, None] ^ unsigned)


@pytest.mark.parametrize(
    ("text", "shingles"),
    [
        (" \t\n", []),
        ("One", ["one"]),
        (" ÄB\x0b\x0cC\r", ["Äb c"]),
        ("a\xa0b\x1cc d e f", ["a\xa0b\x1cc d e", "d e f"]),
        ("a a a a b", ["a a a", "a a a", "a a b"]),
    ],
)
def test_bit_is_set_by_strict_majority_of_shingles(text, shingles):
    assert simhash.simhash(text.encode(), 3) % 2**64 == reference_simhash(*shingles)


def test_last_shingle_of_long_text_affects_fingerprint():
    tied_text = b"a " * 70_000 + b"b " * 70_000
    assert simhash.simhash(tied_text, 1) % 2**64 == reference_simhash("a", "b")
    assert simhash.simhash(tied_text + b"b", 1) % 2**64 == reference_simhash("b")


@pytest.mark.parametrize("radius", range(4))
def test_masks_cover_all_bit_differences_within_radius(radius):
    for matched_bits in (0, simhash.covering_masks(radius)[0]):
        masks = simhash.covering_masks(radius, matched_bits)
        for flipped_bits in combinations(
            [1 << bit for bit in range(64) if not matched_bits >> bit & 1], radius
        ):
            assert any(mask & sum(flipped_bits) == 0 for mask in masks)


def test_oversized_buckets_are_split_without_losing_pairs(spark):
    rng = random.Random(1)
    fingerprints = sorted(
        {
            -7 ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(0, 4)))
            for _ in range(1500)
        }
    )
    pairs_df = simhash.find_similar_pairs(
        table(spark, "fingerprint long", [[value] for value in fingerprints]),
        2,
        bucket_size=8,
    )
    assert_rows_equal(
        pairs_df.distinct(),
        [
            (fingerprints[a], fingerprints[b])
            for a, b in zip(
                *np.triu(pairwise_hamming_distances(fingerprints) <= 2, 1).nonzero()
            )
        ],
    )


def test_groups_match_brute_force_comparison(as_if_large):
    rng, texts = random.Random(2), []
    for _ in range(12):
        words = generate_text(rng, 500).split()
        for _ in range(20):
            words[rng.randrange(500)] = generate_text(rng, 1)
            texts.append(" ".join(words))
    texts = rng.sample(texts + texts[:1] * 120, 360)
    fingerprints = [simhash.simhash(text.encode(), 3) for text in texts]
    roots = label_connected_components(pairwise_hamming_distances(fingerprints) <= 2)
    assert 12 < len(set(roots)) < len(set(fingerprints)) / 2
    assert_rows_equal(
        simhash.near_duplicate_groups(documents(as_if_large, texts)),
        zip(range(360), fingerprints, roots),
    )


def test_blank_texts_form_one_group_and_edge_case_rows_are_preserved(spark):
    groups_df = simhash.near_duplicate_groups(
        make_edge_case_documents(spark, "fingerprint", "component_id")
    )
    expected = (
        [(doc_id, True, 1) for doc_id in (1, 2, 3, None)]
        + [(4, False, 4)]
        + [(doc_id, False, 5) for doc_id in (5, 5, 6)]
    )
    assert_rows_equal(
        groups_df.selectExpr("doc_id", "fingerprint = 0", "component_id"), expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    extra_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [(None, "only without an id")] * 2 + [(5, "another text under a used id")],
    )
    docs = make_edge_case_documents(spark, "fingerprint", "copy").unionByName(
        extra_df, allowMissingColumns=True
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "copy"),
        [(1, "extra"), (4, "extra"), (5, "extra"), (5, None), (None, None)],
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()
