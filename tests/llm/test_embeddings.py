import math

import numpy as np

from tests.comparison import assert_rows_equal
from tests.llm.brute_force import label_connected_components
from tests.llm.made_up import with_conflicting_columns
from tests.made_up import table
from wellwarden.llm import embeddings

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def test_near_duplicates_match_brute_force_across_cells_and_tiles(as_if_large):
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(500, 4))
    cluster = scattered[0] + rng.normal(size=(200, 4)) / 8
    vectors = rng.permutation(
        np.vstack(
            [scattered, cluster, np.tile(cluster[0], (300, 1)), 3 * scattered[:20]]
        )
    )
    labels = rng.integers(2, size=len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)

    df = table(
        as_if_large,
        VECTOR_SCHEMA,
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
    )
    result_df = embeddings.near_duplicate_vectors(df, within="label", cell_size=16)
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    assert_rows_equal(
        result_df,
        [
            (i, degrees[i], root, i == root)
            for i, root in enumerate(label_connected_components(adjacency))
        ],
    )


def test_cell_assignment_covers_each_similar_pair_once_and_prunes_distant_cells():
    vectors = np.random.default_rng(2).normal(size=(2000, 3))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cells = list(
        embeddings.cells_to_join(
            vectors, np.vstack([vectors[:60], vectors[:1]]), radius=0.1
        )
    )
    for left, right in zip(
        *np.nonzero(np.triu(vectors @ vectors.T >= 1 - 0.1**2 / 2, 1))
    ):
        (left_cell, *left_neighbors), (right_cell, *right_neighbors) = (
            cells[left],
            cells[right],
        )
        assert (left_cell == right_cell) + (left_cell in right_neighbors) + (
            right_cell in left_neighbors
        ) == 1
    assert np.mean([len(assigned_cells) for assigned_cells in cells]) < 2


def test_similarity_threshold_uses_double_precision():
    cosines = np.array([1, 0.98 + 1e-12, 0.98 - 1e-12])
    rotation = np.linalg.qr(np.random.default_rng(3).normal(size=(64, 2)))[0]
    vectors = (
        np.column_stack([cosines, np.sqrt(1 - cosines**2) * [0, 1, -1]]) @ rotation.T
    )
    ((left, right),) = embeddings.find_similar_pairs(vectors, np.arange(3), None, 0.98)
    assert (left.tolist(), right.tolist()) == ([0], [1])


def test_invalid_vectors_are_unmatched_and_edge_case_rows_are_preserved(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (12, [1.0, 1.0], None),
        (13, [1.0, 1.0], None),
        (14, [1.0, 1.0], 2),
        (15, [1.0, 1.0, 0.0], 1),
    ]
    rows += [
        (20, [1e300, 1e300], 1),
        (21, [1e-300, 1e-300], 1),
        (21, [1e-300, 1e-300], 1),
        (None, [1.0, 1.0], 1),
    ]
    result_df = embeddings.near_duplicate_vectors(
        with_conflicting_columns(table(spark, VECTOR_SCHEMA, rows), "kept"),
        within="label",
    )
    expected_matches = [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert_rows_equal(
        result_df,
        [(vec_id, 0, vec_id, True) for vec_id in range(16)] + expected_matches,
    )


def test_empty_input_returns_no_rows(spark):
    assert embeddings.near_duplicate_vectors(table(spark, VECTOR_SCHEMA, [])).isEmpty()
