"""Near-duplicate detection for embeddings using an exact metric range join.

For unit vectors, a cosine similarity of at least t means a distance of at most ``sqrt(2 - 2t)``. Sampled pivots
partition each group of vectors into Voronoi cells. By the triangle inequality, a vector can have a neighbor in another
cell only if it lies within that radius of their shared boundary, so only those vectors are replicated there. Each cell
is then joined independently. Based on Das Sarma, He and Chaudhuri, "ClusterJoin" (2014).

Pivot choice affects performance but never the result. Identical vectors are deduplicated before the join, skewed cells
are split into tiles of bounded size, and each tile emits link counts and a spanning forest instead of pairs. Pivots
prune well on clustered data; for uniformly distributed high-dimensional vectors, any exact join is close to quadratic.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    first,
    forall,
    greatest,
    inline,
    least,
    lit,
    lpad,
    pmod,
    posexplode,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from wellwarden.functions.columns import named_struct
from wellwarden.functions.numbers import is_finite, or_zero
from wellwarden.llm.sampling import uniform
from wellwarden.llm.tasks import share
from wellwarden.operators.components import connected_components
from wellwarden.operators.hot_keys import join_per_key
from wellwarden.schemas import LONG, STRING, build_schema
from wellwarden.sources.scratch import materialize

# Added to every bound so that rounding errors can cause an extra replica but never a missing one.
_ROUNDING_TOLERANCE = 1e-6
_DISTANCES_PER_BATCH = 2**16


def near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = 0.98,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    within: str | None = None,
    cell_size: int = 1024,
    max_pivots: int = 4096,
) -> DataFrame:
    """Cluster near-duplicate vectors and return each input row's key, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine``, their vectors have the
    same length, and their ``within`` values are equal and non-null. ``n_links`` counts the other directly linked rows,
    ``component_id`` is the smallest key in the connected component, and ``kept`` marks the row with that key.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, have no links. Duplicate rows are
    preserved and link to each other. A row with a null key can link, but never supplies a component ID and is not
    marked ``kept``. Empty input produces an empty result, and other columns are ignored.

    About one pivot is sampled per ``cell_size`` distinct vectors, up to ``max_pivots`` to bound the broadcast size.
    """
    if not (-1 <= min_cosine <= 1 and cell_size > 0 and max_pivots > 0):
        raise ValueError(
            "min_cosine must lie between -1 and 1, and cell_size and max_pivots be positive"
        )
    keyed_df = _assign_point_ids(df, key_col, vector_col, within)
    valid_df = keyed_df.dropna(subset="point")
    pivots = _sample_pivots(valid_df, cell_size, max_pivots)
    agg_exprs = [
        F.min("id").alias("own"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    ]
    points_df = valid_df.groupBy("point", "group").agg(*agg_exprs)
    points_df = materialize(
        _with_cells(points_df, pivots, math.sqrt(2 - 2 * min_cosine))
    )

    tiles_df = _partition_into_tiles(_explode_cell_members(points_df), 2 * cell_size)
    matches_df = materialize(
        tiles_df.groupBy("cell", "row", "column").applyInArrow(
            lambda tile_key, members: _join_tile(
                members, tile_key[1] == tile_key[2], min_cosine
            ),
            build_schema(point=STRING, links=LONG, lowest=STRING),
        )
    )

    edges_df = matches_df.select(
        col("lowest").alias("low"), col("point").alias("high")
    ).filter("low < high")
    roots_df = connected_components(edges_df).withColumnRenamed("node", "point")
    link_counts_df = (
        matches_df.groupBy("point")
        .agg(F.sum("links").alias("links"))
        .join(roots_df, "point")
    )
    n_links = or_zero("links") + col("copies") - 1
    nodes_df = points_df.join(link_counts_df, "point", "left")
    nodes_df = nodes_df.select(
        "point",
        "own",
        coalesce("root", "point").alias("root"),
        n_links.alias("n_links"),
    )
    nodes_df = materialize(nodes_df.filter("n_links > 0"))
    nodes_df = join_per_key(
        nodes_df, nodes_df.groupBy("root").agg(F.min("own").alias("first")), "root"
    )

    members_df = join_per_key(
        keyed_df.select("id", "point"),
        nodes_df.select("point", "n_links", "first"),
        "point",
        "left",
    )
    component_id = coalesce("first", "id")
    return members_df.select(
        col("id").alias(key_col),
        or_zero("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("id"), lit(False)).alias("kept"),
    )


def _assign_point_ids(
    df: DataFrame, key_col: str, vector_col: str, within: str | None
) -> DataFrame:
    """Assign each row a ``group`` of comparable vectors and a ``point`` deduplication key, null if it cannot link."""
    vector = col(vector_col)
    label = col(within).cast("string") if within else lit("")
    is_valid = (
        forall(vector, is_finite)
        & exists(vector, lambda value: value != 0)
        & label.isNotNull()
    )
    group = concat(size(vector).cast("string"), lit(":"), label)
    digest = concat(
        *(lpad(F.hex(xxhash64(lit(seed), group, vector)), 16, "0") for seed in range(2))
    )
    return df.select(
        col(key_col).alias("id"),
        group.alias("group"),
        when(is_valid, digest).alias("point"),
        vector.alias("vector"),
    )


def _sample_pivots(
    valid_df: DataFrame, cell_size: int, max_pivots: int
) -> dict[str, np.ndarray]:
    """Sample unit pivots in proportion to each group's distinct vectors. A group without pivots is a single cell."""
    n_distinct = valid_df.agg(approx_count_distinct("point")).first()[0]
    sample_key = uniform(lit("pivots"), "point")
    sample = valid_df.filter(
        sample_key < 1 / max(cell_size, n_distinct / max_pivots)
    ).dropDuplicates(["point"])
    sample = (
        sample.orderBy(sample_key).limit(max_pivots).select("group", "vector").toArrow()
    )
    vectors = sample["vector"].combine_chunks()
    return {
        group: _l2_normalize(vectors.take(indices))
        for group, indices in _rows_by_group(sample["group"]).items()
    }


def _with_cells(
    points_df: DataFrame, pivots: dict[str, np.ndarray], radius: float
) -> DataFrame:
    """Add a ``cells`` column with each point's primary cell, followed by any others where it may have a neighbor."""
    pivots_bc = share(points_df.sparkSession, pivots)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [[0]] * batch.num_rows
            for group, indices in _rows_by_group(batch["group"]).items():
                if group in pivots_bc.value:
                    assignments = cells_to_join(
                        _l2_normalize(batch["vector"].take(indices)),
                        pivots_bc.value[group],
                        radius,
                    )
                    for row, cell_ids in zip(indices, assignments):
                        cells[row] = cell_ids
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int32())))

    return points_df.mapInArrow(
        assign_cells, f"{points_df.schema.toDDL()}, cells array<int>"
    )


def _explode_cell_members(points_df: DataFrame) -> DataFrame:
    """Explode to one row per point and ``cell``. ``visitor`` flags replicas outside the point's primary cell."""
    exploded_df = points_df.select("*", posexplode("cells").alias("place", "number"))
    cell = concat_ws(":", "number", "group")
    return exploded_df.select(
        cell.alias("cell"),
        (col("place") > 0).alias("visitor"),
        "point",
        "copies",
        "vector",
    )


def cells_to_join(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> Iterator[list[int]]:
    """Yield each unit vector's primary cell (its nearest pivot), followed by the cells it must be replicated to.

    Replication between two cells is one-way, so each pair is compared once. The direction alternates to balance load.
    """
    cell_ids = np.arange(len(pivots))
    batch_size = max(_DISTANCES_PER_BATCH // len(pivots), 64)
    for start in range(0, len(unit_vectors), batch_size):
        dists = _pairwise_distances(unit_vectors[start : start + batch_size], pivots)
        nearest = dists.argmin(axis=1, keepdims=True)
        min_dists = np.take_along_axis(dists, nearest, axis=1)
        inter_pivot_dists = _pairwise_distances(pivots[nearest[:, 0]], pivots)
        # The first bound holds in any metric. The second, the distance to the bisecting plane, tightens it.
        near_boundary = dists - min_dists <= 2 * radius + _ROUNDING_TOLERANCE
        near_boundary &= (
            dists**2 - min_dists**2
            <= 2 * radius * inter_pivot_dists + _ROUNDING_TOLERANCE
        )
        can_replicate = (nearest != cell_ids) & (
            (nearest < cell_ids) == ((nearest + cell_ids) % 2 == 0)
        )
        for primary_cell, replica_mask in zip(
            nearest[:, 0].tolist(), near_boundary & can_replicate
        ):
            yield [primary_cell, *np.flatnonzero(replica_mask).tolist()]


def _partition_into_tiles(members_df: DataFrame, block_size: int) -> DataFrame:
    """Hash each cell's primary points, then its replicas, into blocks. A tile joins a primary block to a later block.

    The last replica block shares the diagonal (self-join) tiles, which avoids another copy of every primary point.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil(count_if(condition) / block_size)

    is_replica = col("visitor")
    primary_blocks = col("own_blocks")
    replica_blocks = col("foreign_blocks")
    block_counts = [
        count_blocks(~is_replica).alias("own_blocks"),
        count_blocks(is_replica).alias("foreign_blocks"),
    ]
    blocks_df = join_per_key(
        members_df,
        members_df.groupBy("cell").agg(*block_counts).filter(primary_blocks > 0),
        "cell",
    )
    point_hash = xxhash64("point")
    block = col("block")
    blocks_df = blocks_df.withColumn(
        "block",
        when(is_replica, primary_blocks + pmod(point_hash, replica_blocks)).otherwise(
            pmod(point_hash, primary_blocks)
        ),
    )
    max_tile_column = primary_blocks + greatest(replica_blocks, lit(1)) - 2
    paired_blocks = sequence(
        lit(0), when(is_replica, primary_blocks - 1).otherwise(max_tile_column)
    )

    def build_tile_key(other_block: Column) -> Column:
        column = when(block > max_tile_column, other_block).otherwise(
            greatest(block, other_block)
        )
        return named_struct(row=least(block, other_block), column=column)

    tiles_df = blocks_df.select("*", inline(transform(paired_blocks, build_tile_key)))
    return tiles_df.select(
        "cell",
        "row",
        "column",
        (block == col("row")).alias("in_row"),
        "point",
        "copies",
        "vector",
    )


def _join_tile(members: pa.Table, is_diagonal: bool, min_cosine: float) -> pa.Table:
    """Return each linked point's count of linked rows and the smallest point ID in its component within the tile."""
    members = members.sort_by("point")
    vectors = _rescale_vectors(members["vector"].combine_chunks())
    copies = members["copies"].to_numpy()
    in_row = members["in_row"].to_numpy()
    rows = np.flatnonzero(in_row)
    columns = np.flatnonzero(~in_row)
    self_join_pairs = (
        find_similar_pairs(vectors, rows, None, min_cosine) if is_diagonal else ()
    )

    link_counts = np.zeros(len(copies), np.int64)
    roots = np.arange(len(copies))
    for left, right in chain(
        self_join_pairs, find_similar_pairs(vectors, rows, columns, min_cosine)
    ):
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = _merge_components(roots, left, right)

    linked = np.flatnonzero(link_counts)
    ids = members["point"]
    return pa.table(
        {
            "point": ids.take(linked),
            "links": link_counts[linked],
            "lowest": ids.take(roots[linked]),
        }
    )


def find_similar_pairs(
    vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray | None, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield similar pairs between two index sets in bounded batches, self-joining ``rows`` if ``columns`` is None.

    A float32 prefilter drops pairs below the threshold by more than its error bound. The rest are checked in float64.
    """
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    unit_f32 = (vectors / np.sqrt(sq_norms)[:, None]).astype(np.float32)
    prefilter_threshold = min_cosine - (vectors.shape[1] + 4) * float(
        np.finfo(np.float32).eps
    )
    is_self_join = columns is None
    columns = rows if columns is None else columns
    right_f32 = unit_f32[columns]
    batch_size = max(_DISTANCES_PER_BATCH // max(len(columns), 1), 128)
    for start in range(0, len(rows), batch_size):
        batch_rows = rows[start : start + batch_size]
        column_offset = start if is_self_join else 0
        is_candidate = (
            unit_f32[batch_rows] @ right_f32[column_offset:].T >= prefilter_threshold
        )
        if is_self_join:
            is_candidate[:, : len(batch_rows)] &= batch_rows[:, None] < batch_rows
        left = batch_rows[is_candidate.any(axis=1)]
        right = columns[column_offset:][is_candidate.any(axis=0)]
        is_match = (
            vectors[left]
            @ vectors[right].T
            / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
            >= min_cosine
        )
        matches = np.nonzero(
            is_match & (left[:, None] < right) if is_self_join else is_match
        )
        yield left[matches[0]], right[matches[1]]


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges and return the smallest node in each node's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (compressed := roots[roots])).any():
            roots = compressed
    return roots


def _rows_by_group(groups: pa.Array) -> dict[str, list[int]]:
    rows = defaultdict(list)
    for row, group in enumerate(groups.to_pylist()):
        rows[group].append(row)
    return rows


def _rescale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to float64, scaled by powers of two to avoid overflow or underflow when squared."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    matrix = _rescale_vectors(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pairwise_distances(
    unit_vectors: np.ndarray, other_vectors: np.ndarray
) -> np.ndarray:
    return np.sqrt((2 - 2 * unit_vectors @ other_vectors.T).clip(min=0))
