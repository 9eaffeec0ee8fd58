"""Compare nearest-neighbour search and near-duplicate detection with brute-force pairwise results."""

import math
from itertools import combinations

import numpy as np
import pytest

from annals.llm import jobs
from annals.llm.embedding_dedup import near_duplicate_vectors
from annals.llm.frames import TILE_KEYS, assign_tiles
from annals.llm.neighbours import _QuantisedVectors, nearest_neighbours
from tests.brute_force.basics import group_by
from tests.helpers import assert_same_rows, rows_of
from tests.llm.corpus import documents, find_connected_components, read_table_rows

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 12,
    [1.0] * 11 + [None],
    [1.0] * 11 + [math.nan],
    [1.0] * 11 + [-math.inf],
]


def make_embeddings_df(spark, rows):
    return documents(
        spark,
        rows,
        ["dimension", "visitor", "score", "content"],
        jobs.SCHEMAS["embeddings"],
    )


def usable(rows):
    return [
        (vec_id, np.array(vector), label)
        for vec_id, vector, label in {row[0]: row for row in rows}.values()
        if vec_id is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    ]


def generate_clustered_vectors(seed):
    """Generate embedding rows in loose and tight clusters, about a third of them with the same vector.

    Includes three different dimensionalities, extreme magnitudes, and invalid and duplicate rows.
    """
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(6, 12))
    vectors = [
        (centroids[n % 6] + rng.normal(size=12) * rng.choice([1e-4, 0.12, 1]))
        * (1 + n % 3)
        for n in range(200)
    ]
    vectors += [centroids[0]] * 100 + [
        centroids[1] * 1e30,
        centroids[1] * 1e-30,
        *rng.normal(size=(20, 2)),
        [1],
        [2],
        [-1],
    ]
    vectors = [np.float32(vector).tolist() for vector in vectors] + INVALID_VECTORS
    rows = [
        (int(n), vector, [0, 0, 0, 1, None][n % 5])
        for n, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    return [*rows, *rows[:5], (None, rows[0][1], 0)]


def reference_neighbours(queries, candidates, k):
    for query_id, query, _ in usable(queries):
        distances = [
            (math.dist(query, v), n)
            for n, v, _ in usable(candidates)
            if n != query_id and len(v) == len(query)
        ]
        yield from (
            (query_id, rank, n, score)
            for rank, (score, n) in enumerate(sorted(distances)[:k], 1)
        )


def reference_duplicates(rows, threshold):
    edges = [
        (id_a, id_b)
        for (id_a, a, label_a), (id_b, b, label_b) in combinations(usable(rows), 2)
        if label_a == label_b and label_a is not None and len(a) == len(b)
        if a @ b >= threshold * math.sqrt((a @ a) * (b @ b))
    ]
    endpoints = [vec_id for edge in edges for vec_id in edge]
    components = find_connected_components({row[0] for row in rows} - {None}, edges)
    return [
        (vec_id, endpoints.count(vec_id), root_id, vec_id == root_id)
        for vec_id, root_id in components.items()
    ]


@pytest.mark.parametrize(("block_values", "fan_in"), [(None, 256), (64 * 30, 3)])
def test_neighbours_match_brute_force(spark, block_values, fan_in):
    rows = generate_clustered_vectors(1)
    queries = [row for row in rows[::2] if not row[1] or abs(row[1][0]) < 1e20]
    result_df = nearest_neighbours(
        make_embeddings_df(spark, queries),
        make_embeddings_df(spark, rows),
        10,
        True,
        block_values,
        fan_in,
    )
    assert_same_rows(result_df, reference_neighbours(queries, rows, 10))


def test_query_matches_same_id_only_when_skip_own_is_disabled(spark):
    queries_df = make_embeddings_df(spark, [(1, [3.0], 0), (2, [1.0, 1.0], 0)])
    candidates_df = make_embeddings_df(spark, [(1, [1.0], 0)])
    assert rows_of(nearest_neighbours(queries_df, candidates_df, skip_own=False)) == [
        (1, 1, 1, 2.0)
    ]
    assert nearest_neighbours(queries_df, candidates_df).isEmpty()


@pytest.mark.parametrize("dimension", [1, 64, 2000])
def test_quantised_bounds_hold_and_are_tight(dimension):
    left, right = np.random.default_rng(dimension).normal(size=(2, 40, dimension))
    lower, upper = _QuantisedVectors.of(left).bounds(_QuantisedVectors.of(right))
    exact = np.linalg.norm(left[:, None] - right, axis=2)
    assert (
        (lower <= exact).all()
        and (exact <= upper).all()
        and (upper - lower).mean() < 0.03 * exact.mean()
    )


@pytest.mark.parametrize(
    ("threshold", "block_width", "cell_rows"),
    [(0.98, 8, 2048), (0.98, 2, 8), (0.7, 5, 16)],
)
def test_duplicates_match_brute_force_across_grid_settings(
    spark, threshold, block_width, cell_rows
):
    rows = generate_clustered_vectors(block_width)
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, rows), threshold, block_width, cell_rows
    )
    assert_same_rows(result_df, reference_duplicates(rows, threshold))


def test_sample_duplicates_match_brute_force(spark, corpus_dir):
    expected = reference_duplicates(
        read_table_rows(corpus_dir, "embeddings", "vec_id", "embedding", "label"), 0.98
    )
    assert_same_rows(jobs.similar_embeddings(spark, corpus_dir), expected)


def test_assign_tiles_covers_each_pair_once_with_bounded_tile_size(spark):
    df = spark.range(330).selectExpr(
        "id", "if(id < 300, NULL, id % 2) AS key", "id % 2 = 0 AS visitor"
    )
    by_tile = group_by(
        assign_tiles(df, ["key"], "id", "1", 30).collect(),
        lambda row: tuple(row[name] for name in TILE_KEYS),
    )
    pairs = [
        (a.id, b.id)
        for tile in by_tile.values()
        for a in tile
        for b in tile
        if a.visitor and not b.visitor
    ]
    assert sorted(pairs) == [(a, b) for a in range(0, 300, 2) for b in range(1, 300, 2)]
    assert max(map(len, by_tile.values())) < 100


def test_empty_tables(spark):
    empty_df = make_embeddings_df(spark, [])
    assert near_duplicate_vectors(empty_df).isEmpty()
    assert nearest_neighbours(
        make_embeddings_df(spark, [(1, [1.0], 0)]), empty_df
    ).isEmpty()
