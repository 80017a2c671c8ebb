"""Test near-duplicate detection with lattice hashing against a brute-force pairwise comparison."""

import math

import numpy as np

from tests.compare import assert_same_rows
from tests.llm import brute_force
from wardlake.llm.embedding_dedup import find_near_duplicate_vectors
from wardlake.llm.lattice import NEIGHBOURS, LatticeHash, nearest_e8
from wardlake.session import create_local_dataframe

SCHEMA = "vec_id bigint, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_e8(points)
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    # The 240 neighbours define the Voronoi cell, so it is enough to check that none is closer.
    assert (
        len(NEIGHBOURS) == 240 and ((points - nearest) @ NEIGHBOURS.T <= 1 + 1e-9).all()
    )


def test_pairs_at_threshold_collide_and_orthogonal_pairs_do_not():
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(1500, 64, 2))).Q
    queries, orthogonal = axes[..., 0], axes[..., 1]

    def collision_rate(candidates):
        query_cells, candidate_cells = (
            LatticeHash().cells(vectors, 0.2, np.zeros(1500, np.int64))
            for vectors in (queries, candidates)
        )
        return (
            (
                (query_cells[..., :1] == candidate_cells)
                | (candidate_cells[..., :1] == query_cells)
            )
            .any(axis=(1, 2))
            .mean()
        )

    assert collision_rate(0.98 * queries + math.sqrt(1 - 0.98**2) * orthogonal) > 0.99
    assert collision_rate(orthogonal) == 0


def test_multi_tile_cluster_and_long_chain_match_brute_force(spread_spark):
    rng = np.random.default_rng(2)
    cluster = np.ones(16) + rng.normal(0, 0.08, (150, 16))
    angles = np.arange(15) * 0.15
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 14)])
    vectors = np.concatenate(
        [rng.normal(size=(100, 16)), cluster, cluster[:20], chain * 1e-3, chain]
    )
    labels = (np.arange(len(vectors)) >= len(vectors) - len(chain)).astype(int)
    ids = rng.permutation(len(vectors)).tolist()
    df = create_local_dataframe(
        spread_spark, zip(ids, vectors.tolist(), labels.tolist(), strict=True), SCHEMA
    )

    adjacency = brute_force.cosine_adjacency(vectors, labels)
    component_ids = brute_force.min_reachable_ids(ids, adjacency)
    result_df = find_near_duplicate_vectors(
        df, within="label", slice_vectors=40
    ).select(*RESULT_COLUMNS)
    assert_same_rows(
        result_df,
        [
            (n, int(row.sum()), m, n == m)
            for n, row, m in zip(ids, adjacency, component_ids, strict=True)
        ],
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 1.0], None), (31, [1.0, 1.0], None)]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (2, [1.0, 1.0], 1),
        (2, [1.0, 1.0], 1),
        (None, [1e300, 1e300], 1),
        (3, [1e-300, 1e-300], 1),
    ]
    expected += [
        (2, 3, 2, True),
        (2, 3, 2, True),
        (None, 3, 2, False),
        (3, 3, 2, False),
    ]
    rows += [(4, [1.0, 1.0, 0.0], 1), (5, [-1.0, -1.0], 1), (None, [1.0, 0.0], 1)]
    expected += [(4, 0, 4, True), (5, 0, 5, True), (None, 0, None, True)]
    df = create_local_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", "'x' AS node", "'x' AS _found", "'x' AS n_links"
    )
    result_df = find_near_duplicate_vectors(df, within="label")
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS, "node", "_found"),
        [(*row, "x", "x") for row in expected],
    )


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(create_local_dataframe(spark, [], SCHEMA))
        .select(*RESULT_COLUMNS)
        .collect()
        == []
    )
