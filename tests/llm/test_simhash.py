"""SimHash fingerprints and near-duplicate groups match a brute-force all-pairs reference."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    collect_and_check_columns,
    documents,
    make_edge_case_rows,
    generate_text,
)
from wardlake.llm.bk_tree import BKTree
from wardlake.llm.simhash import find_hamming_edges, find_near_duplicate_groups
from wardlake.session import create_local_dataframe
from wardlake.sources.scratch import ScratchSpace


def generate_similar_fingerprints(n: int) -> list[int]:
    """Generate distinct fingerprints by flipping a few bits of earlier ones."""
    rng = random.Random(n)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < n:
        candidate = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
        )
        fingerprints += [candidate] * (candidate not in fingerprints)
    return fingerprints


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_finds_all_pairs_within_radius(radius):
    values = np.array(generate_similar_fingerprints(300), np.uint64)
    matches = BKTree.build(values[:200]).search(values, radius)
    query_indices, stored_indices = brute_force.hamming_adjacency(values, radius)[
        :, :200
    ].nonzero()
    assert sorted(map(tuple, matches.T)) == sorted(
        zip(values[query_indices], values[stored_indices], strict=True)
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_oversized_shards_preserve_connected_components(
    spread_spark, max_broadcast_bytes
):
    values = generate_similar_fingerprints(400)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    nodes_df = create_local_dataframe(spread_spark, zip(signed), "node bigint")
    edges_df = find_hamming_edges(
        nodes_df, len(values), 2, ScratchSpace(spread_spark), 4, max_broadcast_bytes
    )
    assert (
        "BroadcastHashJoin" in edges_df._jdf.queryExecution().executedPlan().toString()
    ) == bool(max_broadcast_bytes)
    adjacency = np.zeros((400, 400), bool)
    for src, dst in edges_df.collect():
        adjacency[signed.index(src), signed.index(dst)] = True
    expected = brute_force.min_reachable_ids(
        range(400), brute_force.hamming_adjacency(values, 2)
    )
    assert (
        brute_force.min_reachable_ids(range(400), adjacency | adjacency.T) == expected
    )


def test_edge_case_rows_and_near_duplicates(spark):
    near_duplicates = [
        (100 + n, generate_text(100, 900).upper() + f" ending\x0b{n}")
        for n in range(12)
    ]
    rows = collect_and_check_columns(
        find_near_duplicate_groups(
            documents(
                spark,
                [*make_edge_case_rows(), *near_duplicates, (99, "two\xa0words ONLY")],
            )
        )
    )
    assert len(rows) == len(make_edge_case_rows()) + 13
    fingerprints = [brute_force.simhash(row.text) for row in rows]
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    expected_component_ids = brute_force.min_reachable_ids(
        [row.doc_id for row in rows], brute_force.hamming_adjacency(fingerprints, 2)
    )
    assert [row.component_id for row in rows] == expected_component_ids
    assert all(row.is_first == (row.doc_id == row.component_id) for row in rows)
    assert [row.n_alike for row in rows if row.doc_id in (3, 4)].count(3) == 3
    assert len({row.fingerprint for row in rows if row.component_id == 100}) > 1


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
