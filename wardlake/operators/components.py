"""Connected components of a large graph, by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from wardlake.operators.joins import salted_join
from wardlake.sources.scratch import ScratchSpace

MAX_EDGES_IN_TASK = 500_000


def connected_components(
    edges_df: DataFrame, max_edges_in_task: int = MAX_EDGES_IN_TASK
) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected edges ``(a, b)``, ignoring self-loops.

    A component is identified by one of its nodes. Each iteration reads a materialized table and contracts
    every node into its minimum-hash neighbour, removing a steady fraction of the nodes regardless of
    path length. Single-task union-find takes over once at most ``max_edges_in_task`` edges remain.
    """
    scratch = ScratchSpace(edges_df.sparkSession)
    edges_df, n_edges = scratch.keep_counted(_simplify_edges(edges_df))
    contractions = []
    while n_edges > max_edges_in_task:
        leaders_df = scratch.keep(_select_leaders(edges_df, seed=len(contractions)))
        partly_relabelled_df = scratch.keep(
            _relabel_nodes(edges_df, "a", leaders_df).distinct()
        )
        edges_df, n_edges = scratch.keep_counted(
            _simplify_edges(_relabel_nodes(partly_relabelled_df, "b", leaders_df))
        )
        contractions.append(leaders_df)
    labels_df = scratch.keep(_union_find(edges_df))
    for leaders_df in reversed(contractions):
        labels_df = scratch.keep(_relabel_nodes(leaders_df, "component", labels_df))
    return labels_df


def find_min_reachable_nodes(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node in ``0..n_nodes-1``, given ``edges`` of shape (2, n).

    Runs in one task. Hooks each tree to its smallest adjacent root and compresses paths until no edge spans two trees.
    """
    roots = np.arange(n_nodes)
    while np.diff(edge_roots := roots[edges], axis=0).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    return (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum-hash node among itself and its neighbours."""
    hashed_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node"))
        for endpoint in "ab"
    ]
    return (
        edges_df.select(
            explode(array("a", "b")).alias("node"),
            least(*hashed_endpoints).alias("leader"),
        )
        .groupBy("node")
        .agg(F.min("leader")["node"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, node_column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_column`` with their labels, leaving unlabelled nodes unchanged."""
    labelled_df = salted_join(
        df,
        labels_df.selectExpr(f"node AS {node_column}", "component AS _label"),
        [node_column],
    )
    return labelled_df.withColumn(node_column, coalesce("_label", node_column)).select(
        *df.columns
    )


def _union_find(edges_df: DataFrame) -> DataFrame:
    node_type = edges_df.schema["a"].dataType.simpleString()

    def label_components(batches):
        if batches := list(batches):
            endpoints = pa.concat_arrays(
                [batch[endpoint] for endpoint in "ab" for batch in batches]
            ).dictionary_encode()
            nodes = endpoints.dictionary
            roots = find_min_reachable_nodes(
                len(nodes), endpoints.indices.to_numpy().reshape(2, -1)
            )
            yield pa.record_batch([nodes, nodes.take(roots)], ["node", "component"])

    return edges_df.coalesce(1).mapInArrow(
        label_components, f"node {node_type}, component {node_type}"
    )
