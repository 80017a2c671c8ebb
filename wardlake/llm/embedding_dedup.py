"""Group near-duplicate embeddings: generate candidate pairs with lattice LSH and verify them by exact cosine similarity.

Identical vectors are hashed once. Only cell keys are shuffled at first; vectors are then joined in only for
cells with multiple members. Oversized cells are split into slices, and each pair of slices (a *tile*) is
compared with one matrix multiplication. Tasks emit link counts and spanning edges rather than every matching pair.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    expr,
    forall,
    lit,
    lpad,
    posexplode,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from wardlake.functions.columns import column
from wardlake.llm import arrays
from wardlake.llm.blocks import Columns, in_blocks, map_blocks
from wardlake.llm.groups import label_components
from wardlake.llm.lattice import LatticeHash, is_first_collision
from wardlake.llm.rows import look_up
from wardlake.operators.components import find_min_reachable_nodes
from wardlake.operators.joins import salted_join
from wardlake.sources.scratch import ScratchSpace

SLICE_VECTORS = 256
_VECTORS_PER_BLOCK = 512
_VECTORS_PER_HASH_BATCH = 256
_MIN_DISTANCE = 1e-6


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = None,
    lsh: LatticeHash = LatticeHash(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    slice_vectors: int = SLICE_VECTORS,
) -> DataFrame:
    """Add ``n_links`` (count of directly linked rows), ``component_id`` (minimum id in the component) and ``kept``.

    Rows are linked only if their cosine similarity is at least ``min_cosine`` and they share a non-null value in
    the ``within`` column, if given. LSH may miss about 0.1% of pairs at the threshold, and fewer above it. Vectors
    that are null, empty or zero, or contain a null or non-finite value, are never linked; neither are vectors of
    different dimensions. Duplicate rows are linked like any identical vectors. ``kept`` is true when a row's id
    equals its ``component_id``. If all ids in a component are null, its id is null and all its rows are kept.
    """
    result_scratch = ScratchSpace(vectors_df.sparkSession)
    row_id = column(id_column)
    vector = column(vector_column)
    blocking_key = column(within) if within else lit(0)
    node_key = when(
        blocking_key.isNotNull() & _is_finite_nonzero(vector),
        _digest(blocking_key, vector),
    )
    comparator = _TileComparator(min_cosine, lsh)

    with ScratchSpace(vectors_df.sparkSession) as scratch:
        nodes_df = scratch.keep(
            vectors_df.select(node_key, row_id, vector, xxhash64(blocking_key))
            .toDF("node", "id", "vector", "salt")
            .dropna(subset="node")
            .groupBy("node", "vector", "salt")
            .agg(count("*").alias("n_rows"), F.min("id").alias("first"))
            .withColumn("cells", comparator.cells("vector", "salt"))
        )
        assignments_df, n_assignments = _assign_tiles(
            nodes_df, lsh, slice_vectors, scratch
        )
        tiles_df = assignments_df.join(
            nodes_df.select("node", "n_rows", "vector", "cells"), "node"
        )
        blocks_df = in_blocks(
            tiles_df, n_assignments / _VECTORS_PER_BLOCK, "cell", "low", "high"
        )
        links_df = scratch.keep(
            map_blocks(
                blocks_df, comparator.link, "node binary, root binary, n_links bigint"
            )
        )
        components_df = label_components(
            nodes_df, links_df.selectExpr("node AS a", "root AS b")
        )
        results_df = result_scratch.keep(
            nodes_df.join(
                links_df.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            .join(components_df, "node", "left")
            .selectExpr(
                "node",
                "n_rows - 1 + zeroifnull(n_links) AS n_links",
                "nvl(group_first, first) AS least_id",
            )
            .filter("n_links > 0")
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        min_id = coalesce(result.least_id, row_id)
        return {
            "n_links": zeroifnull(result.n_links),
            "component_id": min_id,
            "kept": row_id.eqNullSafe(min_id),
        }

    return look_up(
        vectors_df, results_df, {"node": node_key}, build_output_columns, salted_join
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _digest(*values: Column) -> Column:
    """Return a 16-byte hash of ``values``."""
    return unhex(
        concat(
            *(lpad(F.hex(xxhash64(lit(seed), *values)), 16, "0") for seed in range(2))
        )
    )


def _assign_tiles(
    nodes_df: DataFrame, lsh: LatticeHash, slice_vectors: int, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Assign each node to every tile ``(cell, low, high)`` containing its ``slice``; return the rows and their count.

    In an oversized cell, probe-only nodes (``is_guest``) go in the last slices, which are not paired with each other.
    """
    node_cells_df = nodes_df.select("node", posexplode("cells").alias("turn", "cell"))
    node_cells_df = node_cells_df.withColumn(
        "is_guest", col("turn") % (1 + lsh.n_probes) > 0
    )
    shared_cells_df, n_assignments = scratch.keep_summed(
        node_cells_df.groupBy("cell")
        .agg(count("*").alias("n"), count_if("is_guest").alias("n_guests"))
        .filter("n > greatest(n_guests, 1)")
        .selectExpr("cell", "n", f"if(n > {slice_vectors}, n_guests, 0) AS n_apart")
        .withColumn("home_slices", expr(f"ceil((n - n_apart) / {slice_vectors})"))
        .withColumn("guest_slices", expr(f"ceil(n_apart / {slice_vectors})")),
        expr("n * home_slices + (n - n_apart) * guest_slices"),
    )
    slice_expr = "if(is_apart, home_slices + pmod(xxhash64(node), guest_slices), pmod(xxhash64(node), home_slices))"
    paired_slices_expr = "sequence(0, home_slices + if(is_apart, 0, guest_slices) - 1)"
    assignments_df = (
        salted_join(node_cells_df, shared_cells_df, ["cell"], spread_by=["node"])
        .withColumn("is_apart", expr("is_guest AND guest_slices > 0"))
        .selectExpr(
            "node",
            "cell",
            f"{slice_expr} AS slice",
            f"explode({paired_slices_expr}) AS other",
        )
        .selectExpr(
            "node",
            "cell",
            "slice",
            "least(slice, other) AS low",
            "greatest(slice, other) AS high",
        )
    )
    return scratch.keep(assignments_df), n_assignments


@dataclass(frozen=True)
class _TileComparator:
    min_cosine: float
    hashing: LatticeHash

    def cells(self, vector_column: str, salt_column: str) -> Column:
        return arrow_udf(
            lambda vectors, salts: self._cells(vectors, salts.to_numpy()),
            "array<bigint>",
        )(vector_column, salt_column)

    def _cells(self, vectors: pa.ListArray, salts: np.ndarray) -> pa.ListArray:
        values, offsets = _normalize_vectors(vectors)
        lengths = np.diff(offsets)
        distance = max(math.sqrt(max(0.0, 2 - 2 * self.min_cosine)), _MIN_DISTANCE)
        cells = np.empty(
            (len(vectors), self.hashing.n_tables, 1 + self.hashing.n_probes), np.int64
        )
        order = np.argsort(lengths)
        for run in arrays.iter_runs(
            lengths[order], np.arange(len(order)) // _VECTORS_PER_HASH_BATCH
        ):
            rows = order[run]
            cells[rows] = self.hashing.cells(
                _gather_matrix(values, offsets, rows), distance, salts[rows]
            )
        return pa.ListArray.from_arrays(
            np.arange(len(offsets)) * math.prod(cells.shape[1:]), cells.ravel()
        )

    def link(self, block: pa.Table) -> Columns:
        """Return the linked row count and tile-local component ``root`` for each node with links in a tile."""
        block = block.sort_by(
            [(name, "ascending") for name in ("cell", "low", "high", "slice")]
        )
        cell, low, high, slice_ids, n_rows = (
            block[name].to_numpy()
            for name in ("cell", "low", "high", "slice", "n_rows")
        )
        values, offsets = _normalize_vectors(block["vector"].combine_chunks())
        cells = (
            block["cells"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(block), self.hashing.n_tables, -1)
        )
        n_links = np.zeros(len(block), np.int64)
        root = np.arange(len(block))
        for tile in arrays.iter_runs(cell, low, high):
            left_rows, right_rows = (
                tile.start + np.flatnonzero(slice_ids[tile] == side[tile])
                for side in (low, high)
            )
            if not len(left_rows) or not len(right_rows):
                continue
            is_similar = (
                _gather_matrix(values, offsets, left_rows)
                @ _gather_matrix(values, offsets, right_rows).T
                >= self.min_cosine
            )
            left, right = np.nonzero(is_similar & (left_rows[:, None] < right_rows))
            pairs = np.stack([left_rows[left], right_rows[right]])
            pairs = pairs[:, is_first_collision(cells, *pairs, cell[tile.start])]
            np.add.at(n_links, pairs.ravel(), n_rows[pairs[::-1].ravel()])
            root[tile] = tile.start + find_min_reachable_nodes(
                tile.stop - tile.start, pairs - tile.start
            )
        nodes = block["node"]
        linked_rows = np.flatnonzero(n_links)
        return {
            "node": nodes.take(linked_rows),
            "root": nodes.take(root[linked_rows]),
            "n_links": n_links[linked_rows],
        }


def _normalize_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize the vectors in double precision and return their flattened values and offsets."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = arrays.lengths_to_offsets(lengths)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths)
    return (
        values
        / np.repeat(np.sqrt(np.add.reduceat(values * values, offsets[:-1])), lengths),
        offsets,
    )


def _gather_matrix(
    values: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Gather the vectors at indices ``rows`` into a matrix. They must all have the same dimension."""
    return values[
        offsets[rows, None] + np.arange(offsets[rows[0] + 1] - offsets[rows[0]])
    ]
