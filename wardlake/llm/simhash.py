"""Group near-duplicate texts whose SimHash fingerprints differ in a few bits, by searching BK-trees.

Fingerprints are split into ``radius + 2`` bit fields, so two within the radius share at least two fields (Manku,
Jain and Das Sarma, WWW 2007). Distinct fingerprints are sharded by each pair of fields, so every near-duplicate
pair shares a shard, and a fingerprint only queries the trees of its own shards. Trees are built on executors.
"""

from __future__ import annotations

import itertools
import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from wardlake.functions.columns import column
from wardlake.llm import arrays
from wardlake.llm.bk_tree import BKTree
from wardlake.llm.blocks import Columns, map_blocks
from wardlake.llm.groups import label_components
from wardlake.llm.rows import document_key, look_up, sanitize_text
from wardlake.operators.components import find_min_reachable_nodes
from wardlake.operators.joins import lookup_join, salted_join
from wardlake.sources.scratch import ScratchSpace

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
HASH_SEED = 42
TREE_SIZE = 512
MAX_BROADCAST_BYTES = 10 << 20
_MAX_BROADCAST_SHARDS = 100_000
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of a non-null text as a bigint: the bitwise majority of its shingles' XXH64 hashes.

    Shingles are consecutive words joined by a space, with ASCII letters lowercased; duplicates are counted. A text
    shorter than ``shingle_words`` words is a single shingle, and a text without words has the fingerprint 0.
    """
    return arrays.map_text_batches(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint", text
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each row's ``fingerprint``, its ``component_id``, and whether it ``is_first`` in that component.

    Fingerprints are connected if they differ in at most ``radius`` bits. A connected component's id is its minimum
    document id, or null if all are null. Texts without words share the fingerprint 0, and therefore a component.
    Rows with the same id and text get the same results, so all may be marked first; ``n_alike`` is their count.
    """
    key = document_key(id_column, text_column)
    hashed = docs.select(
        *key.values(),
        column(id_column),
        fingerprint(sanitize_text(text_column), shingle_words),
    )
    hashed = hashed.toDF(*key, "doc_id", "node")
    with ScratchSpace(docs.sparkSession) as scratch:
        members = scratch.keep(hashed.groupBy(*hashed.columns).count())
        nodes, n_nodes = scratch.keep_counted(
            members.groupBy("node").agg(expr("min(struct(id, tie, doc_id)) AS first"))
        )
        components = label_components(
            nodes, find_hamming_edges(nodes.select("node"), n_nodes, radius, scratch)
        )
        canonical_docs = scratch.keep(
            nodes.join(components, "node", "left").selectExpr(
                "node", "nvl(group_first, first) AS first"
            )
        )
        results = ScratchSpace(docs.sparkSession).keep(
            salted_join(
                members, canonical_docs, ["node"], spread_by=["tie"]
            ).selectExpr(
                "id",
                "tie",
                "node AS fingerprint",
                "first.doc_id AS component_id",
                "first.id = id AND first.tie = tie AS is_first",
                "count AS n_alike",
            )
        )
    return look_up(docs, results, key)


def find_hamming_edges(
    nodes: DataFrame,
    n_nodes: int,
    radius: int,
    scratch: ScratchSpace,
    tree_size: int = TREE_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return edges ``(a, b)`` giving a path between any two distinct ``node`` fingerprints within ``radius`` bits.

    A shard with more than ``tree_size`` fingerprints is split into several trees, and each fingerprint queries its
    own tree and the earlier ones. The trees are broadcast if their total size is at most ``max_broadcast_bytes``;
    otherwise they are shuffled to the tasks that search them. The edges are the same either way.
    """
    if not 0 <= radius <= 62:
        raise ValueError("radius must be between 0 and 62")
    members = nodes.select(
        "node",
        explode(_assign_shards(col("node"), radius, 2 * n_nodes / tree_size)).alias(
            "shard"
        ),
    )
    oversized_shards, n_oversized = scratch.keep_counted(
        members.groupBy("shard")
        .agg(ceil(count("*") / tree_size).alias("n_trees"))
        .filter("n_trees > 1")
    )
    members = lookup_join(
        members, oversized_shards, ["shard"], n_oversized <= _MAX_BROADCAST_SHARDS
    )
    members = members.selectExpr(
        "shard", "pmod(xxhash64(node), nvl(n_trees, 1)) AS tree", "node"
    )
    trees, n_bytes = scratch.keep_summed(
        map_blocks(
            members,
            _build_tree,
            "shard bigint, tree bigint, nodes binary, edges binary",
            "shard",
            "tree",
        ),
        expr("length(nodes) + length(edges)"),
    )
    queries = trees.selectExpr(
        "shard", "explode(sequence(0, tree)) AS tree", "nodes AS queries"
    )
    joined = queries.join(
        broadcast(trees) if n_bytes <= max_broadcast_bytes else trees, ["shard", "tree"]
    )
    return joined.mapInArrow(
        partial(_search_trees, radius=radius), "a bigint, b bigint"
    )


def _assign_shards(node: Column, radius: int, shards_per_table: float) -> Column:
    shards_per_table = max(1, math.ceil(shards_per_table))
    field_masks = [
        sum(1 << bit for bit in range(first_bit, 64, radius + 2))
        for first_bit in range(radius + 2)
    ]
    pair_masks = np.array(
        [a | b for a, b in itertools.combinations(field_masks, 2)], np.uint64
    ).view(np.int64)
    keys = (xxhash64(node.bitwiseAND(lit(int(mask)))) for mask in pair_masks)
    return array(
        *(
            pmod(key, lit(shards_per_table)) + table * shards_per_table
            for table, key in enumerate(keys)
        )
    )


def _build_tree(members: pa.Table) -> Columns:
    fingerprints = members["node"].to_numpy().view(np.uint64)
    tree = BKTree.build(fingerprints[np.argsort(arrays.mix64(fingerprints))])
    serialized = {
        "nodes": [tree.fingerprints.tobytes()],
        "edges": [tree.edges.tobytes()],
    }
    return {"shard": members["shard"][:1], "tree": members["tree"][:1], **serialized}


def _search_trees(batches, radius: int):
    """Search each tree and reduce its matches to at most one edge per fingerprint, preserving connectivity."""
    for batch in batches:
        match_edges = [np.empty((2, 0), np.uint64)]
        for queries, nodes, tree_edges in zip(
            batch["queries"], batch["nodes"], batch["edges"], strict=True
        ):
            tree = BKTree(
                np.frombuffer(nodes.as_py(), np.uint64),
                np.frombuffer(tree_edges.as_py(), np.int32),
            )
            matches = tree.search(np.frombuffer(queries.as_py(), np.uint64), radius)
            matched_nodes, node_idx = np.unique(matches, return_inverse=True)
            roots = matched_nodes[
                find_min_reachable_nodes(
                    len(matched_nodes), node_idx.reshape(matches.shape)
                )
            ]
            match_edges.append(
                np.stack([matched_nodes, roots])[:, matched_nodes != roots]
            )
        yield pa.record_batch(
            list(np.concatenate(match_edges, axis=1).view(np.int64)), ["a", "b"]
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    hashes, n_shingles = _shingle_hashes(texts, shingle_words)
    bin_offsets = arrays.segment_ids(n_shingles) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, word_offsets = arrays.split_words(pc.ascii_lower(texts))
    joined_words, byte_offsets = arrays.flatten(
        pc.binary_join_element_wise(words, b"", b" ")
    )
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    start_idx = arrays.concat_ranges(word_offsets[:-1], n_shingles)
    stop_idx = np.minimum(
        start_idx + shingle_words, np.repeat(word_offsets[1:], n_shingles)
    )
    data = joined_words.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    spans = zip(
        byte_offsets[start_idx].data, (byte_offsets[stop_idx] - 1).data, strict=True
    )
    return (
        np.fromiter(
            (hash_fn(data[low:high], HASH_SEED) for low, high in spans),
            "<u8",
            len(start_idx),
        ),
        n_shingles,
    )
