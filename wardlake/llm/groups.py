"""Group linked near-duplicates into connected components, each labeled with its minimum document id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.components import connected_components
from wardlake.operators.joins import salted_join
from wardlake.sources.scratch import ScratchSpace


def label_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge ``(a, b)`` with ``group_first``, the minimum ``first`` in its component.

    A node represents all documents with the same fingerprint or vector, and ``first`` is their minimum id.
    """
    scratch = ScratchSpace(nodes_df.sparkSession)
    components_df = scratch.keep(
        connected_components(edges_df).join(nodes_df.select("node", "first"), "node")
    )
    labels_df = scratch.keep(
        components_df.groupBy("component").agg(F.min("first").alias("group_first"))
    )
    return scratch.keep(
        salted_join(components_df, labels_df, ["component"]).select(
            "node", "group_first"
        )
    )
