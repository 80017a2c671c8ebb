"""Fuzzy-join strings by edit distance, without a cross join.

If a string is split into ``k + 1`` segments, any string within ``k`` edits contains one of them unchanged, near its
original position (Li, Deng, Wang and Feng, "Pass-Join", PVLDB 5, 2011). An equi-join on segments therefore finds
every candidate pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, length, levenshtein, lit, sequence

from wardlake.operators.joins import salted_join


def find_pairs_within_edit_distance(
    query_df: DataFrame, reference_df: DataFrame, max_edits: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct ``(*by, text, known_text, distance)`` with Levenshtein distance at most ``max_edits``.

    Both inputs need a ``text`` column. Only rows with equal blocking keys (``by``) are compared. Nulls never match.
    """
    n_segments = max_edits + 1

    def explode_segments(texts_df: DataFrame) -> DataFrame:
        bounds = {
            "first": f"size * segment DIV {n_segments}",
            "stop": f"size * (segment + 1) DIV {n_segments}",
        }
        segments_df = texts_df.withColumn(
            "segment", explode(sequence(lit(0), lit(max_edits)))
        )
        return segments_df.withColumns(
            {name: expr(bound) for name, bound in bounds.items()}
        )

    query_df, reference_df = (
        df.select(*by, "text").dropna().distinct() for df in (query_df, reference_df)
    )
    segment_index = explode_segments(
        reference_df.withColumn("size", length("text"))
    ).selectExpr(
        *by,
        "size",
        "segment",
        "substr(text, first + 1, stop - first) AS piece",
        "text AS known_text",
    )
    lengths_sql = f"explode(sequence(greatest(length(text) - {max_edits}, 0), length(text) + {max_edits})) AS size"
    # Limit the shifts: some unchanged segment i has at most i edits before it and max_edits - i edits after it.
    probes = (
        explode_segments(query_df.selectExpr("*", lengths_sql))
        .selectExpr("*", "explode(sequence(-segment, segment)) AS shift")
        .filter(
            f"abs(length(text) - size - shift) <= {max_edits} - segment AND first + shift >= 0"
        )
        .selectExpr(
            *by,
            "size",
            "segment",
            "substr(text, first + shift + 1, stop - first) AS piece",
            "text",
        )
    )
    return (
        salted_join(probes, segment_index, [*by, "size", "segment", "piece"], "inner")
        .select(
            *by,
            "text",
            "known_text",
            levenshtein("text", "known_text", max_edits).alias("distance"),
        )
        .filter("distance >= 0")
        .distinct()
    )
