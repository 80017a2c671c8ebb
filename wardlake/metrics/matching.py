"""Fuzzy-match performance records to facilities by state and name when their certification number has no match."""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count_distinct, regexp_replace, upper

from wardlake.functions.facility import filter_valid_ccn, padded_ccn, state_code
from wardlake.operators.joins import salted_join
from wardlake.operators.similar_texts import find_pairs_within_edit_distance
from wardlake.sources.scratch import ScratchSpace

MAX_EDIT_DISTANCE = 3


def normalize_provider_name() -> Column:
    """Return ``provider_name`` in uppercase, with accents and non-alphanumeric characters removed."""
    decomposed = arrow_udf(lambda names: pc.utf8_normalize(names, "NFD"), "string")(
        "provider_name"
    )
    return regexp_replace(upper(decomposed), r"[^\p{L}\p{Nd}]", "")


def fuzzy_match_facilities(
    performance: DataFrame, providers: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Fuzzy-match each distinct CCN, name and state in ``performance`` whose CCN is not in ``providers``.

    ``distance`` is the minimum edit distance to a normalized provider name in the same state, if at most ``max_edits``.
    ``n_closest`` counts the facilities at that distance, and ``matched_ccn`` is set only if the match is unique.
    """
    scratch = ScratchSpace(providers.sparkSession)
    match_keys = ["area", "text"]
    normalized_columns = {"area": state_code(), "text": normalize_provider_name()}
    records = performance.select(padded_ccn().alias("ccn"), "provider_name", "state")
    unmatched = salted_join(
        records,
        filter_valid_ccn(providers).select("ccn").distinct(),
        ["ccn"],
        "left_anti",
    )
    unmatched = scratch.keep(unmatched.distinct().withColumns(normalized_columns))
    provider_lookup = scratch.keep(
        filter_valid_ccn(providers)
        .withColumns(normalized_columns)
        .select(*match_keys, "ccn")
        .distinct()
    ).filter("text != ''")

    candidates = scratch.keep(
        find_pairs_within_edit_distance(
            unmatched.filter("text != ''"), provider_lookup, max_edits, ["area"]
        )
    )
    closest_candidates = candidates.join(
        candidates.groupBy(*match_keys).agg(F.min("distance").alias("distance")),
        [*match_keys, "distance"],
    )
    matches = (
        salted_join(
            closest_candidates,
            provider_lookup.withColumnRenamed("text", "known_text"),
            ["area", "known_text"],
            "inner",
        )
        .groupBy(*match_keys, "distance")
        .agg(count_distinct("ccn").alias("n_closest"), F.min("ccn").alias("least_ccn"))
    )
    joined = salted_join(unmatched, matches, match_keys).fillna(0, "n_closest")
    unique_match_expr = "if(n_closest = 1, least_ccn, NULL) AS matched_ccn"
    return joined.selectExpr(
        *records.columns, "distance", "n_closest", unique_match_expr
    )
