"""Tests that the segment-based similarity join matches a brute-force comparison of all pairs."""

import random

import duckdb
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from wardlake.operators.similar_texts import find_pairs_within_edit_distance


@pytest.mark.parametrize("max_edits", [0, 1, 3])
def test_matches_brute_force_on_random_strings_from_small_alphabet(
    spread_spark, max_edits
):
    rng = random.Random(max_edits)
    texts = pa.table(
        {
            "text": [
                "".join(rng.choices("abc", k=rng.randrange(13))) for _ in range(400)
            ]
            + [None]
        }
    )
    all_pairs_sql = "SELECT DISTINCT a.text, b.text, levenshtein(a.text, b.text) AS distance FROM texts a, texts b"
    expected = (
        duckdb.from_arrow(texts)
        .query("texts", all_pairs_sql)
        .filter(f"distance <= {max_edits}")
        .fetchall()
    )
    df = spread_spark.createDataFrame(texts)
    assert_same_rows(find_pairs_within_edit_distance(df, df, max_edits), expected)
