"""Substring deduplication matches a brute-force sliding-window reference, regardless of partitioning."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    collect_and_check_columns,
    documents,
    make_edge_case_rows,
    generate_text,
)
from wardlake.llm.blocks import map_blocks
from wardlake.llm.previous_factors import longest_previous_factors
from wardlake.llm.repeats import remove_duplicate_substrings
from wardlake.llm.rows import document_key


def assert_matches_brute_force(docs, min_length, **limits):
    sorted_docs = (
        docs.select("doc_id", "text")
        .distinct()
        .orderBy(*document_key("doc_id", "text").values())
        .collect()
    )
    expected = dict(
        zip(
            sorted_docs,
            brute_force.remove_repeated_spans(
                [row.text for row in sorted_docs], min_length
            ),
            strict=True,
        )
    )
    rows = collect_and_check_columns(
        remove_duplicate_substrings(docs, min_length, **limits)
    )
    assert len(rows) == docs.count()
    for row in rows:
        assert (row.kept, row.removed) == expected[row.doc_id, row.text]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 200]), min_size=6, max_size=80).map(bytes),
    st.integers(1, 6),
)
def test_longest_previous_factors(data, depth):
    positions = range(len(data) - depth + 1)
    expected = [
        max(
            (
                len(os.path.commonprefix([data[pos : pos + depth], data[prev_pos:]]))
                for prev_pos in range(pos)
            ),
            default=0,
        )
        for pos in positions
    ]
    assert (
        longest_previous_factors(
            np.frombuffer(data, np.uint8), np.array(positions), depth
        ).tolist()
        == expected
    )


def test_edge_case_rows(spark):
    assert_matches_brute_force(documents(spark, make_edge_case_rows()), 100)


def test_frequent_passages_and_periodic_texts_in_tiny_blocks_and_slices(spread_spark):
    passages = [
        generate_text(1000, 40),
        generate_text(1001, 40)[:99],
        generate_text(1002, 40)[:100],
        generate_text(1003, 12),
    ]
    rows = [
        (
            n,
            f"{generate_text(n, n % 30)}{n}{passages[n % 4]}{n}{generate_text(-n, n % 7)}",
        )
        for n in range(120)
    ]
    rows += [
        (200, "a" * 5000),
        (201, "ab" * 900),
        (202, "a" * 99),
        (203, "a" * 100),
        (204, passages[0] * 9),
    ]
    assert_matches_brute_force(
        documents(spread_spark, rows), 100, block_bytes=700, slice_occurrences=6
    )


def test_text_around_frequent_line_does_not_emit_one_row_per_byte(spark, monkeypatch):
    row_counts_by_pass = []

    def map_blocks_spy(*args):
        result_df = map_blocks(*args)
        if "anchor" in result_df.columns:
            row_counts_by_pass.append(result_df.count())
        return result_df

    monkeypatch.setattr("wardlake.llm.repeats.map_blocks", map_blocks_spy)
    rng = random.Random(0)
    line = rng.randbytes(38).hex()
    rows = [
        (n, f"{rng.randbytes(60).hex()}{line}{rng.randbytes(60).hex()}")
        for n in range(200)
    ]
    assert_matches_brute_force(
        documents(spark, [*rows, (200, rows[0][1])]), 100, slice_occurrences=50
    )
    first_count, *later_counts = row_counts_by_pass
    assert 0 < sum(later_counts) < 3 * first_count


def test_frequent_passages_near_window_length_match_across_slices(spark):
    rng = random.Random(1)
    passages = [rng.randbytes(70).hex()[:length] for length in (70, 90, 98, 99, 130)]
    contexts = ["".join(rng.choices("ab", k=20)) for _ in range(301)]
    rows = [(n, f"{contexts[n]}{passages[n % 5]}{contexts[n + 1]}") for n in range(300)]
    assert_matches_brute_force(
        documents(spark, rows), 100, block_bytes=4000, slice_occurrences=12
    )


@pytest.mark.parametrize("length", [1, 9, 35])
def test_short_window_lengths(spark, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices(["a" * 7, "b", "é\0", "ab" * 5], k=rng.randrange(40))))
        for n in range(30)
    ]
    assert_matches_brute_force(documents(spark, rows), length)


def test_whole_characters_option_extends_spans_to_utf8_boundaries(spark):
    # "é" and "è" share their first byte, "é" and "ĩ" their second.
    docs = documents(spark, [(1, "éabcdé"), (2, "xĩabcdèy")])
    deduped_df = remove_duplicate_substrings(docs, 5, whole_characters=True).orderBy(
        "doc_id"
    )
    assert [
        (row.kept.decode(), row.removed)
        for row in collect_and_check_columns(deduped_df)
    ] == [("éabcdé", []), ("xy", [(1, 9)])]


@pytest.mark.parametrize(
    "rows", [[], [(1, "short"), (2, "short"), (3, None)], [(1, generate_text(1, 80))]]
)
def test_no_duplicate_spans_to_remove(spark, rows):
    assert_matches_brute_force(documents(spark, rows), 100)
