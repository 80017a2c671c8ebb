"""Token counts merged from overlapping chunks match those from tokenizing the full text."""

import pytest

from tests.llm.corpus import (
    TOKENIZERS,
    generate_edge_case_text,
    collect_and_check_columns,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    tokenizer_path,
)
from wardlake.llm.token_counts import count_tokens


def assert_counts_match(spark, tokenizer_name, rows, **chunk_options):
    results = collect_and_check_columns(
        count_tokens(
            documents(spark, rows), tokenizer_path(tokenizer_name), **chunk_options
        )
    )
    assert len(results) == len(rows)
    assert [row.n_tokens for row in results] == list(
        map(len, reference_token_ids(tokenizer_name, [row.text for row in results]))
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_edge_case_rows(spark, name):
    assert_counts_match(
        spark, name, [*make_edge_case_rows(), *make_edge_case_rows()[-6:]]
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_chunk_boundaries_inside_special_tokens_contractions_and_combining_sequences(
    spark, name
):
    rows = [(n, generate_edge_case_text(n, 40 + n % 60)) for n in range(1500)]
    assert_counts_match(spark, name, rows, chunk_chars=50, overlap_chars=40)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_chunk_overlap_expands_past_long_unbroken_runs(spark, name):
    runs = ["ab" * 700, " " * 1500, "e" + "\u0323\u0301" * 300, "!" * 900]
    rows = [
        (n, "one two " * 40 + run + " three four" * 600) for n, run in enumerate(runs)
    ]
    assert_counts_match(
        spark, name, [*rows, (9, "x" * 3000)], chunk_chars=100, overlap_chars=40
    )


def test_empty_input(spark):
    assert_counts_match(spark, TOKENIZERS[0], [])
