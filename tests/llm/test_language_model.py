"""Test that scores match a count-based reference model, apart from Bloom filter false positives."""

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.brute_force import NgramModel
from tests.llm.corpus import (
    collect_and_check_columns,
    documents,
    make_edge_case_rows,
    generate_text,
)
from wardlake.llm import language_model
from wardlake.llm.frequency_filter import FrequencyFilter

SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
# Use enough bits per entry to make the false positive rate negligible.
OVERSIZED_FILTER = FrequencyFilter(bits_per_entry=20_000)


def test_filter_never_underestimates_quantized_counts_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    frequency_filter = FrequencyFilter()
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = rng.zipf(2, 40_000)
    counts[20_000:] = 0
    cells = frequency_filter.build(keys[:20_000], counts[:20_000])
    estimates = frequency_filter.counts(cells, keys)
    bucket_midpoints = [
        count and (3 * 2 ** (count.bit_length() - 1) - 1) / 2
        for count in counts.tolist()
    ]
    assert (estimates >= bucket_midpoints).all() and (
        estimates > bucket_midpoints
    ).mean() < 0.025
    assert cells.nbytes < 3 * 20_000


@pytest.mark.parametrize(
    ("order", "max_broadcast_bytes"), [(1, 1 << 30), (2, 1 << 30), (3, 0)]
)
def test_handles_edge_case_rows(spark, order, max_broadcast_bytes):
    train_rows = [row for row in make_edge_case_rows() if (row[0] or 0) % 5]
    model = language_model.train(
        documents(spark, train_rows),
        order,
        5.0,
        OVERSIZED_FILTER,
        shard_text_bytes=4000,
    )
    reference = NgramModel([row[1] for row in train_rows], order, 5.0)
    assert model.scorer.n_shards > 1
    assert (model.scorer.n_tokens, model.scorer.n_words) == (
        reference.n_tokens,
        len(reference.unigrams),
    )
    scored_df = language_model.score(
        documents(spark, make_edge_case_rows()),
        model,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    actual = [
        (row.doc_id, *(row[name] for name in SCORE_COLUMNS))
        for row in collect_and_check_columns(scored_df)
    ]
    assert_same_rows(
        actual, [(row[0], *reference.scores(row[1])) for row in make_edge_case_rows()]
    )


def test_scores_match_with_and_without_broadcast(spread_spark):
    # Use enough shards that some are empty.
    model = language_model.train(
        documents(spread_spark, make_edge_case_rows()[:2]), shard_text_bytes=2
    )
    docs = documents(spread_spark, make_edge_case_rows()[:30])
    non_broadcast_df = language_model.score(docs, model, max_broadcast_bytes=0)
    assert_same_rows(non_broadcast_df, language_model.score(docs, model).collect())


def test_word_order_affects_score_but_not_base_score(spark):
    sentence = generate_text(0, 30)
    model = language_model.train(documents(spark, [(n, sentence) for n in range(200)]))
    docs = documents(spark, [(0, sentence), (1, " ".join(reversed(sentence.split())))])
    original_row, reversed_row = (
        language_model.score(docs, model).orderBy("doc_id").collect()
    )
    assert (
        original_row.score
        > original_row.base_score
        == pytest.approx(reversed_row.base_score)
    )
    assert reversed_row.base_score > reversed_row.score


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 100])
def test_handles_empty_input(spark, max_broadcast_bytes):
    model = language_model.train(documents(spark, []))
    for rows, expected in ([], []), ([(1, "a b")], [(3, 0, 0.0, 0.0)]):
        scored_df = language_model.score(
            documents(spark, rows), model, max_broadcast_bytes=max_broadcast_bytes
        )
        assert_same_rows(scored_df.select(*SCORE_COLUMNS), expected)
