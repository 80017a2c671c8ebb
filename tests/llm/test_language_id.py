"""Test language identification with error-correcting output codes: accuracy, bit correction and ambiguity detection."""

import numpy as np
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    collect_and_check_columns,
    documents,
    make_edge_case_rows,
    generate_text,
)
from wardlake.llm.language_id import (
    LanguageIdModel,
    codewords,
    identify_language,
    train,
)


@pytest.fixture(scope="module")
def model(spark):
    return train(documents(spark, make_edge_case_rows()))


@pytest.mark.parametrize(
    ("n_languages", "least_distance"), [(2, 1), (4, 4), (7, 32), (64, 32), (200, 16)]
)
def test_codewords_meet_minimum_hamming_distance(n_languages, least_distance):
    codes = codewords(n_languages)
    distances = (codes[:, None] != codes).sum(axis=2)
    assert distances[~np.eye(n_languages, dtype=bool)].min() >= least_distance


def test_decoding_corrects_bit_errors_and_downweights_unreliable_bits():
    codes = codewords(5)
    uniform_model = LanguageIdModel(
        list("abcde"), codes, np.full(codes.shape, 1 / 15), np.empty(0)
    )
    corrupted_margins = codes * np.where(np.arange(15) < 3, -4, 4)
    assert uniform_model.decode(corrupted_margins).argmax(axis=1).tolist() == [
        0,
        1,
        2,
        3,
        4,
    ]

    differing_bits = np.flatnonzero(codes[0] != codes[1])
    margins = 4 * codes[:1].copy()
    margins[0, differing_bits[:5]] *= -1
    reliability = uniform_model.reliability.copy()
    reliability[0] = np.isin(np.arange(15), differing_bits[:5], invert=True) / 10
    assert uniform_model.decode(margins).argmax() == 1
    assert (
        LanguageIdModel(
            uniform_model.languages, codes, reliability, uniform_model.weights
        )
        .decode(margins)
        .argmax()
        == 0
    )


def test_classifies_unseen_texts_regardless_of_input_label(spark, model):
    true_languages = list(SYLLABLES) * 50
    docs = documents(
        spark,
        [
            (n, generate_text(1000 + n, 8, language), "aa", "s0")
            for n, language in enumerate(true_languages)
        ],
    )
    rows = collect_and_check_columns(identify_language(docs, model))
    assert (
        np.mean(
            [
                row.lang_pred == true_languages[row.doc_id] and row.accepted
                for row in rows
            ]
        )
        >= 0.98
    )


def test_handles_edge_case_rows(spark, model):
    # The last text starts in another language, so a prefix alone would be misclassified.
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            (70, generate_text(1, 2000) + generate_text(2, 20_000, "bb"), "bb"),
        ],
    )
    for row in collect_and_check_columns(identify_language(docs, model)):
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.ambiguous, row.accepted) == (
                "und",
                0,
                False,
                False,
            )
        else:
            assert (
                row.lang_pred == (row.lang or row.lang_pred)
                and row.lang_pred in SYLLABLES
                and 0 < row.score <= 1
            )


def test_flags_indistinguishable_languages_as_ambiguous(spark):
    docs = documents(
        spark, [(1, "same words", "aa"), (2, "same words", "bb"), (3, "иное", "dd")]
    )
    rows = identify_language(docs, train(docs)).orderBy("doc_id").collect()
    assert [(row.ambiguous, row.accepted) for row in rows] == [
        (True, False),
        (True, False),
        (False, True),
    ]


def test_small_sample_keeps_rare_languages_and_ignores_row_order(spark):
    rows = [
        (n, generate_text(n, 20, language), language)
        for n, language in enumerate(["aa"] * 500 + ["bb"] * 3)
    ]
    forward_model, reversed_model = (
        train(documents(spark, train_rows), max_examples=20)
        for train_rows in (rows, rows[::-1])
    )
    assert (
        forward_model.languages == ["aa", "bb"]
        and (forward_model.weights == reversed_model.weights).all()
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "word", "aa")], ("aa", 1))]
)
def test_trains_on_zero_or_one_language(spark, rows, expected):
    model = train(documents(spark, rows))
    assert identify_language(documents(spark, []), model).collect() == []
    (row,) = identify_language(documents(spark, [(1, "text")]), model).collect()
    assert (row.lang_pred, row.score, row.accepted) == (*expected, True)
