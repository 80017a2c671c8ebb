"""Test BPE merge rounds and decoding against the tokenizers library."""

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_STRINGS,
    TOKENIZERS,
    collect_and_check_columns,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    tokenizer_path,
)
from wardlake.llm import bpe
from wardlake.llm.merge_rounds import MergeTable
from wardlake.llm.tokenizer_file import (
    TextEncoder,
    flatten_token_ids,
    read_tokenizer_spec,
)
from wardlake.session import create_local_dataframe

TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=5), max_size=12).map(
        "".join
    ),
    min_size=1,
)


@pytest.fixture(scope="module", params=TOKENIZERS)
def encoders(request):
    path = tokenizer_path(request.param)
    return (
        bpe.Codec(read_tokenizer_spec(path)),
        TextEncoder.of_library(read_tokenizer_spec(path)),
        Tokenizer.from_file(path),
    )


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_encode_and_decode_match_tokenizers_library(encoders, texts):
    codec, word_encoder, reference = encoders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]
    flat_ids, offsets = word_encoder(pa.array(texts))
    assert [part.tolist() for part in np.split(flat_ids, offsets[1:-1])] == expected


def test_newly_formed_lower_rank_pair_merges_first():
    a, b, ab, aba = range(4)
    table = MergeTable(np.array([(ab, a, aba), (a, b, ab)]))
    tokens, offsets = table.merge(np.array([a, b, a, b, b]), np.array([4, 1]))
    assert (tokens.tolist(), offsets.tolist()) == ([aba, b, b], [0, 2, 3])


def test_word_cache_is_cleared_when_full():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return flatten_token_ids([len(word)] for word in words)

    encoder = TextEncoder(read_tokenizer_spec(), encode, cache_bytes=80)
    results = [
        encoder(pa.array([text]))[0].tolist() for text in ("a bb a", "bb ccc", "a")
    ]
    assert (results, sorted(cache_misses)) == (
        [[1, 2, 1], [2, 3], [1]],
        ["a", "a", "bb", "ccc"],
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_handles_edge_case_rows(spark, name):
    docs = documents(
        spark,
        [
            *make_edge_case_rows(),
            (70, "a" * 20_001),
            (71, "".join(filter(str.isalpha, generate_text(71, 3000)))),
        ],
    )
    rows = collect_and_check_columns(bpe.round_trip(docs, tokenizer_path(name)))
    assert [row.token_ids for row in rows] == reference_token_ids(
        name, [row.text for row in rows]
    )
    assert (
        collect_and_check_columns(
            bpe.decode(bpe.encode(docs, tokenizer_path(name)), tokenizer_path(name))
        )
        == rows
    )
    if name.startswith("byte"):
        assert [row.decoded for row in rows] == [row.text or "" for row in rows]


def test_decoding_skips_null_and_unknown_ids(spark):
    token_ids_df = create_local_dataframe(
        spark, [([0, None, -1, 10**6, 1],), ([],), (None,)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(token_ids_df).collect()] == [
        '! "',
        "",
        "",
    ]


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    (path := tmp_path / "plain.json").write_text(
        json.dumps(read_tokenizer_spec() | {"pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), str(path))


def test_handles_empty_input(spark):
    assert bpe.round_trip(documents(spark, [])).collect() == []
