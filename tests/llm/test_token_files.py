"""Token files round-trip the tokenizer output, ordered by document ID."""

import numpy as np
import pytest
import zstandard

from tests.llm.corpus import (
    TOKENIZERS,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    tokenizer_path,
)
from wardlake.llm import planes
from wardlake.llm.rows import document_key
from wardlake.llm.token_files import (
    ChunkLayout,
    read_documents,
    read_index,
    read_range,
    write_token_files,
)

EOS_TOKEN_ID = 70_000


def unpack_token_ids(rows):
    return np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("limit", [1, 2, 257, 50_000, 2**32])
def test_planes_round_trip(plane_bits, limit):
    ids = np.random.default_rng(limit).integers(0, limit, 1003, np.uint32)
    assert (
        planes.decompress(planes.compress(ids, plane_bits, 1), plane_bits, len(ids))
        == ids
    ).all()


def test_decompress_raises_on_corrupt_plane():
    (plane,) = planes.compress(np.random.default_rng(0).integers(0, 256, 500), 8, 1)
    # Flip one bit to simulate corruption.
    with pytest.raises(zstandard.ZstdError):
        planes.decompress([plane[:50] + bytes([plane[50] ^ 1]) + plane[51:]], 8, 500)


@pytest.mark.parametrize(
    ("name", "layout"),
    [(TOKENIZERS[0], ChunkLayout(500, 8)), (TOKENIZERS[1], ChunkLayout(777, 1))],
)
def test_edge_case_rows_round_trip(spread_spark, tmp_path, name, layout):
    docs = documents(spread_spark, make_edge_case_rows())
    path = str(tmp_path / "tokens [1]")
    write_token_files(docs, path, EOS_TOKEN_ID, tokenizer_path(name), layout)
    sorted_docs = (
        docs.fillna("", "text")
        .orderBy(*document_key("doc_id", "text").values())
        .collect()
    )
    expected = [
        [*ids, EOS_TOKEN_ID]
        for ids in reference_token_ids(name, [row.text for row in sorted_docs])
    ]
    token_stream = [token for ids in expected for token in ids]

    rows = read_documents(spread_spark, path).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [row.doc_id for row in sorted_docs]
    assert [unpack_token_ids([row]) for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == np.cumsum(
        list(map(len, expected))
    ).tolist()

    index = read_index(spread_spark, path).orderBy("start").collect()
    assert len({chunk.shard for chunk in index}) > 1
    assert all(
        chunk.n_ids == layout.chunk_ids
        for chunk, next_chunk in zip(index, index[1:])
        if chunk.shard == next_chunk.shard
    )
    for start, stop in (
        (0, 1),
        (499, 9000),
        (len(token_stream) - 3, len(token_stream) + 5),
        (7, 7),
    ):
        assert (
            unpack_token_ids(
                read_range(spread_spark, path, start, stop).orderBy("start").collect()
            )
            == token_stream[start:stop]
        )


def test_empty_input(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), EOS_TOKEN_ID)
    assert read_documents(spark, str(tmp_path)).collect() == []
