"""Test the named jobs on the sample tables against reference implementations."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import TOKENIZERS, reference_token_ids, tokenizer_path
from wardlake.llm import jobs, language_model
from wardlake.llm.__main__ import main


@pytest.fixture(scope="module")
def docs(sample_dir):
    return (
        pq.read_table(os.path.join(sample_dir, "documents.parquet"))
        .sort_by("doc_id")
        .to_pydict()
    )


@pytest.fixture(scope="module")
def token_ids(docs):
    return dict(
        zip(
            docs["doc_id"],
            reference_token_ids(TOKENIZERS[0], docs["text"]),
            strict=True,
        )
    )


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def held_out(docs, n_folds):
    return [
        zlib.crc32(str(doc_id).encode()) % n_folds == 2 for doc_id in docs["doc_id"]
    ]


def test_entropy_balanced_mix(spark, sample_dir, docs):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    rows = jobs.entropy_balanced_mix(spark, sample_dir).orderBy("doc_id").collect()
    for row, text, source in zip(rows, docs["text"], docs["source"], strict=True):
        assert row.size == len(brute_force.words(text)) and row.taken <= 3 * row.size
        source_sizes[source] += row.size
        sampled_sizes[source] += row.taken
        max_doc_sizes[source] = max(max_doc_sizes[source], row.size)
    targets = brute_force.compute_target_sizes(source_sizes)
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )
    assert sampled_sizes == pytest.approx(targets, rel=0.02)


def test_suffix_array_dedup(spark, sample_dir, docs):
    sizes = [len(text.encode()) for text in docs["text"]]
    dedup_results = zip(
        docs["doc_id"],
        sizes,
        brute_force.remove_repeated_spans(docs["text"], 100),
        strict=True,
    )
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained))
        for doc_id, size, (retained, spans) in dedup_results
    ]
    assert_same_rows(jobs.suffix_array_dedup(spark, sample_dir), expected)


def test_embedding_near_dedup(spark, large_dir):
    table = pq.read_table(os.path.join(large_dir, "embeddings.parquet")).to_pydict()
    adjacency = brute_force.cosine_adjacency(
        np.array(table["embedding"]), np.array(table["label"])
    )
    nodes = zip(
        table["vec_id"],
        adjacency.sum(axis=1).tolist(),
        brute_force.min_reachable_ids(table["vec_id"], adjacency),
    )
    assert_same_rows(
        jobs.embedding_near_dedup(spark, large_dir),
        [(*node, node[0] == node[2]) for node in nodes],
    )


def test_token_plane_files(spark, sample_dir, token_ids):
    expected, offset = [], 0
    for doc_id, ids in token_ids.items():
        expected.append(
            (doc_id, offset, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        offset += len(ids) + 1
    assert_same_rows(jobs.token_plane_files(spark, sample_dir), expected)


def test_bpe_round_trip(spark, sample_dir, token_ids):
    decode = Tokenizer.from_file(tokenizer_path(TOKENIZERS[0])).decode
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in token_ids.items()
    ]
    assert_same_rows(jobs.bpe_round_trip(spark, sample_dir), expected)


def test_token_counts(spark, sample_dir, docs, token_ids):
    docs_with_counts = zip(
        token_ids, docs["text"], map(len, token_ids.values()), strict=True
    )
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 2048)
        for doc_id, text, n_tokens in docs_with_counts
    ]
    assert_same_rows(jobs.token_counts(spark, sample_dir), expected)


def test_bloom_lm_scores(spark, sample_dir, docs):
    examples = list(zip(docs["text"], held_out(docs, 7), strict=True))
    reference = brute_force.NgramModel(
        [text for text, is_held_out in examples if not is_held_out],
        2,
        language_model.SMOOTHING_PRIOR,
    )
    rows = jobs.bloom_lm_scores(spark, sample_dir).orderBy("doc_id").collect()
    for row, (text, is_held_out) in zip(rows, examples, strict=True):
        n_tokens, n_known, base_score, score = reference.scores(text)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            is_held_out,
            n_tokens,
            n_known,
            reference.n_tokens,
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-12)
        assert score - 1e-9 <= row.score <= 0.98 * score + 3
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_language_predictions(spark, sample_dir, docs):
    rows = jobs.language_predictions(spark, sample_dir).orderBy("doc_id").collect()
    assert [row.held_out for row in rows] == held_out(docs, 4)
    assert (
        np.mean(
            [
                row.lang_pred == lang
                for row, lang in zip(rows, docs["lang"], strict=True)
                if row.held_out
            ]
        )
        > 0.97
    )


def test_simhash_near_dedup(spark, sample_dir, docs):
    fingerprints = list(map(brute_force.simhash, docs["text"]))
    component_ids = brute_force.min_reachable_ids(
        docs["doc_id"], brute_force.hamming_adjacency(fingerprints, 2)
    )
    expected = zip(
        docs["doc_id"],
        (f"{value:016x}" for value in fingerprints),
        component_ids,
        strict=True,
    )
    assert_same_rows(jobs.simhash_near_dedup(spark, sample_dir), expected)


def test_job_runs_from_cli(spark, sample_dir, docs, tmp_path):
    main(["bpe_round_trip", "--data", sample_dir, "--output", str(tmp_path / "result")])
    assert pq.read_table(tmp_path / "result").num_rows == len(docs["doc_id"])
