"""Each pipeline stage is applied to the full output of the previous stage."""

from collections import Counter

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    TOKENIZERS,
    documents,
    reference_token_ids,
    make_edge_case_rows,
)
from wardlake.sources.scratch import ScratchSpace


def test_pipeline_stages_on_edge_case_rows(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows())
    results = []
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        docs = ScratchSpace(spark).keep(stage(spark, docs, str(tmp_path)))
        results.append(
            sorted(docs.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
        )
    identified, deduped, span_deduped, mixed, encoded = results
    assert {tuple(rows[0].asDict()) for rows in results[:-1]} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }

    assert {row.doc_id for row in identified} - {54, 57} == {
        -7,
        *range(40),
        55,
        56,
        None,
    }
    assert Counter(row.text for row in deduped) == Counter(
        {row.text for row in identified}
    )
    assert {row.doc_id for row in identified} - {row.doc_id for row in deduped} == {8}
    expected_texts = [
        data.decode()
        for data, _ in brute_force.remove_repeated_spans(
            [row.text for row in deduped], 100
        )
    ]
    assert (
        Counter(row.text for row in span_deduped)
        == Counter(expected_texts)
        != Counter(row.text for row in deduped)
    )
    assert all(row.n_chars == len(row.text) for row in span_deduped)
    assert set(mixed) <= set(span_deduped) and max(Counter(mixed).values()) == 3
    expected_ids = reference_token_ids(TOKENIZERS[0], [row.text for row in mixed])
    assert sorted(row.token_ids for row in encoded) == sorted(expected_ids)
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), encoded)


def test_each_stage_handles_nulls_and_column_name_collisions_in_isolation(spark):
    docs = documents(
        spark, [(None, None), (None, None), (1, ""), (2, "words", "aa", "s")]
    )
    row_counts = {
        name: stage(spark, docs, "").count() for name, stage in corpus_pipeline.STAGES
    }
    assert list(row_counts.values()) == [1, 2, 4, 4, 4]


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
