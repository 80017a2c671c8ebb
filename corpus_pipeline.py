"""Five-stage pipeline from raw documents to a tokenized training mix. Each stage's output is written as Parquet.

A stage is a function of ``(spark, docs, sf_dir)``. All but the last return only the ``documents`` columns.
Nulls, ties and duplicate rows are handled by the underlying operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct, when

from wardlake.llm import bpe, language_id, mixing, simhash
from wardlake.llm.jobs import SOURCE_WEIGHTS, read_table, token_digests
from wardlake.llm.repeats import remove_duplicate_substrings
from wardlake.sources.scratch import ScratchSpace

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts that are null, ambiguous or have no letters."""
    return (
        language_id.identify_language(docs, language_id.train(docs))
        .filter("accepted")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each SimHash group, breaking ties on the remaining columns."""
    candidates_df = simhash.find_near_duplicate_groups(
        docs.select(*DOCUMENT_COLUMNS)
    ).filter("is_first")
    min_metadata = F.min(struct("lang", "source", "n_chars")).alias("rest")
    deduplicated_df = (
        candidates_df.filter("n_alike > 1")
        .groupBy("doc_id", "text")
        .agg(min_metadata)
        .select("doc_id", "text", "rest.*")
    )
    return (
        candidates_df.filter("n_alike = 1")
        .select(*DOCUMENT_COLUMNS)
        .union(deduplicated_df)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 100-byte substrings at character boundaries. All rows are kept, and null text stays null."""
    trimmed_df = remove_duplicate_substrings(
        docs.select(*DOCUMENT_COLUMNS), whole_characters=True
    )
    trimmed_df = trimmed_df.withColumn(
        "text", when(col("text").isNotNull(), col("kept").cast("string"))
    )
    return trimmed_df.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match source weights that cycle through 1, 2, 3. Documents with no words are kept once."""
    plan_df = mixing.plan_mixture(docs.select(*DOCUMENT_COLUMNS), SOURCE_WEIGHTS)
    return mixing.replicate_rows(plan_df).select(*DOCUMENT_COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count and round-trip digests. Null text produces no tokens."""
    return bpe.round_trip(docs).select(
        "doc_id", "lang", "source", "token_ids", *token_digests()
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mix_sources", mix_sources),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output in shared scratch storage."""
    docs = read_table(spark, sf_dir)
    scratch = ScratchSpace(spark)
    for _, stage in STAGES:
        previous_scratch = scratch
        scratch = ScratchSpace(spark)
        docs = scratch.keep(stage(spark, docs, sf_dir))
        previous_scratch.close()
    return docs
