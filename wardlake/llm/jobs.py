"""Named jobs that each apply one operator to a table in the data directory and return one summary row per input row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    zeroifnull,
)

from wardlake.llm import bpe, language_id, language_model, mixing, simhash, token_files
from wardlake.llm.embedding_dedup import find_near_duplicate_vectors
from wardlake.llm.repeats import remove_duplicate_substrings
from wardlake.llm.token_counts import count_tokens
from wardlake.sources.datasets import dataset_path
from wardlake.sources.filesystem import escape_glob
from wardlake.sources.scratch import ScratchSpace, new_run_folder

SOURCE_WEIGHTS = (1, 2, 3)
EOS_TOKEN_ID = 1
CONTEXT_TOKENS = 2048


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents`` (doc_id, text, lang, source, n_chars) or ``embeddings`` (vec_id, embedding, label) table."""
    return spark.read.parquet(escape_glob(dataset_path(data_dir, table_name)))


def is_held_out(n_folds: int) -> Column:
    """Flag documents in the holdout fold (fold 2), assigned by the CRC-32 of the id string. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def token_digests() -> list[Column]:
    """Return the token count and SHA-256 digests of ``token_ids`` and ``decoded``, for comparing runs."""
    return [
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def entropy_balanced_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mixture with source weights cycling through 1, 2, 3."""
    sizes_df = read_table(spark, data_dir).select(
        "doc_id", "source", mixing.word_count(col("text")).alias("size")
    )
    return mixing.plan_mixture(
        ScratchSpace(spark).keep(sizes_df), SOURCE_WEIGHTS, col("size")
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus, and report the bytes and spans removed per document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        _text_byte_length(),
        (_text_byte_length() - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label, linking pairs with a cosine similarity of at least 0.98."""
    grouped_df = find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), within="label"
    )
    return grouped_df.select("vec_id", "n_links", "component_id", "kept")


def token_plane_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and report each document's offset, token count and checksum."""
    path = new_run_folder(spark, "token_files")
    token_files.write_token_files(read_table(spark, data_dir), path, EOS_TOKEN_ID)
    return token_files.read_documents(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and report digests of its token ids and decoded text."""
    return bpe.round_trip(read_table(spark, data_dir)).select(
        "doc_id", *token_digests()
    )


def bloom_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with an n-gram language model trained on six sevenths of the corpus."""
    docs_df = read_table(spark, data_dir).select(
        "doc_id", "text", is_held_out(7).alias("held_out")
    )
    model = language_model.train(docs_df.filter("NOT held_out"))
    train_tokens = lit(model.scorer.n_tokens).cast("bigint").alias("train_tokens")
    scored_df = language_model.score(docs_df, model)
    return scored_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 2,048-token context window."""
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return count_tokens(read_table(spark, data_dir)).select(
        "doc_id", _text_byte_length(), "n_tokens", over_limit
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs_df = read_table(spark, data_dir).withColumn("held_out", is_held_out(4))
    predictions_df = language_id.identify_language(
        docs_df, language_id.train(docs_df.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and near-duplicate component, linking pairs within a Hamming distance of 2."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return simhash.find_near_duplicate_groups(read_table(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def _text_byte_length() -> Column:
    return zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes")


JOBS = (
    language_predictions,
    simhash_near_dedup,
    embedding_near_dedup,
    suffix_array_dedup,
    bloom_lm_scores,
    entropy_balanced_mix,
    bpe_round_trip,
    token_counts,
    token_plane_files,
)
