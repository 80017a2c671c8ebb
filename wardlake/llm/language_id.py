"""Language identification using error-correcting output codes (ECOC) over byte n-grams.

Each language is assigned a codeword, and one binary linear classifier is trained per bit (Dietterich and Bakiri,
JAIR 2, 1995). The large Hamming distance between codewords tolerates a few misclassified bits. Prediction selects
the codeword that minimises the loss over the classifier margins, weighting each classifier by its reliability
for that language (loss-weighted decoding: Escalera, Pujol and Radeva, IEEE TPAMI 32, 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from wardlake.functions.columns import column
from wardlake.llm import arrays
from wardlake.llm.rows import sanitize_text, with_struct_fields

UNDETERMINED = "und"
MAX_EXAMPLES = 3000
MIN_MARGIN = 0.1
MAX_CODE_BITS = 63

_BUCKET_BITS = 16
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_POSITIONS_PER_BATCH = 1 << 14
_PASSES = 2
_LEAST_STEPS = 500
_LEARNING_RATE = 0.1
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, ambiguous boolean, accepted boolean"
)

# Lowercase ASCII letters, map other ASCII characters to spaces, and leave non-ASCII bytes unchanged.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 127 else byte | 32 if chr(byte).isalpha() else 32
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained ECOC language classifier.

    ``codewords`` (+1 or -1) and ``reliability`` are indexed by (language, bit), and ``weights`` by (bucket, bit).
    """

    languages: Sequence[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's margin for each text. Margins scale with the square root of the text length."""
        sums = np.zeros((len(texts), self.weights.shape[1]))
        n_positions = np.zeros(len(texts))
        for text_indices, buckets in _ngram_buckets(texts):
            offsets = arrays.run_offsets(text_indices)
            position_scores = sum(
                self.weights.take(order_buckets, axis=0) for order_buckets in buckets
            )
            sums[text_indices[offsets[:-1]]] += np.add.reduceat(
                position_scores, offsets[:-1], dtype=np.float64
            )
            n_positions[text_indices[offsets[:-1]]] += np.diff(offsets)
        return sums / np.sqrt(np.maximum(n_positions, 1))[:, None]

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to per-language probabilities using each codeword's weighted logistic loss."""
        pos_weights = self.reliability * (self.codewords > 0)
        neg_weights = self.reliability * (self.codewords < 0)
        loss = (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )
        # Two codewords differ in about half their bits, so twice the gap in mean loss estimates their log odds.
        odds = np.exp(2 * (loss.min(axis=1, keepdims=True) - loss))
        return odds / odds.sum(axis=1, keepdims=True)


def codewords(n_languages: int) -> np.ndarray:
    """Build one codeword per language from the rows of a Hadamard matrix.

    For up to 7 languages the code is exhaustive, covering every binary split. For up to 64, any two codewords
    differ in at least half their bits. Beyond that, 63 columns of a larger matrix are used.
    """
    n_bits = max(
        min(n_languages - 1, MAX_CODE_BITS.bit_length()),
        (n_languages - 1).bit_length(),
        1,
    )
    shuffled = np.random.default_rng(0).permutation(1 << n_bits)
    is_basis = np.bitwise_count(shuffled) == 1
    indices = np.concatenate(
        [[0], shuffled[is_basis], shuffled[~is_basis & (shuffled > 0)]]
    )
    return 1.0 - 2 * (
        np.bitwise_count(indices[:n_languages, None] & indices[1 : MAX_CODE_BITS + 1])
        % 2
    )


def train(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageIdModel:
    """Fit the classifiers on a sample of at most ``max_examples`` full texts, balanced across languages.

    Rows with a null language or no letters are dropped, and examples are deduplicated. Sampling uses a hash of
    id and text, so it is independent of row order. If no rows remain, the model has no languages.
    """
    labelled = docs.select(
        column(language_column).cast("string").alias("language"),
        sanitize_text(text_column).alias("text"),
        (xxhash64(column(id_column), column(text_column)) / 2.0**64 + 0.5).alias(
            "draw"
        ),
    ).filter(col("language").isNotNull() & col("text").rlike(r"\p{L}"))
    language_counts = (
        labelled.groupBy("language")
        .count()
        .orderBy(desc("count"), "language")
        .limit(max_examples)
    )
    # The uniform draw times the language's row count estimates a row's rank within it. Sample the lowest ranks.
    ranked = labelled.join(broadcast(language_counts), "language").selectExpr(
        "language", "draw", "draw * count AS rank"
    )
    sampled = (
        ranked.filter(col("rank") <= max_examples)
        .distinct()
        .orderBy("rank", "language")
        .limit(max_examples)
    )
    features = arrays.map_text_batches(
        _bucket_counts, "buckets array<int>, counts array<int>", col("text")
    )
    examples = (
        labelled.join(broadcast(sampled), ["language", "draw"])
        .select("language", "draw", features.alias("features"))
        .dropDuplicates(["language", "draw"])
    )
    return _fit(
        examples.toArrow().sort_by([("draw", "ascending"), ("language", "ascending")])
    )


def identify_language(
    docs: DataFrame,
    model: LanguageIdModel,
    min_margin: float = MIN_MARGIN,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` (0 to 1), and the ``ambiguous`` and ``accepted`` flags, using only the text.

    A prediction is ambiguous if the top two scores differ by less than ``min_margin``; exact ties resolve to the
    first language by name. Null texts and texts without letters get ``und`` with score 0. All other unambiguous
    texts are accepted. A model with no languages predicts ``und`` for every text and accepts those with a letter.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(texts: pa.Array) -> pa.Array:
        model = LanguageIdModel(**broadcast_model.value)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        # Pad with two zero columns: one for "undetermined", and one so that a runner-up always exists.
        probabilities = np.zeros((len(texts), 2 + len(model.languages)))
        if model.languages:
            probabilities[:, 2:] = (
                model.decode(model.margins(texts)) * has_letter[:, None]
            )
        runner_up, best = np.sort(probabilities, axis=1)[:, -2:].T
        ambiguous = (best > 0) & (best - runner_up < min_margin)
        labels = pa.array([UNDETERMINED, UNDETERMINED, *model.languages]).take(
            probabilities.argmax(axis=1)
        )
        return arrays.to_struct_array(
            lang_pred=labels,
            score=best,
            ambiguous=ambiguous,
            accepted=has_letter & ~ambiguous,
        )

    return with_struct_fields(
        docs,
        arrays.map_text_batches(
            predict, _PREDICTION_SCHEMA, sanitize_text(text_column)
        ),
    )


def _ngram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, each byte position's text index and the hash buckets of the 1- to 4-grams starting there."""
    data, offsets = arrays.flatten(
        pc.binary_join_element_wise(" ", texts.cast(pa.string()), "   ", "")
    )
    windows = arrays.sliding_byte_view(_CASE_FOLD_TABLE[data], "<u4")
    for start in range(0, len(data), _POSITIONS_PER_BATCH):
        ngrams = windows[start : start + _POSITIONS_PER_BATCH].copy()
        # Double spaces carry no language signal, and skipping them stops n-grams from crossing text boundaries.
        valid_positions = np.flatnonzero(ngrams & 0xFFFF != 0x2020)
        if len(valid_positions):
            hashed = (ngrams[valid_positions] & _NGRAM_MASKS) * np.uint32(
                arrays.GOLDEN_RATIO >> 32
            )
            yield np.searchsorted(
                offsets, start + valid_positions, "right"
            ) - 1, hashed >> (32 - _BUCKET_BITS)


def _bucket_counts(texts: pa.Array) -> pa.Array:
    features = []
    for i in range(len(texts)):
        counts = np.zeros(1 << _BUCKET_BITS, np.int64)
        for _, buckets in _ngram_buckets(texts[i : i + 1]):
            np.add.at(counts, buckets.ravel(), 1)
        nonzero = np.flatnonzero(counts > 0)
        features.append(
            {
                "buckets": nonzero.astype(np.int32),
                "counts": counts[nonzero].astype(np.int32),
            }
        )
    return pa.array(features)


def _fit(examples: pa.Table) -> LanguageIdModel:
    """Fit logistic regression for all bits at once with AdaGrad. Reliability is the accuracy before each update."""
    languages, labels = np.unique(examples["language"].to_numpy(), return_inverse=True)
    codes = codewords(len(languages)).astype(np.float32)
    weights = np.zeros((1 << _BUCKET_BITS, codes.shape[1]), np.float32)
    squared_gradients = np.full_like(weights, 1e-6)
    n_correct = np.ones(codes.shape)
    features = examples["features"].combine_chunks()
    order = np.random.default_rng(0).permutation(len(labels))
    for i in np.tile(order, max(_PASSES, _LEAST_STEPS // max(1, len(labels)))):
        buckets, counts = (
            features[i][name].values.to_numpy() for name in ("buckets", "counts")
        )
        values = (counts / math.sqrt(max(1, counts.sum() / len(_NGRAM_MASKS)))).astype(
            np.float32
        )
        active_weights = weights.take(buckets, axis=0)
        targets = codes[labels[i]]
        signed_margins = targets * (values @ active_weights)
        n_correct[labels[i]] += signed_margins > 0
        gradient = np.outer(
            values, targets * np.exp(-np.logaddexp(0, np.minimum(signed_margins, 20)))
        )
        squared_gradients[buckets] = sum_squares = (
            squared_gradients.take(buckets, axis=0) + gradient * gradient
        )
        weights[buckets] = active_weights + _LEARNING_RATE * gradient / np.sqrt(
            sum_squares
        )
    return LanguageIdModel(
        languages.tolist(),
        codes,
        n_correct / n_correct.sum(axis=1, keepdims=True),
        weights,
    )
