"""Broadcast a ``tokenizers`` JSON file to the workers and cache encoded words to avoid re-encoding them."""

from __future__ import annotations

import itertools
import json
import os
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardlake.llm import arrays
from wardlake.llm.word_cache import WordCache

Built = TypeVar("Built")
# The concatenated token IDs of n texts, and the n + 1 offsets that delimit them.
EncodedBatch = tuple[np.ndarray, np.ndarray]

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
ID_TYPE = "<u4"
CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 8192

# Preprocessing steps of tokenizers that drop whitespace, as serialized in their JSON files.
_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_TRAILING_PUNCTUATION = ",.!?;:"


def get_default_tokenizer_path() -> str:
    """Return the default tokenizer's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


def read_tokenizer_spec(path: str | None = None) -> dict:
    """Read a tokenizer file with truncation, padding and post-processing disabled."""
    spec = json.loads(
        Path(path or get_default_tokenizer_path()).read_text(encoding="utf-8")
    )
    return spec | {"truncation": None, "padding": None, "post_processor": None}


def cache_per_worker(
    spark: SparkSession, spec: dict, factory: Callable[[dict], Built]
) -> Callable[[], Built]:
    """Return a getter for ``factory(spec)``, which each Python worker builds once and reuses across tasks."""
    broadcast = spark.sparkContext.broadcast({"spec": json.dumps(spec)})

    def get_or_create() -> Built:
        if "built" not in broadcast.value:
            # Spark already runs one worker per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            broadcast.value["built"] = factory(json.loads(broadcast.value["spec"]))
        return broadcast.value["built"]

    return get_or_create


def build_tokenizer(spec: dict) -> Tokenizer:
    return Tokenizer.from_str(json.dumps(spec))


def flatten_token_ids(id_lists: Iterable[Sequence[int]]) -> EncodedBatch:
    id_lists = list(id_lists)
    offsets = arrays.lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
    return (
        np.fromiter(itertools.chain.from_iterable(id_lists), ID_TYPE, offsets[-1]),
        offsets,
    )


def supports_word_level_encoding(spec: dict) -> bool:
    """Return whether encoding each word separately produces the same tokens as encoding the full text.

    Words are split on ASCII whitespace and between an ASCII letter and trailing punctuation. The supported split
    pattern ends a match at both boundaries, and none of the supported normalizers uses context across them.
    """
    normalizer = spec["normalizer"] or {"normalizers": []}
    pre_tokenizer = spec["pre_tokenizer"] or {}
    separators = set(string.whitespace + _TRAILING_PUNCTUATION)
    return (
        all(
            step in _WORD_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and pre_tokenizer.get("pretokenizers", [pre_tokenizer])[:1]
        == [_WORD_PRE_TOKENIZER]
        and not any(
            token["single_word"]
            or token["content"].isalpha()
            or set(token["content"]) & separators
            for token in spec["added_tokens"]
        )
    )


class TextEncoder:
    """Batch text encoder that wraps ``encode`` and caches results per word when the tokenizer supports it."""

    def __init__(
        self,
        spec: dict,
        encode: Callable[[list[str]], EncodedBatch],
        cache_bytes: int = CACHE_BYTES,
    ):
        self._encode = encode
        self._is_word_by_word = supports_word_level_encoding(spec)
        self._cache = WordCache(partial(_encode_words, encode), cache_bytes)

    @classmethod
    def of_library(cls, spec: dict, tokenizer: Tokenizer | None = None) -> TextEncoder:
        """Create an encoder backed entirely by the ``tokenizers`` library."""
        tokenizer = tokenizer or build_tokenizer(spec)
        model = tokenizer.model
        letters = string.ascii_letters

        def encode_with_pipeline(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        def encode_with_model(word: str) -> list[int]:
            return [token.id for token in model.tokenize(word.lower())]

        # Preprocessing a word costs more than its BPE merges, and words of ASCII letters usually only need lowercasing.
        can_skip_preprocessing = supports_word_level_encoding(
            spec
        ) and encode_with_model(letters) == encode_with_pipeline(letters)

        def encode_text(text: str) -> list[int]:
            return (
                encode_with_model(text)
                if can_skip_preprocessing and text.isascii() and text.isalpha()
                else encode_with_pipeline(text)
            )

        return cls(spec, lambda texts: flatten_token_ids(map(encode_text, texts)))

    def __call__(self, texts: pa.Array) -> EncodedBatch:
        if not self._is_word_by_word:
            return self._encode(texts.to_pylist())
        words, word_offsets = arrays.split_words(texts, _find_punctuation_after_letters)
        dict_encoded = words.dictionary_encode()
        ids, offsets = arrays.flatten(
            self._cache.values_of(dict_encoded.dictionary).take(dict_encoded.indices),
            ID_TYPE,
        )
        return ids, offsets[word_offsets]


def _encode_words(
    encode: Callable[[list[str]], EncodedBatch], words: pa.Array
) -> Iterator[pa.Array]:
    for start in range(0, len(words), _WORDS_PER_CALL):
        yield arrays.to_binary_array(
            *encode(words.slice(start, _WORDS_PER_CALL).view(pa.string()).to_pylist())
        )


def _find_punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    is_letter = (data | 0x20) - ord("a") < 26
    letter_run_ends = np.flatnonzero(is_letter[:-1] > is_letter[1:]) + 1
    return letter_run_ends[
        np.isin(data[letter_run_ends], list(_TRAILING_PUNCTUATION.encode()))
    ]
