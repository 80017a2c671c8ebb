"""Encode and decode text with a byte-level BPE vocabulary, using NumPy to merge whole batches of words.

Text is split into words by the tokenizer file's own normalizer and pre-tokenizer, so Unicode character classes
match those used to train the vocabulary. Merging (see ``merge_rounds``) and decoding are implemented here.
Both match the output of the ``tokenizers`` library with no special tokens added or skipped.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wardlake.functions.columns import column
from wardlake.llm import arrays
from wardlake.llm.merge_rounds import MergeTable
from wardlake.llm.rows import sanitize_text, with_struct_fields
from wardlake.llm.tokenizer_file import (
    ID_TYPE,
    EncodedBatch,
    TextEncoder,
    build_tokenizer,
    cache_per_worker,
    read_tokenizer_spec,
)

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + i): byte for i, byte in enumerate(_UNPRINTABLE_BYTES)
}
_FIRST_FREE_CODE_POINT = 256 + len(_UNPRINTABLE_BYTES)
# Special token options that deviate from exact literal matching.
_MATCHING_RULES = ("single_word", "lstrip", "rstrip", "normalized")


def encode(
    docs_df: DataFrame, tokenizer_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column, empty for null or empty text. Special tokens in the text are mapped to their ids."""
    get_codec = _shared_codec(docs_df, tokenizer_path)
    ids = arrays.map_text_batches(
        lambda texts: get_codec().encode(texts),
        "array<int>",
        sanitize_text(text_column),
    )
    return docs_df.withColumn("token_ids", ids)


def decode(
    docs_df: DataFrame, tokenizer_path: str | None = None, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` text column. Null and unknown ids are skipped, and a null list decodes to an empty string."""
    get_codec = _shared_codec(docs_df, tokenizer_path)
    return docs_df.withColumn(
        "decoded",
        arrow_udf(lambda ids: get_codec().decode(ids), "string")(column(ids_column)),
    )


def round_trip(
    docs_df: DataFrame, tokenizer_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in a single pass, adding the ``token_ids`` and ``decoded`` columns."""
    get_codec = _shared_codec(docs_df, tokenizer_path)

    def encode_decode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return arrays.to_struct_array(token_ids=ids, decoded=get_codec().decode(ids))

    return with_struct_fields(
        docs_df,
        arrays.map_text_batches(
            encode_decode,
            "token_ids array<int>, decoded string",
            sanitize_text(text_column),
        ),
    )


def _shared_codec(docs_df: DataFrame, tokenizer_path: str | None):
    spec = read_tokenizer_spec(tokenizer_path)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "unk_token", "continuing_subword_prefix", "ignore_merges"),
            )
        )
        and pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1].get("type")
        == "ByteLevel"
        and (spec["decoder"] or {"type": "ByteLevel"})["type"] == "ByteLevel"
        and not any(
            token[rule] for token in spec["added_tokens"] for rule in _MATCHING_RULES
        )
    )
    if not is_supported:
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    return cache_per_worker(docs_df.sparkSession, spec, Codec)


def _special_token_ids(spec: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in spec["added_tokens"]}


class Codec:
    """Per-worker encoder and decoder for a tokenizer file."""

    def __init__(self, spec: dict):
        self._encoder = TextEncoder(spec, _BpeMerger(spec).encode)
        self._is_byte_level = spec["decoder"] is not None
        vocabulary = spec["model"]["vocab"] | _special_token_ids(spec)
        id_to_bytes = {
            token_id: self._spelling(token) for token, token_id in vocabulary.items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = self._encoder(texts)
        return pa.ListArray.from_arrays(offsets, ids.view(np.int32))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode token ids to text. If the tokenizer has no byte-level decoder, join the tokens with spaces."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        unknown_id = len(self._spellings) - 1
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        if tokens.null_count:
            offsets = arrays.lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if not self._is_byte_level:
            return pc.binary_join(token_lists, b" ").view(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(token_lists, b"").to_pylist()
            ],
            pa.string(),
        )

    def _spelling(self, token: str) -> bytes:
        is_byte_encoded = self._is_byte_level and set(token) <= _CHAR_TO_BYTE.keys()
        return (
            bytes(map(_CHAR_TO_BYTE.get, token)) if is_byte_encoded else token.encode()
        )


class _BpeMerger:
    """Pre-tokenizes text into words, maps them to symbol ids, and applies BPE merges to all distinct words at once."""

    def __init__(self, spec: dict):
        model = spec["model"]
        vocabulary = model["vocab"]
        special_tokens = _special_token_ids(spec)
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int64))

        preprocessor = build_tokenizer(
            spec | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        )
        self._normalise = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Represent each special token as a one-character placeholder outside the byte alphabet, so it is never merged.
        self._stand_ins = {
            token: chr(_FIRST_FREE_CODE_POINT + i)
            for i, token in enumerate(special_tokens)
        }
        alphabet = list(map(chr, range(_FIRST_FREE_CODE_POINT)))
        self._inner_ids, self._final_ids = (
            np.array(
                [
                    *(vocabulary.get(char + suffix, -1) for char in alphabet),
                    *special_tokens.values(),
                ]
            )
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )

    def _words(self, text: str) -> list[str]:
        words = []
        for part in self._special.split(text):
            if part in self._stand_ins:
                words.append(self._stand_ins[part])
            elif part:
                words.extend(word for word, _ in self._split(self._normalise(part)))
        return words

    def encode(self, texts: list[str]) -> EncodedBatch:
        words = pa.array(list(map(self._words, texts)), pa.list_(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_pylist()
        code_points = np.frombuffer("".join(distinct_words).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, distinct_words), np.int64)
        symbols = self._inner_ids[code_points]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self._final_ids[code_points[last_indices]]
        if (symbols < 0).any():
            raise ValueError("the vocabulary lacks a token for some byte")
        merged = arrays.to_binary_array(*self._merges.merge(symbols, lengths))
        ids, offsets = arrays.flatten(merged.take(dict_encoded.indices), ID_TYPE)
        return ids, offsets[words.offsets.to_numpy()]
