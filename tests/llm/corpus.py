"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

from wardlake.session import create_local_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string"
TOKENIZERS = ("word_bpe_49k.json", "byte_bpe_50k.json")

# Syllables used to generate words in each synthetic language.
SYLLABLES = {
    "aa": "th he in er an re ing ed".split(),
    "bb": "sch ei ung ü keit zu ge ch".split(),
    "cc": "eau oi è que ment aux ç le".split(),
    "dd": "ка но ти ра ло ст же ия".split(),
}
# Tokenizer edge cases: special tokens, contractions, combining marks, unusual whitespace and casing.
EDGE_CASE_STRINGS = [
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> <| |> 's 'RE 'll ' don't 123 ½ ... , . ! ; aaaaaaa Hello".split(),
    *[
        "e\u0301",
        "\u0301",
        "=\u0338",
        "J\u030c",
        "İ",
        "ΟΔΟΣ",
        "ẞ",
        "\u1112\u1161\u11ab",
        "漢字",
        "😀",
        "\ufeff",
        "\0",
    ],
    *[
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
    ],
]
# The operators' internal column names, which may collide with columns in the input DataFrame.
CONFLICTING_COLUMNS = "id tie node block bytes start _found _fields _key_id _key_source _copy _range draw digest count".split()


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def generate_edge_case_text(seed: int, n_fragments: int) -> str:
    return "".join(random.Random(seed).choices(EDGE_CASE_STRINGS, k=n_fragments))


def make_edge_case_rows() -> list[tuple]:
    """Return normal documents plus edge cases: nulls in each column, empty and very long texts, and duplicate texts, IDs and rows."""
    languages = list(SYLLABLES)
    rows = [
        (
            n,
            generate_text(n, 30 + 7 * n, languages[n % 4]),
            languages[n % 4],
            f"s{n % 5}",
        )
        for n in range(40)
    ]
    return [
        *rows,
        rows[3],
        rows[3],
        (4, generate_text(104, 50), "aa", "s0"),
        (-7, rows[8][1], "aa", "s1"),
        (50, None, "aa", "s1"),
        (51, "", "bb", "s2"),
        (52, " \n\t", None, "s2"),
        (53, "12 + 3", "aa", None),
        (54, "One", None, None),
        (55, generate_text(55, 30_000), "aa", "s3"),
        (56, rows[20][1][:400] + " " + generate_text(56, 40), "aa", "s4"),
        (57, generate_edge_case_text(57, 200), None, "é"),
        (None, generate_text(58, 60), "aa", "s0"),
        (None, rows[12][1], "aa", "s0"),
        (None, None, None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame that also includes ``CONFLICTING_COLUMNS``, each set to its own name."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    extra_columns = {
        "n_chars": length("text").cast("bigint"),
        **{name: lit(name) for name in CONFLICTING_COLUMNS},
    }
    return (
        create_local_dataframe(spark, padded_rows, SCHEMA)
        .withColumns(extra_columns)
        .coalesce(n_partitions)
    )


def collect_and_check_columns(result_df: DataFrame) -> list:
    """Collect an operator's output and assert that ``CONFLICTING_COLUMNS`` passed through unchanged."""
    rows = result_df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
