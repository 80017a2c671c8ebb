"""Subtracting paragraph sketches recovers exactly the paragraphs that differ."""

import random

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from wardlake.llm.paragraph_sketch import (
    SKETCH_WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint,
)
from wardlake.session import create_local_dataframe


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def digests(text):
    paragraphs = (
        line.encode() for line in (text or "").replace("\r\n", "\n").split("\n")
    )
    return {
        int.from_bytes(xxhash.xxh64_digest(line, 42), signed=True)
        for line in paragraphs
        if line.strip()
    }


def compare(spark, pairs):
    texts_df = create_local_dataframe(spark, pairs, "old string, new string")
    sketches_df = texts_df.withColumns(
        {"a": fingerprint(col("old")), "b": fingerprint(col("new"))}
    )
    a, b, old, new = map(col, ("a", "b", "old", "new"))
    return sketches_df.withColumns(
        {
            "once": compare_fingerprints(a, b),
            "retried": compare_versions(a, b, old, new),
        }
    )


def test_sketch_decoding_recovers_set_differences(spark):
    rng = random.Random(0)
    pairs = [
        tuple(lines(rng.sample(range(2 * n), rng.randint(0, n))) for _ in "ab")
        for n in range(1, 150)
    ]
    pairs += [
        (None, None),
        (None, "a"),
        ("", " \n\n"),
        ("a\r\nb\n\nb", "b\na"),
        ("é" * 200_000, "é" * 199_999),
    ]
    rows = compare(spark, pairs).collect()
    for row in rows:
        old, new = digests(row.old), digests(row.new)
        assert (row.retried.removed, row.retried.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.retried.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row.a == row.b) == (old == new)
        assert row.once == (row.retried if row.retried.width == SKETCH_WIDTH else None)
    assert len({row.retried.width for row in rows}) >= 3


def test_small_sketch_recovers_small_edit_in_long_text(spark):
    edited, rewritten = compare(
        spark, [(lines(range(20_000)), lines(range(n, 20_001))) for n in (2, 15_000)]
    ).collect()
    assert len(edited.a.split()) == 1 + 3 * SKETCH_WIDTH
    assert (edited.once.removed, edited.once.added) == (
        sorted(digests(lines([0, 1]))),
        [*digests(lines([20_000]))],
    )
    assert rewritten.once is None and len(rewritten.retried.removed) == 15_000


def test_comparison_returns_null_for_mismatched_widths_or_null_input(spark):
    fingerprints_df = spark.range(1).select(
        fingerprint(lit("a")).alias("a"), fingerprint(lit("a"), 8).alias("b")
    )
    incompatible_cols = (col("b"), lit(None).cast("string"))
    assert list(
        fingerprints_df.select(
            *(compare_fingerprints(col("a"), other) for other in incompatible_cols)
        ).first()
    ) == [None, None]


def test_empty_input(spark):
    assert compare(spark, []).collect() == []
