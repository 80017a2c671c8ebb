"""Tests for CSV parsing: the dialect, malformed records, and large files split across tasks."""

import csv
import io
import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tests.compare import assert_same_rows
from wardlake.session import child_session, create_local_dataframe
from wardlake.sources import file_store
from wardlake.sources.csv_blocks import build_record_aligned_blocks
from wardlake.sources.csv_dialect import MAX_MULTILINE_CHARS, MISSING_TOKENS
from wardlake.sources.csv_records import read_records
from wardlake.sources.datasets import SCHEMAS
from wardlake.sources.landing import column_names, list_deliveries, resolve_table_name
from wardlake.sources.scratch import ScratchSpace

BLOCK_READ_OPTIONS = {"whole_file_bytes": 0, "block_bytes": 8}


@pytest.fixture(params=[{}, BLOCK_READ_OPTIONS], ids=["whole", "in_blocks"])
def read(request, spark, tmp_path):
    """Return a function that reads CSV text as a whole file, or in tiny splits and blocks to simulate a very large one."""
    session = child_session(spark, {"spark.sql.files.maxPartitionBytes": "2000"})

    def read_csv_text(text):
        (tmp_path / "file.csv").write_bytes(text.encode())
        return read_records(
            session, list_deliveries(session, str(tmp_path)), **request.param
        ).drop("file_id")

    return read_csv_text


def rows(*records):
    return [("row", list(fields), None) for fields in records]


def test_fields_are_unquoted_but_otherwise_unaltered(read):
    text = 'a,b\n"x, y","say ""hi"""\n"two\nlines", padded \nback\\slash\\,"\\"\n007,É松\n5" pipe,"ab"c\n'
    expected = [
        ("x, y", 'say "hi"'),
        ("two\nlines", " padded "),
        ("back\\slash\\", "\\"),
        ("007", "É松"),
    ]
    assert_same_rows(read(text), rows(*expected, ('5" pipe', "abc")))


def test_quoted_and_unquoted_missing_tokens_parse_as_null(read):
    text = (
        "a,b\n"
        + "".join(f'{token},"{token}"\n' for token in MISSING_TOKENS)
        + " NA,none\n"
    )
    assert_same_rows(
        read(text), rows(*[(None, None)] * len(MISSING_TOKENS), (" NA", "none"))
    )


def test_handles_crlf_bom_and_missing_trailing_newline(read):
    assert_same_rows(
        read('\ufeff"a\r\nb",c\r\n1,"x\r\ny"\r\n2,z'), rows(("1", "x\r\ny"), ("2", "z"))
    )


def test_reports_every_malformed_record(read):
    # The corrupt records are synthetic test data.
    text = 'a,b\n\n1\n1,2,\n3,"open\n4,x\n5,y\n6,y\n7,"z"\n8,"open at the end\n'
    expected = [
        ("blank", None, None),
        ("too_many_fields", None, "1,2,"),
        ("unclosed_quote", None, '3,"open'),
        ("unclosed_quote", None, '8,"open at the end'),
    ]
    assert_same_rows(
        read(text),
        expected + rows(("1",), ("4", "x"), ("5", "y"), ("6", "y"), ("7", "z")),
    )


def test_newline_before_unclosed_quote_yields_one_malformed_record(read):
    # The corrupt record is synthetic test data.
    malformed_record = '"two\nlines","open'
    assert_same_rows(
        read(f"a,b\n{malformed_record}\n1,x\n"),
        [("unclosed_quote", None, malformed_record), *rows(("1", "x"))],
    )


def test_header_only_file_has_no_records(read):
    assert read("a,b\n").collect() == []


def test_long_field_is_not_truncated(read):
    field = 'say "hi", ' * 20_000 + "\n" * 50 + "end"
    assert_same_rows(
        read('a,b\n1,"' + field.replace('"', '""') + '"\n'), rows(("1", field))
    )


def test_random_fields_round_trip(read):
    rng, buffer = random.Random(1), io.StringIO()
    input_rows = [
        ["".join(rng.choices('ab,"\n \\', k=rng.randrange(6))) for _ in range(3)]
        for _ in range(1500)
    ]
    csv.writer(buffer, lineterminator="\n").writerows([["a", "b", "c"], *input_rows])
    assert_same_rows(
        read(buffer.getvalue()),
        rows(*([field or None for field in row] for row in input_rows)),
    )


@pytest.mark.parametrize("alphabet", ['a,"\n', 'aaaaab,,"\n\n\n\r'])
@pytest.mark.parametrize("block_bytes", [1, 12, 90])
def test_block_read_matches_whole_file_read_on_random_text(
    spark, tmp_path, alphabet, block_bytes
):
    # Fuzz with random characters to cover every way a quote can be left unclosed.
    (tmp_path / "noise.csv").write_bytes(
        ("a,b\n" + "".join(random.Random(2).choices(alphabet, k=20_000))).encode()
    )
    deliveries = list_deliveries(spark, str(tmp_path))
    block_read_df = read_records(
        spark, deliveries, whole_file_bytes=0, block_bytes=block_bytes
    )
    assert_same_rows(block_read_df, read_records(spark, deliveries).collect())


def test_strips_bom_only_before_header(read):
    assert_same_rows(
        read("\ufeffa,b\n" + "\ufeffx,y\n" * 20), rows(*[("\ufeffx", "y")] * 20)
    )


@pytest.mark.parametrize(
    ("records_per_part", "limits"), [(1000, {}), (7, {}), (50, BLOCK_READ_OPTIONS)]
)
def test_fetched_records_parse_independently_of_adjacent_records(
    spark, tmp_path, monkeypatch, records_per_part, limits
):
    # The corrupt records are synthetic test data; None marks a record with an unclosed quote.
    fields_by_text = {
        '1,"open,AA': None,
        '1,"two\nlines,AA': None,
        "2,B,AA": ["2", "B", "AA"],
        '4,pipe 5",AA': ["4", 'pipe 5"', "AA"],
        '5,"two\nlines"!,é': ["5", "two\nlines!", "é"],
        '6,"two\nlines",AA\r': ["6", "two\nlines", "AA\r"],
        "\ufeff7,bare\nline": ["\ufeff7", "bare\nline"],
        "\ufeff8": ["\ufeff8"],
    }
    texts = [text for pair in permutations(fields_by_text, 2) for text in pair]
    files_df = create_local_dataframe(
        spark,
        [(1, 1, "landing", "a.csv", "text/csv", False, "a,b,c")],
        SCHEMAS["landing_files"],
    )
    records_df = create_local_dataframe(
        spark,
        [(n, 1, text) for n, text in enumerate(texts)],
        SCHEMAS["landing_records"],
    )
    monkeypatch.setattr(file_store, "RECORDS_PER_PART", records_per_part)
    file_store.fetch_files(files_df, records_df.coalesce(2), str(tmp_path))

    (delivery,) = list_deliveries(spark, str(tmp_path))
    assert delivery.size_bytes == len(
        "".join(f"{text}\n" for text in ["a,b,c", *texts]).encode()
    )
    expected = [
        (
            ("row", fields_by_text[text], None)
            if fields_by_text[text]
            else ("unclosed_quote", None, text)
        )
        for text in texts
    ]
    assert_same_rows(
        read_records(spark, [delivery], **limits).drop("file_id"), expected
    )


def test_block_size_stays_bounded_between_distant_stray_quotes(spark, tmp_path):
    # The stray quotes are synthetic test data.
    n_lines = 3 * MAX_MULTILINE_CHARS // 100
    (tmp_path / "a.csv").write_text(
        'a,b\n1,"open\n' + f"2,{'x' * 97}\n" * n_lines + '3,pipe 5"\n'
    )
    lines_df = spark.read.text(str(tmp_path)).selectExpr(
        "0L file_id", "0L part", "0L split_start", "value || '\n' text"
    )
    assert (
        build_record_aligned_blocks(lines_df, 50_000, ScratchSpace(spark))
        .agg(F.max(length("text")))
        .first()[0]
        < 51_000
    )
    for limits in {}, {"whole_file_bytes": 0}:
        status_counts_df = (
            read_records(spark, list_deliveries(spark, str(tmp_path)), **limits)
            .groupBy("status")
            .count()
        )
        assert_same_rows(
            status_counts_df, [("unclosed_quote", 1), ("row", n_lines + 1)]
        )


def test_header_of_already_loaded_file_is_not_read(spark, tmp_path):
    for name in "new.csv", "old.csv":
        (tmp_path / name).write_text("a\n")
    deliveries = list_deliveries(
        spark, str(tmp_path), is_loaded=lambda file: file.file_name == "old.csv"
    )
    assert {file.file_name: file.columns for file in deliveries} == {
        "new.csv": ("a",),
        "old.csv": (),
    }


def test_large_and_small_parts_of_several_files_are_read_together(spark, tmp_path):
    (tmp_path / "parts.csv").mkdir()
    row_counts = {
        "parts.csv/0": 40,
        "parts.csv/1": 1,
        "parts.csv/2": 30,
        "large.csv": 50,
        "small.csv": 2,
    }
    for name, n_rows in row_counts.items():
        (tmp_path / name).write_text("name,note\n" + f'{name},"two\nlines"\n' * n_rows)
    deliveries = list_deliveries(spark, str(tmp_path))
    file_ids = {delivery.file_name: delivery.file_id for delivery in deliveries}
    records_df = read_records(spark, deliveries, whole_file_bytes=200, block_bytes=100)
    expected = [
        (file_ids[name.partition("/")[0]], [name, "two\nlines"], n_rows)
        for name, n_rows in row_counts.items()
    ]
    assert_same_rows(records_df.groupBy("file_id", "fields").count(), expected)


def test_directory_of_part_files_is_one_delivery(spark, tmp_path):
    spark.range(10, numPartitions=3).write.csv(str(tmp_path / "ids.csv"), header=True)
    (delivery,) = list_deliveries(spark, str(tmp_path))
    assert delivery.columns == ("id",)
    assert_same_rows(
        read_records(spark, [delivery]).select("fields"),
        [([str(number)],) for number in range(10)],
    )


def test_lists_only_top_level_csv_files_and_handles_special_characters(spark, tmp_path):
    landing_dir = tmp_path / "in box [1]"
    (landing_dir / "archive").mkdir(parents=True)
    expected_names = ["A.CSV", "b (2) {x} [y] 100%+é#?.csv"]
    for name in [*expected_names, "notes.txt", "archive/old.csv", ".hidden.csv"]:
        (landing_dir / name).write_text(f"name\n{name}\n")
    deliveries = list_deliveries(spark, str(landing_dir))
    assert sorted(delivery.file_name for delivery in deliveries) == expected_names
    expected = [(delivery.file_id, [delivery.file_name]) for delivery in deliveries]
    assert_same_rows(
        read_records(spark, deliveries).select("file_id", "fields"), expected
    )


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        (['\ufeffA,"Score, 4-Qtr."\n'], ("a", "score, 4-qtr.")),
        (["a,A,,a\n"], ("a", "a.1", "unnamed: 2", "a.2")),
        (['a,"two\n', 'lines"\n', "1,2\n"], ("a", "two\nlines")),
        (['a,"open\n', "1,2\n"], ("a", '"open')),
        ([], ()),
    ],
)
def test_column_names(lines, expected):
    assert column_names(lines) == expected


def test_table_routing_is_case_insensitive_and_falls_back_to_file_name():
    assert (
        resolve_table_name(
            "Provider_Info.CSV", {"provider_info.csv": "provider_parquet"}
        )
        == "provider_parquet"
    )
    assert resolve_table_name("Swing.csv.csv", {}) == "swing_parquet_parquet"
