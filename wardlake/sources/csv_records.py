"""Read multiple CSV deliveries with different schemas in a single scan.

Spark's CSV source supports one schema per scan, drops blank lines, cannot distinguish too few fields
from too many, and reads each file in a single task in multiline mode. This module reads with the
text source and parses with regular expressions instead, so every record is accounted for and large
files are split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    posexplode,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    unhex,
    when,
)

from wardlake.functions.columns import constant, union_all
from wardlake.session import create_local_dataframe
from wardlake.sources.csv_blocks import build_record_aligned_blocks
from wardlake.sources.csv_dialect import (
    BYTE_ORDER_MARK,
    CLOSED_RECORD,
    MISSING_TOKENS,
    NEXT_FIELD,
    NEXT_RECORD,
    QUOTED_PART,
)
from wardlake.sources.filesystem import FileSystem, escape_glob, join_path
from wardlake.sources.landing import (
    DESCRIPTOR_FILE,
    IRREGULAR_FOLDER,
    Delivery,
    lookup_by_file_id,
)
from wardlake.sources.scratch import ScratchSpace

# Record parse statuses.
ROW = "row"
BLANK = "blank"
TOO_MANY_FIELDS = "too_many_fields"
UNCLOSED_QUOTE = "unclosed_quote"
MALFORMED_STATUSES = (TOO_MANY_FIELDS, UNCLOSED_QUOTE)

WHOLE_FILE_BYTES = 8 << 20
BLOCK_BYTES = 256 << 10

_RECORDS_SCHEMA = (
    "file_id bigint, status string, fields array<string>, record_text string"
)


def read_records(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    scratch: ScratchSpace | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per non-header record, with ``file_id``, ``status``, ``fields`` and ``record_text``.

    For a ``ROW``, ``fields`` holds the unquoted values, with null for missing ones, and may be shorter
    than the header. ``record_text`` is set only for ``MALFORMED_STATUSES``. Files and part files larger
    than ``whole_file_bytes`` are read in blocks; the rest are each read by a single task.
    """
    if not deliveries:
        return create_local_dataframe(spark, [], _RECORDS_SCHEMA)
    is_large = col("_metadata.file_size") > whole_file_bytes
    text_df = _read_whole_files(spark, deliveries, ~is_large)
    large_deliveries = [
        delivery for delivery in deliveries if delivery.size_bytes > whole_file_bytes
    ]
    if (
        large_deliveries
        and not (
            lines := union_all(
                _read_lines(spark, delivery, is_large) for delivery in large_deliveries
            )
        ).isEmpty()
    ):
        text_df = text_df.union(
            build_record_aligned_blocks(
                lines, block_bytes, scratch or ScratchSpace(spark)
            )
        )

    is_plain = lookup_by_file_id(
        {delivery.file_id: not delivery.is_fetched for delivery in deliveries},
        "boolean",
    )
    n_columns = lookup_by_file_id(
        {delivery.file_id: len(delivery.columns) for delivery in deliveries}, "int"
    )
    # Fetched records are terminated by LF only, so their trailing CR is data and must be preserved.
    strip_cr_expr = "if(is_plain AND endswith(record, char(13)), left(record, length(record) - 1), record) AS record"
    records = (
        text_df.withColumns({"is_plain": is_plain, "width": n_columns})
        .select(
            "*",
            posexplode(regexp_extract_all("text", lit(NEXT_RECORD))).alias(
                "position", "record"
            ),
        )
        .filter("NOT (is_plain AND is_top) OR position > 0")
        .selectExpr("file_id", strip_cr_expr, "width")
    )
    if irregular_deliveries := [
        delivery for delivery in deliveries if delivery.has_irregular_records
    ]:
        records = records.union(
            _read_irregular(spark, irregular_deliveries).withColumn("width", n_columns)
        )
    return _split_fields(records)


def _read_text(
    spark: SparkSession, deliveries: Sequence[Delivery], file_filter: Column, **options
) -> DataFrame:
    text_df = spark.read.text(
        [escape_glob(delivery.path) for delivery in deliveries],
        recursiveFileLookup=True,
        **options,
    )
    return text_df.filter(file_filter & (col("_metadata.file_name") != DESCRIPTOR_FILE))


def _file_id(spark: SparkSession, deliveries: Sequence[Delivery]) -> Column:
    """Map the path of each scanned file or part file to its delivery's ``file_id``."""
    fs = FileSystem(spark, deliveries[0].path)
    file_ids = constant(
        {fs.uri(delivery.path): delivery.file_id for delivery in deliveries},
        "map<string, bigint>",
    )
    path = col("_metadata.file_path")
    unmatched_error = raise_error(concat(lit("file belongs to no delivery: "), path))
    return coalesce(
        file_ids[path],
        file_ids[regexp_replace(path, f"(/{IRREGULAR_FOLDER})?/[^/]*$", "")],
        unmatched_error,
    )


def _read_whole_files(
    spark: SparkSession, deliveries: Sequence[Delivery], file_filter: Column
) -> DataFrame:
    """Read each file matching ``file_filter`` as one row, stripping a leading BOM as line-based reads do."""
    text = expr(f"if(startswith(value, '{BYTE_ORDER_MARK}'), substr(value, 2), value)")
    text_df = _read_text(spark, deliveries, file_filter, wholetext=True)
    return text_df.select(_file_id(spark, deliveries), text, lit(True)).toDF(
        "file_id", "text", "is_top"
    )


def _read_irregular(spark: SparkSession, deliveries: Sequence[Delivery]) -> DataFrame:
    """Read and decode the irregular records, which are stored separately as hex."""
    lines = spark.read.text(
        [
            join_path(escape_glob(delivery.path), IRREGULAR_FOLDER, "*")
            for delivery in deliveries
        ]
    )
    return lines.select(
        _file_id(spark, deliveries), unhex("value").cast("string")
    ).toDF("file_id", "record")


def _read_lines(
    spark: SparkSession, delivery: Delivery, file_filter: Column
) -> DataFrame:
    """Read the lines of a delivery's files matching ``file_filter``, as input for ``build_record_aligned_blocks``."""
    return _read_text(spark, [delivery], file_filter, lineSep="\n").selectExpr(
        f"{delivery.file_id}L AS file_id",
        "xxhash64(_metadata.file_path) AS part",
        "_metadata.file_block_start AS split_start",
        "concat(value, char(10)) AS text",
    )


def _split_fields(records: DataFrame) -> DataFrame:
    record = col("record")
    terminated_record = concat(record, lit(","))
    has_quote = record.contains('"')
    unquoted_fields = transform(
        regexp_extract_all(terminated_record, lit(NEXT_FIELD)), _unquote
    )
    raw_fields = when(has_quote, unquoted_fields).otherwise(split(record, ","))
    fields = transform(raw_fields, lambda text: when(~text.isin(*MISSING_TOKENS), text))
    status = (
        when(record == "", BLANK)
        .when(has_quote & ~terminated_record.rlike(CLOSED_RECORD), UNCLOSED_QUOTE)
        .when(size("fields") > col("width"), TOO_MANY_FIELDS)
        .otherwise(ROW)
    )
    return (
        # The explode blocks predicate pushdown, which would make downstream filters parse each record again.
        records.withColumn("fields", explode(array(fields)))
        .withColumn("status", status)
        .select(
            "file_id",
            "status",
            when(col("status") == ROW, col("fields")).alias("fields"),
            when(col("status").isin(*MALFORMED_STATUSES), record).alias("record_text"),
        )
    )


def _unquote(text: Column) -> Column:
    content = regexp_replace(text, QUOTED_PART, "$1")
    return when(text.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        text
    )
