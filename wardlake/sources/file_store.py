"""A file store backed by two tables: one with a row per file, and one with a row per record.

``files`` has ``file_id``, ``run_no``, ``folder``, ``file_name``, ``mime_type``, ``trashed`` and
``header_text``. ``records`` has ``record_id``, ``file_id`` and ``record_text``.
"""

from __future__ import annotations

import json
from contextlib import closing

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, octet_length, replace, when

from wardlake.session import run_concurrently
from wardlake.sources.csv_dialect import BYTE_ORDER_MARK, REGULAR_RECORD
from wardlake.sources.filesystem import FileSystem, join_path
from wardlake.sources.landing import (
    CSV_SUFFIX,
    DESCRIPTOR_FILE,
    IRREGULAR_FOLDER,
    TABLE_SUFFIX,
)

LANDING_FOLDER = "landing"
CSV_MIME_TYPE = "text/csv"
RECORDS_PER_PART = 50_000


def filter_csv_files(files: DataFrame, folder: str = LANDING_FOLDER) -> DataFrame:
    """Return the non-trashed CSV files directly in ``folder``, identified by MIME type rather than extension."""
    return files.filter(
        (col("folder") == folder)
        & (col("mime_type") == CSV_MIME_TYPE)
        & ~col("trashed")
    )


def route_files(files: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each file's target ``table_name`` and a ``registered`` flag; unregistered files get the default name."""
    table_lookup = registry.select(
        col("file_name").alias("lower_name"), col("table_name").alias("known_table")
    )
    default_table = replace("lower_name", lit(CSV_SUFFIX), lit(TABLE_SUFFIX))
    return (
        files.withColumn("lower_name", lower("file_name"))
        .join(table_lookup, "lower_name", "left")
        .withColumns(
            {
                "registered": col("known_table").isNotNull(),
                "table_name": coalesce("known_table", default_table),
            }
        )
        .drop("lower_name", "known_table")
    )


def with_sizes(files: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``size_bytes``: the UTF-8 length of the header and records, including a line feed for each."""
    body_sizes = records.groupBy("file_id").agg(
        F.sum(octet_length("record_text") + 1).alias("body_bytes")
    )
    size = octet_length("header_text") + 1 + coalesce("body_bytes", lit(0))
    return (
        files.join(body_sizes, "file_id", "left")
        .withColumn("size_bytes", size)
        .drop("body_bytes")
    )


def fetch_files(files: DataFrame, records: DataFrame, landing: str) -> None:
    """Copy ``files`` into the landing folder as UTF-8 CSV, skipping those already there.

    Each task writes its own part files, so a large file needs neither a shuffle nor a single writer.
    Files are written to a hidden staging folder and renamed into place once complete.

    The end of a record with an unclosed quote is known here but cannot be recovered from CSV text. Records
    that might not round-trip are therefore stored separately as hex, so every record parses independently.
    """
    fs = FileSystem(files.sparkSession, landing)
    with closing(fs.temporary_folder(landing, "_incoming")) as staging:
        existing_names = {entry.name for entry in fs.entries(landing)}
        source_files = files.select(
            "file_id", "run_no", "file_name", "header_text"
        ).collect()
        pending_files = [
            file
            for file in source_files
            if f"{file.file_id}{CSV_SUFFIX}" not in existing_names
        ]
        if not pending_files:
            return
        text = col("record_text")
        needs_validation = (
            text.contains('"') | text.contains("\n") | text.startswith(BYTE_ORDER_MARK)
        )
        (
            records.filter(
                col("file_id").isin([file.file_id for file in pending_files])
            )
            .withColumn(
                "form",
                when(needs_validation & ~text.rlike(REGULAR_RECORD), "hex").otherwise(
                    "text"
                ),
            )
            .sortWithinPartitions("form", "file_id", "record_id")
            .selectExpr(
                "form",
                "file_id",
                "if(form = 'hex', concat(hex(record_text), char(13)), record_text)",
            )
            .write.mode("append")
            .partitionBy("form", "file_id")
            .option("maxRecordsPerFile", RECORDS_PER_PART)
            .text(staging.path, compression="none")
        )

        def commit_file(file: Row) -> None:
            text_dir, hex_dir = (
                join_path(staging.path, f"form={form}/file_id={file.file_id}")
                for form in ("text", "hex")
            )
            fs.write_text(
                join_path(text_dir, DESCRIPTOR_FILE), json.dumps(file.asDict())
            )
            if fs.exists(hex_dir):
                fs.rename(hex_dir, join_path(text_dir, IRREGULAR_FOLDER))
            fs.rename(text_dir, join_path(landing, f"{file.file_id}{CSV_SUFFIX}"))

        run_concurrently(files.sparkSession, commit_file, pending_files)
