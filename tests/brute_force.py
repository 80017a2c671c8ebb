"""Naive in-memory reference implementations of reading, cleaning and loading, used to verify the Spark jobs."""

from __future__ import annotations

import csv
import io
import math
import re
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow.parquet as pq

from wardlake.functions.names import KEY_COLUMN, short_name
from wardlake.sources.csv_dialect import MISSING_TOKENS
from wardlake.sources.datasets import dataset_path

_NUMBER = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def read_rows(data_dir: str, name: str) -> list[dict]:
    rows = pq.read_table(dataset_path(data_dir, name)).to_pylist()
    return [
        {key: None if value != value else value for key, value in row.items()}
        for row in rows
    ]


def is_number(text: str | None) -> bool:
    return text is not None and _NUMBER.fullmatch(text) is not None


def quantile(values: Sequence[float], p: float) -> float:
    sorted_values = sorted(values)
    position = (len(values) - 1) * p
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return (
        lower if lower == upper else (1 - position % 1) * lower + position % 1 * upper
    )


def non_null_values(rows: Sequence[dict], column: str) -> list:
    return [row[column] for row in rows if row.get(column) is not None]


def distinct(rows: Sequence[dict]) -> list[dict]:
    return list({tuple(row.items()): row for row in rows}.values())


def fill_nulls(rows: Sequence[dict], columns: Collection[str]) -> list[dict]:
    fill_values = {}
    for column in columns:
        if counts := Counter(values := non_null_values(rows, column)):
            is_numeric = isinstance(values[0], float)
            fill_values[column] = (
                quantile(values, 0.5)
                if is_numeric
                else min(counts, key=lambda v: (-counts[v], v))
            )
    return [
        {
            column: fill_values.get(column) if value is None else value
            for column, value in row.items()
        }
        for row in rows
    ]


def cap_outliers(rows: Sequence[dict]) -> list[dict]:
    rows = [dict(row) for row in rows]
    for column in {
        column
        for row in rows
        for column, value in row.items()
        if isinstance(value, float)
    }:
        q1, q3 = (quantile(non_null_values(rows, column), p) for p in (0.25, 0.75))
        for row in rows:
            row[column] = min(
                max(row[column], q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)
            )
    return rows


@dataclass
class ReferenceFile:
    file_id: int
    run_no: int
    table: str
    size_bytes: int
    columns: list[str]
    rows: list[dict]
    counts: Counter

    def type_of(self, column: str) -> str:
        values = non_null_values(self.rows, column)
        if column == KEY_COLUMN or not self.rows:
            return "string"
        if all(map(is_number, values)):
            return "double"
        return (
            "boolean"
            if all(value.lower() in ("true", "false") for value in values)
            else "string"
        )

    def cleaned(self) -> list[dict]:
        type_parsers = {
            "double": float,
            "boolean": lambda text: text.lower() == "true",
            "string": str,
        }
        column_parsers = {
            column: type_parsers[self.type_of(column)] for column in self.columns
        }
        typed_rows = [
            {
                column: text and column_parsers[column](text)
                for column, text in row.items()
            }
            for row in self.rows
        ]
        return cap_outliers(
            distinct(fill_nulls(typed_rows, set(self.columns) - {KEY_COLUMN}))
        )


@dataclass
class Table:
    files: list[ReferenceFile]
    types: dict[str, str]
    rows: list[dict]

    def select(self, names: Sequence[str]) -> list[tuple]:
        headers = {short_name(header): header for header in self.types}
        return [tuple(row[headers[name]] for name in names) for row in self.rows]


@cache
def listed_files(data_dir: str) -> list[ReferenceFile]:
    registry = {
        row["file_name"]: row["table_name"]
        for row in read_rows(data_dir, "dataset_registry")
    }
    records = read_rows(data_dir, "landing_records")
    files = []
    for file in sorted(
        read_rows(data_dir, "landing_files"),
        key=lambda row: (row["run_no"], row["file_id"]),
    ):
        if (file["folder"], file["mime_type"], file["trashed"]) != (
            "landing",
            "text/csv",
            False,
        ):
            continue
        file_name = file["file_name"].lower()
        record_texts = [
            row["record_text"] for row in records if row["file_id"] == file["file_id"]
        ]
        columns = [
            field.lower()
            for field in _parse_fields(file["header_text"].removeprefix("\ufeff"))
        ]
        rows, counts = [], Counter()
        for fields in map(_parse_fields, record_texts):
            if fields is None or len(fields) > len(columns):
                counts["bad"] += 1
            elif not fields:
                counts["blank"] += 1
            else:
                counts["short"] += len(fields) < len(columns)
                non_null_fields = {
                    key: text
                    for key, text in zip(columns, fields, strict=False)
                    if text not in MISSING_TOKENS
                }
                rows.append({key: non_null_fields.get(key) for key in columns})
        size_bytes = sum(
            len(text.encode()) + 1 for text in [file["header_text"], *record_texts]
        )
        table = registry.get(file_name, file_name.replace(".csv", "_parquet"))
        files.append(
            ReferenceFile(
                file["file_id"],
                file["run_no"],
                table,
                size_bytes,
                columns,
                rows,
                counts,
            )
        )
    return files


def load(files: Sequence[ReferenceFile]) -> dict[str, Table]:
    tables = {}
    for name in {file.table for file in files}:
        table_files, types = [file for file in files if file.table == name], {}
        for file in table_files:
            for column in file.columns:
                dtype = file.type_of(column)
                types[column] = dtype if types.get(column, dtype) == dtype else "string"
        rows = [
            {
                key: _as_text(row.get(key)) if dtype == "string" else row.get(key)
                for key, dtype in types.items()
            }
            for file in table_files
            for row in file.cleaned()
        ]
        tables[name] = Table(table_files, types, distinct(rows))
    return tables


def _parse_fields(record: str) -> list[str] | None:
    try:
        return next(csv.reader(io.StringIO(record, newline=""), strict=True), [])
    except csv.Error:
        return None


def _as_text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else str(value).lower()
