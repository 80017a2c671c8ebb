"""Test helpers that write deliberately corrupted or empty copies of the datasets."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardlake.sources.datasets import FACILITY_DATASETS, SCHEMAS, dataset_path

HOT_CCN = "000777"

_NON_NULL_COLUMNS = {"arrived_at", "release_date", "update_id"}

# Synthetic records: unclosed quotes, stray quotes, a single space, only commas, and a quoted null token.
_MALFORMED_RECORDS = (
    '111111,"never closed',
    '222222,5" pipe',
    '333333,"two\nlines',
    '444444,pipe 5"',
    " ",
    ",,",
    '"","NA"',
)


def write_messy_copy(source: str, target: Path) -> str:
    """Copy the datasets, skewing a third of the rows to one facility and adding nulls, NaN, bad keys, malformed records and duplicates."""
    rng = random.Random(7)
    for name in SCHEMAS:
        table = pq.read_table(dataset_path(source, name))
        rows = table.to_pylist()
        if name in (*FACILITY_DATASETS, "provider_releases"):
            # Rows sharing an update_id are duplicates; give them the same seed so they stay identical after corruption.
            seeds = [row.get("update_id", rng.random()) for row in rows]
            rows = [
                _corrupt_row(row, table.schema, random.Random(seed))
                for row, seed in zip(rows, seeds, strict=True)
            ]
            rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 20
        elif name == "landing_records":
            max_record_id = max(row["record_id"] for row in rows)
            malformed_records = [
                (file_id, text)
                for file_id in sorted({row["file_id"] for row in rows})
                for text in _MALFORMED_RECORDS
            ]
            rows += [
                {
                    "record_id": max_record_id + offset,
                    "file_id": file_id,
                    "record_text": text,
                }
                for offset, (file_id, text) in enumerate(
                    malformed_records[: 4 * len(_MALFORMED_RECORDS)], start=1
                )
            ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), dataset_path(str(target), name)
        )
    return str(target)


def write_empty_copy(source: str, target: Path) -> str:
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(dataset_path(source, name)).empty_table(),
            dataset_path(str(target), name),
        )
    return str(target)


def _corrupt_row(row: dict, schema: pa.Schema, rng: random.Random) -> dict:
    draw = rng.random()
    if draw < 0.33:
        row["ccn"] = HOT_CCN if draw < 0.28 else HOT_CCN.lstrip("0")
    elif draw < 0.38:
        row["ccn"] = rng.choice(["", "1234567", " 777"])
    for field in schema:
        draw = rng.random()
        if draw < 0.05 and field.name not in _NON_NULL_COLUMNS:
            row[field.name] = (
                float("nan") if draw < 0.02 and field.type == pa.float64() else None
            )
    return row
