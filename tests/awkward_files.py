"""Generate a file store of random landing files. All names and records, including corrupt ones, are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardlake.functions.names import KEY_COLUMN
from wardlake.sources.datasets import dataset_path

_FILE_NAMES = (
    "A.csv",
    "a.CSV",
    "b c.csv.csv",
    "b_c.csv.csv",
    "_x.csv",
    "no extension",
    "É/d.csv",
    "known.csv",
)

# Maps each header to the typical values for its column.
_FIELD_VALUES = {
    KEY_COLUMN.upper(): ("015009", "14E247", "7"),
    "a.b": ("1", " 3", "+4", "-0", "100000", "007"),
    '"Sc, ore"': ("1.5", ".5", "2.", "1e3", "-2.25"),
    "x`y {0}": ("TRUE", "false"),
    "value": ("a", "B", '"x, y"', '"two\nlines"', '"say ""hi"""', " ", "\\"),
    "file_id": ("1", "2", "<11"),
    "it's 50%": ("NA",),
    "count(*)": ("5",),
}


def write_edge_case_store(source: str, target: Path) -> str:
    """Write landing tables with unusual names, conflicting types and malformed records, using the schemas in ``source``."""
    rng, files, records = random.Random(11), [], []
    for file_id in range(-12, 12):
        headers = rng.sample(list(_FIELD_VALUES), rng.choice([1, 2, 3, 5, 8]))
        name = rng.choice(_FILE_NAMES)
        header_text = ",".join(headers)
        files.append(
            (
                file_id,
                rng.choice([0, 5]),
                "landing",
                name,
                "text/csv",
                False,
                header_text,
            )
        )
        column_values = [
            _FIELD_VALUES[
                header if rng.random() < 0.75 else rng.choice(list(_FIELD_VALUES)[1:])
            ]
            for header in headers
        ]
        for _ in range(rng.choice([0, 1, 2, 5, 40])):
            records.append((len(records), file_id, _random_record(column_values, rng)))
    tables = {
        "landing_files": files,
        "landing_records": records,
        "dataset_registry": [("known.csv", "Known.Table")],
    }
    for name, rows in tables.items():
        schema = pq.read_schema(dataset_path(source, name))
        pq.write_table(
            pa.table(list(zip(*rows, strict=True)), schema=schema),
            dataset_path(str(target), name),
        )
    return str(target)


def _random_record(column_values: list[tuple[str, ...]], rng: random.Random) -> str:
    fields = [
        rng.choice(("", "N/A", '""') if rng.random() < 0.15 else values)
        for values in column_values
    ]
    malformed = [fields[:-1], [*fields, "extra"], [*fields[:-1], '"open']]
    return ",".join(rng.choice(malformed) if rng.random() < 0.2 else fields)
