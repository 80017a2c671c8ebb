"""List the CSV deliveries in a landing folder and route each to its target table.

A delivery is an entry whose name ends in ``.csv`` (case-insensitive). It is one of:

* a CSV file;
* a folder of part files that each start with the header, as written by Spark;
* a folder of headerless part files, plus a ``delivery.json`` with the file's id, run, name and
  header. ``file_store.fetch_files`` uses this layout because file names are not unique. Records
  that cannot be delimited in CSV text are stored in the ``_irregular`` subfolder as hex-encoded,
  CRLF-terminated lines, so each takes exactly twice its original size.
"""

from __future__ import annotations

import csv
import hashlib
import json
from collections.abc import Callable, Iterable, Mapping
from contextlib import closing
from dataclasses import dataclass, replace
from itertools import chain, count

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, map_from_arrays

from wardlake.functions.columns import constant
from wardlake.session import run_concurrently
from wardlake.sources.filesystem import Entry, FileSystem, join_path

DESCRIPTOR_FILE = "delivery.json"
IRREGULAR_FOLDER = "_irregular"
FILE_MARKER_PREFIX = "file:"

# An unregistered file's table name is its lowercased file name with CSV_SUFFIX replaced by TABLE_SUFFIX.
CSV_SUFFIX = ".csv"
TABLE_SUFFIX = "_parquet"


@dataclass(frozen=True)
class Delivery:
    """Metadata for one delivered CSV file.

    ``arrival`` is the sort key for deliveries. ``fingerprint`` changes when the content at ``path`` changes.
    ``columns`` is empty for a file without a header. ``is_fetched`` is true if it has a ``delivery.json``.
    """

    file_id: int
    file_name: str
    table_name: str
    path: str
    size_bytes: int
    arrival: tuple[int, int]
    fingerprint: str
    columns: tuple[str, ...] = ()
    is_fetched: bool = False
    has_irregular_records: bool = False

    @property
    def mark(self) -> str:
        """The marker key that a table uses to record this delivery as loaded."""
        return FILE_MARKER_PREFIX + self.path.rpartition("/")[2]

    def is_among(self, markers: Mapping[str, str | int]) -> bool:
        """Return whether a table's load ``markers`` include this delivery with its current fingerprint."""
        return markers.get(self.mark) == self.fingerprint


def resolve_table_name(file_name: str, registry: Mapping[str, str]) -> str:
    """Look up the target table by lowercased file name, falling back to a name derived from it."""
    name = file_name.lower()
    return registry.get(name, name.replace(CSV_SUFFIX, TABLE_SUFFIX))


def list_deliveries(
    spark: SparkSession,
    landing: str,
    registry: Mapping[str, str] | None = None,
    is_loaded: Callable[[Delivery], bool] | None = None,
) -> list[Delivery]:
    """List the deliveries directly in ``landing``, oldest first, reading only the headers of those not yet loaded."""
    if not landing:
        raise ValueError("the landing folder is not set")
    return describe_deliveries(
        spark, FileSystem(spark, landing).entries(landing), registry, is_loaded
    )


def describe_deliveries(
    spark: SparkSession,
    entries: Iterable[Entry],
    registry: Mapping[str, str] | None = None,
    is_loaded: Callable[[Delivery], bool] | None = None,
) -> list[Delivery]:
    """Build a ``Delivery`` for each non-hidden CSV among the given landing folder ``entries``, oldest first."""
    csv_entries = [
        entry
        for entry in entries
        if entry.name.lower().endswith(CSV_SUFFIX) and not entry.is_hidden
    ]
    if not csv_entries:
        return []
    fs = FileSystem(spark, csv_entries[0].path)

    def describe_entry(entry: Entry) -> Delivery:
        delivery = _describe_delivery(fs, entry, registry or {})
        if delivery.is_fetched or is_loaded and is_loaded(delivery):
            return delivery
        return replace(delivery, columns=_read_header(fs, entry))

    return sorted(
        run_concurrently(spark, describe_entry, csv_entries),
        key=lambda delivery: (delivery.arrival, delivery.path),
    )


def get_load_markers(deliveries: Iterable[Delivery]) -> dict[str, str]:
    """Return the markers (key to fingerprint) that a table records when it loads these deliveries."""
    return {delivery.mark: delivery.fingerprint for delivery in deliveries}


def lookup_by_file_id(values: Mapping[int, object], data_type: str) -> Column:
    """Look up each row's ``file_id`` in ``values``, which is embedded in the plan as a map literal."""
    file_ids = constant(list(values), "array<bigint>")
    return map_from_arrays(
        file_ids, constant(list(values.values()), f"array<{data_type}>")
    )[col("file_id")]


def column_names(lines: Iterable[str]) -> tuple[str, ...]:
    """Parse the header at the start of ``lines`` into lowercase column names, adding a suffix to duplicates."""
    lines = iter(lines)
    first_line = next(lines, "").removeprefix("\ufeff")
    try:
        fields = next(csv.reader(chain([first_line], lines), strict=True))
    except csv.Error:
        fields = first_line.rstrip("\r\n").split(",")
    names: list[str] = []
    for position, field in enumerate(fields):
        name = field.lower() or f"unnamed: {position}"
        candidates = chain([name], (f"{name}.{suffix}" for suffix in count(1)))
        names.append(
            next(candidate for candidate in candidates if candidate not in names)
        )
    return tuple(names)


def _describe_delivery(
    fs: FileSystem, entry: Entry, registry: Mapping[str, str]
) -> Delivery:
    descriptor_path = join_path(entry.path, DESCRIPTOR_FILE)
    size = fs.size(entry.path) if entry.is_folder else entry.size
    if entry.is_folder and fs.exists(descriptor_path):
        metadata = json.loads(fs.read_text(descriptor_path))
        descriptor_entry = fs.entry(descriptor_path)
        header = metadata["header_text"] + "\n"
        irregular_dir = join_path(entry.path, IRREGULAR_FOLDER)
        irregular_size = fs.size(irregular_dir) if fs.exists(irregular_dir) else 0
        return Delivery(
            file_id=metadata["file_id"],
            file_name=metadata["file_name"],
            table_name=resolve_table_name(metadata["file_name"], registry),
            path=entry.path,
            size_bytes=size
            - descriptor_entry.size
            - irregular_size // 2
            + len(header.encode()),
            arrival=(metadata["run_no"], metadata["file_id"]),
            fingerprint=f"{size}@{descriptor_entry.modified}",
            columns=column_names([header]),
            is_fetched=True,
            has_irregular_records=irregular_size > 0,
        )
    return Delivery(
        file_id=int.from_bytes(
            hashlib.blake2b(entry.name.encode(), digest_size=7).digest(), "big"
        ),
        file_name=entry.name,
        table_name=resolve_table_name(entry.name, registry),
        path=entry.path,
        size_bytes=size,
        arrival=(entry.modified, 0),
        fingerprint=f"{size}@{entry.modified}",
    )


def _read_header(fs: FileSystem, entry: Entry) -> tuple[str, ...]:
    parts = fs.entries(entry.path) if entry.is_folder else [entry]
    for part in parts:
        if not (part.is_hidden or part.is_folder):
            with closing(fs.lines(part.path)) as lines:
                if names := column_names(lines):
                    return names
    return ()
