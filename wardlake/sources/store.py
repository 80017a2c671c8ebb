"""Tables stored as plain directories of Snappy-compressed Parquet files, with atomic commits.

A table directory contains only current data files, so any Parquet reader can open it. Each write is staged in
the sibling directory ``_<table>.writes`` and committed by a small version file that lists it; a failure before
the commit leaves the table unchanged. After the commit, new files are moved in and superseded files moved out.
If a job fails during these moves, this module still reads the correct rows, and the next writer completes the
moves. Concurrent writers are not supported, and queries running while a table is overwritten must be restarted.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from wardlake.session import create_local_dataframe, run_concurrently
from wardlake.sources.filesystem import (
    Entry,
    FileSystem,
    OwnedFolder,
    escape_glob,
    join_path,
    unique_name,
)
from wardlake.sources.scratch import NO_SUCCESS_FILE

DEFAULT_PREFIX = "datasets/"
SMALL_WRITE_BYTES = 1 << 30

_VERSIONS = "_versions"
_DATA = "data"
_LAST_VERSION = 10**10 - 1
_MOVES_PER_THREAD = 32

# Write directories created by this process, keyed by path. Only these are ever deleted.
_own_writes: dict[str, OwnedFolder] = {}


class UnreadableTableError(RuntimeError):
    """Raised when a table location is not empty but does not contain a readable table."""


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table snapshot. Version 0 represents the table before its first write.

    The snapshot consists of the files from ``writes``; ``superseded`` lists the writes removed since the previous
    version. ``marks`` tracks processed inputs: files by name and fingerprint, streams by batch ID.
    These markers are committed atomically with the data, so a restarted job can rely on them.
    """

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    writes: Sequence[str] = ()
    superseded: Sequence[str] = ()
    n_rows: int = 0
    marks: Mapping[str, str | int] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> TableVersion:
        metadata = json.loads(text)
        return cls(**{**metadata, "schema": StructType.fromJson(metadata["schema"])})


class StoredTable:
    """A versioned Parquet table at ``path``, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = FileSystem(spark, path)
        self.path = self._files.qualify(path)
        parent, _, name = self.path.rpartition("/")
        self._beside = join_path(parent, f"_{name}.writes")

    def version(self) -> TableVersion:
        """Return the current version. The empty version 0 is returned only if the table was never written."""
        number = self._last_version_number()
        if number == 0:
            self._require_unused_location()
            return TableVersion()
        try:
            return TableVersion.from_json(
                self._files.read_text(self._version_path(number))
            )
        except Exception as error:
            raise UnreadableTableError(
                f"cannot read version {number} of {self.path}"
            ) from error

    def read(self, fallback_schema: str | StructType | None = None) -> DataFrame:
        """Read the current version. A missing table reads as empty given ``fallback_schema``, and raises otherwise."""
        version = self.version()
        if version.number:
            return self.read_version(version)
        if fallback_schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return create_local_dataframe(self.spark, [], fallback_schema)

    def read_version(self, version: TableVersion) -> DataFrame:
        """Read an unexpired version. Columns added after a row was written are null for that row."""
        write_paths = [
            write_dir.path
            for write_dir in self._write_folders()
            if write_dir.name in version.writes
        ]
        reader = self.spark.read.schema(version.schema).option(
            "pathGlobFilter", _file_pattern(version.writes)
        )
        return reader.parquet(*map(escape_glob, [self.path, *write_paths]))

    def append(
        self, df: DataFrame, marks: Mapping[str, str | int] | None = None
    ) -> int:
        """Append ``df`` and return its row count. It may add columns, but must match all existing ones."""
        version = self.recover()
        incoming_dtypes = dict(df.dtypes)
        for existing_field in version.schema:
            if (
                incoming_dtypes.get(existing_field.name)
                != existing_field.dataType.simpleString()
            ):
                raise ValueError(
                    f"rows for {self.path} need column {existing_field.simpleString()}"
                )
        write_dir, n_rows = self._write(df, version)
        writes = [*version.writes, write_dir.name]
        if (
            version.writes
            and not n_rows
            and len(incoming_dtypes) == len(version.schema)
        ):
            _own_writes.pop(write_dir.path).close()
            writes = version.writes
        self._publish(version, df.schema, writes, version.n_rows + n_rows, marks)
        return n_rows

    def replace(
        self, df: DataFrame, marks: Mapping[str, str | int] | None = None
    ) -> int:
        """Overwrite the table with ``df`` and return its row count. ``df`` may be derived from this table."""
        version = self.recover()
        write_dir, n_rows = self._write(df, version)
        self._publish(version, df.schema, [write_dir.name], n_rows, marks)
        return n_rows

    def compact(self, small_bytes: int = SMALL_WRITE_BYTES, min_writes: int = 2) -> int:
        """Compact small writes into one without increasing the file count. Return the number of writes compacted."""
        version = self.recover()
        files_by_write = {
            write: self._files.matches(self.path, _file_pattern([write]))
            for write in version.writes
        }
        small_writes = [
            write
            for write in version.writes
            if sum(f.size for f in files_by_write[write]) < small_bytes
        ]
        if len(small_writes) < min_writes:
            return 0
        df = self.read_version(
            TableVersion(schema=version.schema, writes=small_writes)
        ).hint("rebalance")
        compacted_dir, _ = self._write(
            df.coalesce(sum(len(files_by_write[write]) for write in small_writes)),
            version,
        )
        writes = [
            *(write for write in version.writes if write not in small_writes),
            compacted_dir.name,
        ]
        self._publish(version, version.schema, writes, version.n_rows, None)
        return len(small_writes)

    def recover(self) -> TableVersion:
        """Complete a failed writer's pending file moves and return the current version. For writers only."""
        version = self.version()
        self._move_files(version)
        return version

    def size_bytes(self) -> int:
        """Return the total size of the current data files in bytes."""
        return sum(file.size for file in self._files.matches(self.path, f"{_DATA}-*"))

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and failed writes, which are safe to delete while no job is running."""
        current_writes = self.version().writes
        return [
            write_dir.path
            for write_dir in self._write_folders()
            if write_dir.name not in current_writes
        ]

    def expire(self) -> list[str]:
        """Delete this process's superseded and failed writes, and return the remaining unused directories."""
        self.recover()
        for write_path in _own_writes.keys() & self.unused_folders():
            _own_writes.pop(write_path).close()
        return self.unused_folders()

    def _write(self, df: DataFrame, previous: TableVersion) -> tuple[OwnedFolder, int]:
        # Number writes in descending order so readers that infer the schema from the first file get the latest schema.
        write_dir = self._files.new_folder(
            self._beside, f"{_DATA}-{_LAST_VERSION - previous.number}"
        )
        _own_writes[write_dir.path] = write_dir
        observation = Observation()
        writer = (
            df.observe(observation, count("*").alias("n_rows"))
            .write.mode("append")
            .options(**NO_SUCCESS_FILE)
        )
        writer.option("mapreduce.output.basename", write_dir.name).parquet(
            write_dir.path, compression="snappy"
        )
        return write_dir, observation.get["n_rows"]

    def _publish(
        self,
        previous: TableVersion,
        schema: StructType,
        writes: Sequence[str],
        n_rows: int,
        marks: Mapping[str, str | int] | None,
    ) -> None:
        superseded = [write for write in previous.writes if write not in writes]
        merged_marks = {**previous.marks, **(marks or {})}
        version = TableVersion(
            previous.number + 1,
            schema.toNullable(),
            writes,
            superseded,
            n_rows,
            merged_marks,
        )
        temp_path = join_path(self.path, _VERSIONS, unique_name("draft"))
        self._files.write_text(temp_path, version.to_json())
        self._files.rename(temp_path, self._version_path(version.number))
        self._move_files(version)

    def _move_files(self, version: TableVersion) -> None:
        """Move data files so that the table directory matches ``version``. This operation is idempotent."""
        for write in version.superseded:
            self._move(write, self.path, join_path(self._beside, write))
        for write_dir in self._write_folders():
            if write_dir.name in version.writes:
                self._move(write_dir.name, write_dir.path, self.path)
                if write_dir.path in _own_writes:
                    _own_writes[write_dir.path].close()

    def _move(self, write: str, source: str, target: str) -> None:
        def move_batch(batch: Sequence[Entry]) -> None:
            self._files.make_folder(target)
            for file in batch:
                self._files.rename(file.path, join_path(target, file.name))

        files = self._files.matches(source, _file_pattern([write]))
        batches = [
            files[start : start + _MOVES_PER_THREAD]
            for start in range(0, len(files), _MOVES_PER_THREAD)
        ]
        run_concurrently(self.spark, move_batch, batches)

    def _write_folders(self) -> list[Entry]:
        return self._files.matches(self._beside, f"{_DATA}-*")

    def _last_version_number(self) -> int:
        """Find the latest version by exponential search, which relies on version numbers being contiguous."""
        latest, step = 0, 1
        while step:
            if self._files.exists(self._version_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _require_unused_location(self) -> None:
        """Raise if the location contains unrelated files, ignoring hidden ones that a failed first write may leave."""
        entries = (
            self._files.entries(self.path) if self._files.exists(self.path) else []
        )
        for entry in entries:
            if not entry.is_hidden:
                raise UnreadableTableError(
                    f"{self.path} holds {entry.name}, but no table version"
                )

    def _version_path(self, number: int) -> str:
        return join_path(self.path, _VERSIONS, f"{number:010d}.json")


def _file_pattern(writes: Sequence[str]) -> str:
    """Build a glob matching the data files of ``writes``. Each file name is prefixed with its write's name."""
    return "{" + ",".join(writes) + "}-*"


class Store:
    """A collection of named tables, each stored at ``<root>/<prefix><name>``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX):
        if not root:
            raise ValueError("the store is not set")
        self.spark = spark
        self.root = root
        self.prefix = prefix

    def table(self, name: str) -> StoredTable:
        """Return the table with the given name."""
        return StoredTable(
            self.spark, join_path(self.root, self.prefix + _folder_name(name))
        )

    def replace_tables(
        self, dfs_by_table: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Overwrite the given tables concurrently and return a DataFrame read back from each."""
        run_concurrently(
            self.spark,
            lambda name: self.table(name).replace(dfs_by_table[name]),
            dfs_by_table,
        )
        return {name: self.table(name).read() for name in dfs_by_table}

    def quarantine(self, name: str = "bad_records") -> StoredTable:
        """Return the quarantine table for invalid rows of table ``name``, or for unparseable records by default."""
        return StoredTable(
            self.spark, join_path(self.root, "quarantine", _folder_name(name))
        )

    def table_names(self) -> list[str]:
        """List the names of existing tables by scanning the store's directories."""
        parent, _, name_prefix = join_path(self.root, self.prefix).rpartition("/")
        fs = FileSystem(self.spark, parent)
        entries = fs.entries(parent) if fs.exists(parent) else []
        names = [
            unquote(entry.name.removeprefix(name_prefix))
            for entry in entries
            if entry.is_folder
            and entry.name.startswith(name_prefix)
            and fs.exists(join_path(entry.path, _VERSIONS))
        ]
        return [name for name in names if self.table(name).version().number]


def _folder_name(table_name: str) -> str:
    """Percent-encode a table name as a single path segment, since table names come from input files."""
    return quote(table_name, safe=" ()").replace(".", "%2E")
