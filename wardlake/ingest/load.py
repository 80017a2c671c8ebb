"""Incrementally load CSV files from a landing folder into cleaned Parquet tables.

Each table tracks its loaded files with markers that are committed together with their rows. The load
is therefore idempotent: a rerun, even after an interruption, reads only the files not yet loaded.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import SparkSession

from wardlake.functions.names import KEY_COLUMN
from wardlake.ingest.batch import CleanedBatch
from wardlake.ingest.profile import FileProfile, profile_files
from wardlake.ingest.validation import quarantine_bad_records
from wardlake.operators.cleaning import Rules
from wardlake.operators.merge import merge_distinct
from wardlake.session import run_concurrently
from wardlake.sources.csv_records import read_records
from wardlake.sources.landing import Delivery, list_deliveries, get_load_markers
from wardlake.sources.scratch import ScratchSpace
from wardlake.sources.store import DEFAULT_PREFIX, Store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for the load job.

    key_columns: lowercase headers of identifier columns, which stay strings and are never imputed or capped.
    rules: cleaning rules, such as outlier fences and quantile precision.
    commit_each_file: commit after every file, in arrival order, instead of once per batch.
    files_per_batch: maximum number of files to read and clean together.
    """

    key_columns: Collection[str] = (KEY_COLUMN,)
    rules: Rules = Rules()
    commit_each_file: bool = False
    files_per_batch: int = 128


@dataclass
class LoadReport:
    """Summary of a load: the files read, and the added and total row counts per table."""

    files: list[FileProfile] = field(default_factory=list)
    rows_added: dict[str, int] = field(default_factory=dict)
    rows_stored: dict[str, int] = field(default_factory=dict)

    def lines(self) -> Iterator[str]:
        for file in self.files:
            yield f"read {file.delivery.file_name}: {file.n_rows:,} rows, {file.n_bad:,} bad records set aside"
        for table, n_stored in self.rows_stored.items():
            yield f"table {table}: {self.rows_added[table]:,} rows written, {n_stored:,} stored"


def load_folder(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    prefix: str = DEFAULT_PREFIX,
    registry: Mapping[str, str] | None = None,
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Load ``landing_path`` into one Snappy Parquet table per table name under ``store_path``/``prefix``.

    ``registry`` maps lowercase file names to table names. Schema inference and cleaning are per file.
    Tables are deduplicated on the full cleaned row, so a corrected row is appended and does not replace
    the old one. Fails fast if either path is not set.
    """
    store = Store(spark, store_path, prefix)
    get_markers = cache(lambda name: store.table(name).version().marks)
    deliveries = list_deliveries(
        spark,
        landing_path,
        registry,
        lambda file: file.is_among(get_markers(file.table_name)),
    )
    return load_deliveries(deliveries, store, options)


def load_deliveries(
    deliveries: Sequence[Delivery], store: Store, options: LoadOptions = LoadOptions()
) -> LoadReport:
    """Load ``deliveries`` in the given order, skipping those already loaded into their target tables."""
    tables = {
        name: store.table(name)
        for name in dict.fromkeys(delivery.table_name for delivery in deliveries)
    }
    base_versions = {name: table.recover() for name, table in tables.items()}
    pending = [
        delivery
        for delivery in deliveries
        if not delivery.is_among(base_versions[delivery.table_name].marks)
    ]

    report = LoadReport()
    for start in range(0, len(pending), options.files_per_batch):
        report.files += _load_batch(
            pending[start : start + options.files_per_batch], store, options
        )
    for name, table in tables.items():
        if (version := table.version()).number:
            report.rows_added[name] = version.n_rows - base_versions[name].n_rows
            report.rows_stored[name] = version.n_rows
    for line in report.lines():
        logger.info(line)
    return report


def _load_batch(
    deliveries: Sequence[Delivery], store: Store, options: LoadOptions
) -> list[FileProfile]:
    with ScratchSpace(store.spark) as scratch:
        records_df = scratch.keep(read_records(store.spark, deliveries, scratch))
        profiles = profile_files(records_df, deliveries, options.key_columns)
        deliveries_with_errors = [
            profile.delivery for profile in profiles if profile.n_bad
        ]
        steps = [
            lambda: quarantine_bad_records(
                records_df, deliveries_with_errors, store.quarantine()
            ),
            lambda: CleanedBatch(
                records_df,
                [profile for profile in profiles if profile.columns],
                options.rules,
                scratch,
            ),
        ]
        _, cleaned_batch = run_concurrently(store.spark, lambda step: step(), steps)

        profiles_by_table: dict[str, list[FileProfile]] = {}
        for profile in profiles:
            if profile.columns:
                profiles_by_table.setdefault(profile.delivery.table_name, []).append(
                    profile
                )
            else:
                logger.warning(
                    "%s has no header and is not loaded", profile.delivery.file_name
                )

        def merge_table(name: str) -> None:
            table_files = profiles_by_table[name]
            for files in (
                [[file] for file in table_files]
                if options.commit_each_file
                else [table_files]
            ):
                markers = get_load_markers(file.delivery for file in files)
                merge_distinct(
                    store.table(name),
                    cleaned_batch.rows_of(files),
                    markers,
                    is_distinct=len(files) == 1,
                )

        run_concurrently(store.spark, merge_table, profiles_by_table)
    return profiles
