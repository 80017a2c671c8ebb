"""Validate deliveries before loading and quarantine their malformed records."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlake.functions.names import KEY_COLUMN
from wardlake.ingest.profile import profile_files
from wardlake.session import create_local_dataframe
from wardlake.sources.csv_records import MALFORMED_STATUSES, read_records
from wardlake.sources.landing import Delivery, get_load_markers, lookup_by_file_id
from wardlake.sources.scratch import ScratchSpace
from wardlake.sources.store import StoredTable

_REPORT_SCHEMA = """
    file_id bigint, table_name string, n_blank bigint, n_bad bigint, n_rows bigint, n_short bigint,
    n_missing_key bigint, n_new_columns int, n_lost_columns int"""


def quarantine_bad_records(
    records_df: DataFrame, deliveries: Sequence[Delivery], quarantine: StoredTable
) -> None:
    """Append malformed records to the quarantine with their file, reason and raw text. Idempotent per delivery."""
    load_markers = quarantine.version().marks
    pending = [
        delivery for delivery in deliveries if not delivery.is_among(load_markers)
    ]
    if pending:
        file_names = {delivery.file_id: delivery.file_name for delivery in pending}
        malformed_df = records_df.filter(
            col("status").isin(*MALFORMED_STATUSES) & col("file_id").isin(*file_names)
        )
        metadata_columns = [
            lookup_by_file_id(file_names, "string").alias("file_name"),
            col("status").alias("reason"),
        ]
        quarantine.append(
            malformed_df.select("file_id", *metadata_columns, "record_text"),
            get_load_markers(pending),
        )


def validate_deliveries(
    deliveries: Sequence[Delivery],
    quarantine: StoredTable,
    key_columns: Collection[str] = (KEY_COLUMN,),
) -> DataFrame:
    """Return one row per delivery with counts of malformed records, missing keys and added or removed columns.

    Schema drift is measured against the header of the table's previous delivery. Data errors are counted
    rather than raised, so one bad file doesn't prevent reporting on the others.
    """
    spark = quarantine.spark
    with ScratchSpace(spark) as scratch:
        records_df = read_records(spark, deliveries, scratch)
        profiles = profile_files(records_df, deliveries, key_columns)
        quarantine_bad_records(
            records_df,
            [profile.delivery for profile in profiles if profile.n_bad],
            quarantine,
        )

    report_rows, header_by_table = [], {}
    for profile in profiles:
        delivery = profile.delivery
        header = set(profile.delivery.columns)
        previous = header_by_table.get(delivery.table_name, header)
        header_by_table[delivery.table_name] = header
        n_missing_key = max(
            (column.n_missing for column in profile.columns if column.is_key),
            default=profile.n_rows,
        )
        counts = (
            profile.n_blank,
            profile.n_bad,
            profile.n_rows,
            profile.n_short,
            n_missing_key,
        )
        report_rows.append(
            (
                delivery.file_id,
                delivery.table_name,
                *counts,
                len(header - previous),
                len(previous - header),
            )
        )
    return create_local_dataframe(spark, report_rows, _REPORT_SCHEMA)
