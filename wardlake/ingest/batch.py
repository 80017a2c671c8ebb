"""Clean files with different schemas in one batch, using per-file statistics.

Each file's columns are mapped to generic slot columns, numbered by type: its second numeric column
becomes ``number_1``, regardless of its name. Files of similar width then share one DataFrame, which
is cleaned grouped by file, so a hundred such files need no more Spark jobs than a single one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlake.functions.columns import quoted
from wardlake.ingest.profile import ColumnProfile, FileProfile
from wardlake.operators.cleaning import CleaningResult, Rules, clean
from wardlake.operators.merge import union_aligned
from wardlake.operators.shape import TableStats
from wardlake.session import run_concurrently
from wardlake.sources.csv_records import ROW
from wardlake.sources.landing import lookup_by_file_id
from wardlake.sources.scratch import ScratchSpace

# SQL templates that cast a raw field to its slot's type. Adding zero normalizes -0.0 to 0.0.
_SLOT_EXPRESSIONS = {
    "key": "{text}",
    "number": "CAST({text} AS double) + 0D",
    "flag": "CAST({text} AS boolean)",
    "text": "{text}",
}
_SLOT_KIND_BY_TYPE = {
    "bigint": "number",
    "double": "number",
    "boolean": "flag",
    "string": "text",
}

# A file is grouped with wider files if either the width ratio or the number of padding cells is within its limit.
_MAX_WIDTH_RATIO = 3
_MAX_PADDING_CELLS = 1_000_000


class CleanedBatch:
    """Cleaned rows for a batch of profiled files, valid only for the lifetime of ``scratch``."""

    def __init__(
        self,
        records_df: DataFrame,
        profiles: Sequence[FileProfile],
        rules: Rules,
        scratch: ScratchSpace,
    ):
        groups = group_by_width(profiles)
        self._group_of = {
            profile.delivery.file_id: index
            for index, group in enumerate(groups)
            for profile in group
        }
        results = run_concurrently(
            records_df.sparkSession,
            lambda group: _clean_in_slots(records_df, group, rules, scratch),
            groups,
        )
        self._rows = [result.rows for result in results]
        self._distinct_rows = [result.distinct_rows for result in results]

    def rows_of(self, profiles: Sequence[FileProfile]) -> DataFrame:
        """Return the files' cleaned rows with their original column names, deduplicated if only one file is given."""
        group_dfs = self._distinct_rows if len(profiles) == 1 else self._rows
        file_ids_by_projection: dict[tuple[int, tuple[str, ...]], list[int]] = {}
        for profile in profiles:
            file_id = profile.delivery.file_id
            projection = tuple(
                f"{slot} AS {quoted(column.name)}"
                for slot, column in _assign_slots(profile).items()
            )
            file_ids_by_projection.setdefault(
                (self._group_of[file_id], projection), []
            ).append(file_id)
        return union_aligned(
            *(
                group_dfs[group_index]
                .filter(col("file_id").isin(file_ids))
                .selectExpr(*projection)
                for (
                    group_index,
                    projection,
                ), file_ids in file_ids_by_projection.items()
            )
        )


def group_by_width(profiles: Sequence[FileProfile]) -> list[list[FileProfile]]:
    """Group files by similar column count, widest first, to avoid padding large, narrow files to a wide schema."""
    groups: list[list[FileProfile]] = []
    for profile in sorted(
        profiles, key=lambda profile: len(profile.columns), reverse=True
    ):
        if groups and _is_padding_acceptable(profile, len(groups[-1][0].columns)):
            groups[-1].append(profile)
        else:
            groups.append([profile])
    return groups


def _is_padding_acceptable(profile: FileProfile, group_width: int) -> bool:
    width = len(profile.columns)
    return (
        group_width <= width * _MAX_WIDTH_RATIO
        or profile.n_rows * (group_width - width) <= _MAX_PADDING_CELLS
    )


def _clean_in_slots(
    records_df: DataFrame,
    profiles: Sequence[FileProfile],
    rules: Rules,
    scratch: ScratchSpace,
) -> CleaningResult:
    slots_by_file = {
        profile.delivery.file_id: list(_assign_slots(profile)) for profile in profiles
    }
    all_slots = sorted({slot for slots in slots_by_file.values() for slot in slots})
    positions = {
        file_id: [slots.index(slot) if slot in slots else -1 for slot in all_slots]
        for file_id, slots in slots_by_file.items()
    }
    slot_exprs = [
        _SLOT_EXPRESSIONS[slot.partition("_")[0]].format(
            text=f"get(fields, positions[{index}])"
        )
        + f" AS {slot}"
        for index, slot in enumerate(all_slots)
    ]
    slots_df = (
        records_df.filter((col("status") == ROW) & col("file_id").isin(*positions))
        .withColumn("positions", lookup_by_file_id(positions, "array<int>"))
        .selectExpr("file_id", *slot_exprs)
    )
    per_file_rules = replace(
        rules,
        by=["file_id"],
        protect=[slot for slot in all_slots if slot.startswith("key_")],
    )
    return clean(slots_df, per_file_rules, _get_batch_shape(profiles), scratch)


def _get_batch_shape(profiles: Sequence[FileProfile]) -> TableStats:
    row_counts = [profile.n_rows for profile in profiles]
    null_counts = Counter()
    for profile in profiles:
        null_counts += Counter(
            {slot: column.n_missing for slot, column in _assign_slots(profile).items()}
        )
    return TableStats(sum(row_counts), len(row_counts), max(row_counts), null_counts)


def _assign_slots(profile: FileProfile) -> dict[str, ColumnProfile]:
    """Return a file's column profiles keyed by slot name, in header order."""
    slots, slot_counts = {}, Counter()
    for column in profile.columns:
        kind = "key" if column.is_key else _SLOT_KIND_BY_TYPE[column.data_type]
        slots[f"{kind}_{slot_counts[kind]}"] = column
        slot_counts[kind] += 1
    return slots
