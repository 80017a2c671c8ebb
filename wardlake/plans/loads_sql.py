"""DuckDB SQL equivalents of the ``loads`` reports that are built from parsed datasets."""

from wardlake.plans.common_sql import PADDED_CCN, rows_of, get_column_types, union_all
from wardlake.plans.loads import CHECKED_DATASETS
from wardlake.plans.quality_sql import capped, impute_nulls_sql
from wardlake.sources.datasets import FACILITY_DATASETS


def _cleaning_counts_sql(table: str) -> str:
    column_types = get_column_types(
        table, ["ccn", "chain_id", "owner_id", "survey_id", "arrived_at"]
    )
    non_null_count_sql = " + ".join(f"count({name})" for name in column_types)
    return f"""
    WITH raw AS {rows_of(table, ["arrived_at"])}, complete AS {impute_nulls_sql("raw", column_types)},
         remaining AS (SELECT DISTINCT * FROM complete)
    SELECT '{table}' AS table_name, (SELECT count(*) FROM raw) AS rows_read,
           (SELECT {non_null_count_sql} FROM complete) - (SELECT {non_null_count_sql} FROM raw) AS cells_filled,
           (SELECT count(*) FROM remaining) AS rows_deduplicated,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {capped("remaining", column_types)})) AS rows_stored"""


CLEAN_AND_STORE_DATASETS = union_all(
    [_cleaning_counts_sql(table) for table in FACILITY_DATASETS]
)

ARCHIVE_DATASETS = union_all(
    [
        f"SELECT '{table}' AS table_name, count(*) AS n_rows, printf('%,d rows', count(*)) AS report FROM {table}"
        for table in FACILITY_DATASETS
    ]
)


def _outcome_counts_sql(table: str) -> str:
    column_types = get_column_types(table, ["chain_id", "survey_id"])
    numeric_cols = [
        name for name, dtype in column_types.items() if dtype in ("bigint", "double")
    ]
    percentage_cols = (
        numeric_cols
        if table == "quality_measures"
        else [name for name in numeric_cols if name == "turnover_pct"]
    )
    upper_bound_checks = [f"{name} > 100" for name in percentage_cols] + [
        f"{name} > 1" for name in numeric_cols if "_rate" in name
    ]
    orphan_key_template = (
        "{0} IS NOT NULL AND {0} NOT IN (SELECT {0} FROM {1} WHERE {0} IS NOT NULL)"
    )
    rules = {
        "bad_state": "NOT regexp_full_match(state, '[A-Z][A-Z]')",
        "missing_key": "ccn IS NULL",
        "negative": f"least({', '.join(numeric_cols)}) < 0",
        "too_large": " OR ".join(upper_bound_checks) or "false",
        "unknown_facility": orphan_key_template.format(PADDED_CCN, "provider_info"),
        "unknown_tag": (
            orphan_key_template.format("tag_code", "citation_tags")
            if "tag_code" in column_types
            else "false"
        ),
    }
    violations_sql = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in rules.items()
    )
    outcomes_sql = f"SELECT coalesce(nullif(concat_ws(',', {violations_sql}), ''), 'accepted') AS outcome FROM {rows_of(table)}"
    return f"SELECT '{table}' AS table_name, outcome, count(*) AS n_rows FROM ({outcomes_sql}) GROUP BY outcome"


QUARANTINE_INVALID_ROWS = union_all(
    [_outcome_counts_sql(table) for table in CHECKED_DATASETS]
)
