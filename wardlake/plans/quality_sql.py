"""DuckDB reference queries for the exact results of ``quality``."""

from __future__ import annotations

from collections.abc import Mapping

from wardlake.plans.common_sql import (
    MEASURES,
    PROVIDERS,
    count_where,
    rows_of,
    get_column_types,
    union_all,
)
from wardlake.sources.datasets import FACILITY_DATASETS, QUALITY_SCORES

_NUMERIC_TYPES = ("bigint", "double")
_PROVIDER_TYPES = get_column_types("provider_info", ["ccn", "chain_id"])
_PROVIDER_MEASURES = ", ".join(
    name for name, dtype in _PROVIDER_TYPES.items() if dtype in _NUMERIC_TYPES
)
_MEASURE_TYPES = get_column_types("quality_measures", ["ccn"])
_SCORE_TYPES = dict.fromkeys(QUALITY_SCORES, "double")


def impute_nulls_sql(
    relation: str, column_types: Mapping[str, str], partition: str = ""
) -> str:
    """Build a subquery that imputes nulls in the given columns: the median if numeric, otherwise the mode."""
    exprs = []
    for name, dtype in column_types.items():
        if dtype in _NUMERIC_TYPES:
            exprs.append(
                f"coalesce({name}::DOUBLE, median({name}::DOUBLE) OVER ({partition})) AS {name}"
            )
        else:
            mode = f"SELECT {name} FROM {relation} WHERE {name} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
            fallback = "'Unknown'" if dtype == "string" else "NULL"
            exprs.append(f"coalesce({name}, ({mode}), {fallback}) AS {name}")
    return f"(SELECT * REPLACE ({', '.join(exprs)}) FROM {relation})"


def capped(relation: str, column_types: Mapping[str, str], partition: str = "") -> str:
    """Build a subquery that caps the numeric columns in ``column_types`` at their IQR fences."""
    exprs = [
        f"{_cap_outliers_sql(name, partition)} AS {name}"
        for name, dtype in column_types.items()
        if dtype in _NUMERIC_TYPES
    ]
    return (
        f"(SELECT * REPLACE ({', '.join(exprs)}) FROM {relation})"
        if exprs
        else relation
    )


def deduplicated(
    relation: str, column_types: Mapping[str, str], partition: str = ""
) -> str:
    """Build a subquery that imputes nulls, then drops duplicate rows."""
    return f"(SELECT DISTINCT * FROM {impute_nulls_sql(relation, column_types, partition)})"


def cleaned(relation: str, column_types: Mapping[str, str], partition: str = "") -> str:
    """Build a subquery that imputes nulls, drops duplicate rows and caps outliers."""
    return capped(
        deduplicated(relation, column_types, partition), column_types, partition
    )


def _cap_outliers_sql(name: str, partition: str = "") -> str:
    q1, q3 = (
        f"quantile_cont({name}::DOUBLE, {p}) OVER ({partition})" for p in (0.25, 0.75)
    )
    clamped = f"least(greatest({name}, {q1} - 1.5 * ({q3} - {q1})), {q3} + 1.5 * ({q3} - {q1}))"
    return f"CASE WHEN {name} IS NOT NULL THEN {clamped} END"


def _list_columns_by_type(
    datasets: tuple[str, ...], dtypes: tuple[str, ...]
) -> list[tuple[str, str, str]]:
    return [
        (table, name, dtype)
        for table in datasets
        for name, dtype in get_column_types(table).items()
        if dtype in dtypes
    ]


NULL_PROFILE = union_all(
    [
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
                   count(*) - count({name}) AS n_missing FROM {rows_of(table)}"""
        for table in FACILITY_DATASETS
        for name in get_column_types(table)
    ]
)

DUPLICATE_COUNT = union_all(
    [
        f"""SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) - count(DISTINCT whole_row) AS n_duplicates
            FROM {rows_of(table, ["arrived_at"])} whole_row"""
        for table in FACILITY_DATASETS
    ]
)

DROP_DUPLICATES = "SELECT DISTINCT * EXCLUDE (arrived_at) FROM health_citations"

COLUMN_MODE = union_all(
    [
        f"""SELECT '{name}' AS column_name, min({name}) AS mode_value, coalesce(max(copies), 0) AS n, count(*) AS n_tied
            FROM (
                SELECT {name}, count(*) AS copies FROM {table} WHERE {name} IS NOT NULL GROUP BY 1
                QUALIFY copies = max(copies) OVER ())"""
        for table, name, _ in _list_columns_by_type(("health_citations",), ("string",))
    ]
)

IQR_FENCES = union_all(
    [
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(x) AS n, quantile_cont(x, 0.25) AS q1,
                   quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
                   q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
            FROM (SELECT {name}::DOUBLE AS x FROM {rows_of(table)})"""
        for table, name, _ in _list_columns_by_type(
            FACILITY_DATASETS[:4], _NUMERIC_TYPES
        )
        if name != "chain_id"
    ]
)

IMPUTE_MEDIAN = f"SELECT ccn, {_PROVIDER_MEASURES} FROM {impute_nulls_sql(PROVIDERS, _PROVIDER_TYPES)}"

IMPUTE_MODE = f"SELECT * EXCLUDE (chain_id, {_PROVIDER_MEASURES}) FROM {impute_nulls_sql(PROVIDERS, _PROVIDER_TYPES)}"

IMPUTE_MODE_WITHIN_STATE = """
SELECT ccn, state,
       coalesce(city, first_value(city) OVER (PARTITION BY state ORDER BY n_city DESC, city), 'Unknown') AS city,
       coalesce(footnote, first_value(footnote) OVER (PARTITION BY state ORDER BY n_note DESC, footnote), 'Unknown')
           AS footnote
FROM (
    SELECT *, count(city) OVER (PARTITION BY state, city) AS n_city,
           count(footnote) OVER (PARTITION BY state, footnote) AS n_note
    FROM provider_info)"""

CAP_OUTLIERS = (
    f"SELECT ccn, {_PROVIDER_MEASURES} FROM {capped(PROVIDERS, _PROVIDER_TYPES)}"
)

CLEAN_TABLE = f"SELECT * FROM {cleaned(PROVIDERS, _PROVIDER_TYPES)}"

CLEAN_BY_MEASURE = f"""
WITH scores AS (SELECT ccn, measure_code, {", ".join(QUALITY_SCORES)} FROM {MEASURES})
SELECT * FROM {cleaned("scores", _SCORE_TYPES, "PARTITION BY measure_code")}"""

CLEANING_AUDIT = f"WITH remaining AS {deduplicated(MEASURES, _MEASURE_TYPES)}" + union_all(
    [
        f"""SELECT '{name}' AS column_name, fill_value, n_filled, n_raised, n_lowered, mean_before, mean_after
            FROM (
                SELECT median({name}) AS fill_value, if(fill_value IS NULL, 0, count(*) - count({name})) AS n_filled,
                       avg({name}) AS mean_before
                FROM {MEASURES})
            POSITIONAL JOIN (
                SELECT {count_where("moved - given > 1e-9")} AS n_raised,
                       {count_where("given - moved > 1e-9")} AS n_lowered, avg(moved) AS mean_after
                FROM (SELECT {name} AS given, {_cap_outliers_sql(name)} AS moved FROM remaining))"""
        for name in QUALITY_SCORES
    ]
)

CLEANING_IMPACT = f"""
SELECT raw.*, coalesce(clean_rows, 0) AS clean_rows, clean_avg_hours, clean_fines
FROM (
    SELECT state, count(*) AS raw_rows, avg(nurse_hours) AS raw_avg_hours, sum(fines_usd) AS raw_fines
    FROM {PROVIDERS} GROUP BY state) raw
LEFT JOIN (
    SELECT state, count(*) AS clean_rows, avg(nurse_hours) AS clean_avg_hours, sum(fines_usd) AS clean_fines
    FROM (SELECT DISTINCT * FROM ({CLEAN_TABLE})) GROUP BY state) clean
ON raw.state IS NOT DISTINCT FROM clean.state"""

OPTIMIZE_TYPES = union_all(
    [
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS old_type,
                   CASE WHEN count(x) = 0 OR bool_or(x <> floor(x)) THEN '{dtype}'
                        WHEN min(x) >= -128 AND max(x) < 128 THEN 'tinyint'
                        WHEN min(x) >= -32768 AND max(x) < 32768 THEN 'smallint'
                        WHEN min(x) >= -pow(2, 31) AND max(x) < pow(2, 31) THEN 'int'
                        WHEN min(x) >= -pow(2, 63) AND max(x) < pow(2, 63) THEN 'bigint'
                        ELSE '{dtype}' END AS new_type,
                   count(x) AS n_values
            FROM (SELECT {name} AS x FROM {rows_of(table)})"""
        for table, name, dtype in _list_columns_by_type(
            ("provider_info", "penalties", "health_citations"), _NUMERIC_TYPES
        )
    ]
)
