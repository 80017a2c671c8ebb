"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from wardlake.sources.datasets import SCHEMAS

PADDED_CCN = "CASE WHEN length(ccn) < 6 THEN lpad(ccn, 6, '0') ELSE ccn END"
NORMALIZED_STATE = "upper(trim(state, ' '))"
IS_HARM = "regexp_full_match(severity, '[G-Lg-l]')"
UTILIZATION = "residents_per_day / nullif(certified_beds, 0)"
MEAN_UTILIZATION = "avg(residents_per_day) / nullif(avg(certified_beds), 0)"


def get_column_types(dataset: str, exclude: Collection[str] = ()) -> dict[str, str]:
    """Map a dataset's column names to their data types."""
    return {
        name: dtype
        for name, dtype in re.findall(r"(\w+) (\w+)", SCHEMAS[dataset])
        if name not in exclude
    }


def rows_of(dataset: str, exclude: Collection[str] = ()) -> str:
    """Build a subquery that selects a dataset's rows, replacing NaN with null."""
    columns = [
        f"if(isnan({name}), NULL, {name}) AS {name}" if dtype == "double" else name
        for name, dtype in get_column_types(dataset, exclude).items()
    ]
    return f"(SELECT {', '.join(columns)} FROM {dataset})"


def padded(relation: str) -> str:
    """Build a subquery over ``relation`` that restores the leading zeros of ``ccn``."""
    return f"(SELECT * REPLACE ({PADDED_CCN} AS ccn) FROM {relation})"


def deduplicated_facts_sql(dataset: str) -> str:
    """Build a subquery that drops ``arrived_at``, deduplicates the rows and zero-pads ``ccn``."""
    return padded(f"(SELECT DISTINCT * FROM {rows_of(dataset, ['arrived_at'])})")


def rounded(expr: str, digits: int) -> str:
    """Build SQL that rounds ``expr`` half away from zero, with a tolerance of 1e-9 for ties."""
    return f"(round(({expr}) + sign({expr}) * 1e-9, {digits}) + 0.0)"


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def pearson(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation of two non-null columns; null if either is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def parse_percentage(expr: str) -> str:
    """Build SQL that parses a number from 0 to 100, allowing surrounding spaces and a trailing %; null if invalid."""
    stripped = f"regexp_replace(trim({expr}, ' '), '%$', '')"
    number = f"TRY_CAST({stripped} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({stripped}, '[0-9]+([.][0-9]+)?') AND {number} <= 100 THEN {number} END"


def union_all(statements: Sequence[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


PROVIDERS = rows_of("provider_info")
PERFORMANCE = rows_of("facility_performance")
MEASURES = rows_of("quality_measures")
RELEASES = rows_of("provider_releases")

# All non-null (readmission rate, nurse hours) pairs, joined on either the raw or the zero-padded ccn.
_PAIRS = """(
    SELECT ccn, result.provider_name, result.state, readmission_rate, nurse_hours
    FROM {} result JOIN {} provider USING (ccn)
    WHERE readmission_rate IS NOT NULL AND nurse_hours IS NOT NULL)"""
EXACT_PAIRS = _PAIRS.format(PERFORMANCE, PROVIDERS)
PADDED_PAIRS = _PAIRS.format(padded(PERFORMANCE), padded(PROVIDERS))

PROVIDERS_WITH_RATE = f"""(
    SELECT * FROM {PROVIDERS}
    LEFT JOIN (
        SELECT ccn AS facility, avg(readmission_rate) AS readmission_rate FROM {padded(PERFORMANCE)} GROUP BY ccn
    ) ON facility = {PADDED_CCN})"""

# The latest record per facility and release.
LATEST_RELEASE_ROWS = f"""(
    SELECT * FROM {RELEASES} WHERE ccn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ccn, release_date ORDER BY update_id DESC) = 1)"""
