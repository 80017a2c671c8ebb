"""DuckDB reference queries for ``releases``."""

from wardlake.plans.common_sql import (
    LATEST_RELEASE_ROWS,
    MEAN_UTILIZATION,
    PROVIDERS,
    RELEASES,
    NORMALIZED_STATE,
    count_where,
    rows_of,
    union_all,
)
from wardlake.sources.datasets import RELEASE_CONTENT

_CONTENT = ", ".join(RELEASE_CONTENT)
_EARLIEST = "(SELECT min(release_date) FROM provider_releases)"
_LATEST = "(SELECT max(release_date) FROM provider_releases)"
_STAGES = {
    "absent": "false",
    "first": f"release_date = {_EARLIEST}",
    "replaced": f"release_date > {_EARLIEST}",
}

REPLACE_STORED_TABLE = union_all(
    [
        f"""SELECT '{stage}' AS stage, count(*) AS n_rows, min(update_id) AS min_update_id,
                   max(update_id) AS max_update_id, printf('%,d rows', count(*)) AS report
            FROM provider_releases WHERE {condition}"""
        for stage, condition in _STAGES.items()
    ]
)

ANTI_JOIN_NEW_ROWS = f"""
SELECT {_CONTENT}
FROM (SELECT * FROM {RELEASES} WHERE release_date = {_LATEST}) batch
ANTI JOIN (SELECT * FROM {RELEASES} WHERE release_date < {_LATEST}) history
ON {" AND ".join(f"batch.{name} IS NOT DISTINCT FROM history.{name}" for name in RELEASE_CONTENT)}"""

INCREMENTAL_MERGE = (
    f"SELECT {_CONTENT}, min(release_date) AS added_by FROM {RELEASES} GROUP BY ALL"
)

UPSERT_LATEST_PROVIDER = f"""
SELECT ccn, update_id, release_date, {", ".join(RELEASE_CONTENT[1:])}
FROM {RELEASES} WHERE ccn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ccn ORDER BY release_date DESC, update_id DESC) = 1"""

ALL_PROVIDER_ROWS = f"""
SELECT * FROM {PROVIDERS} UNION ALL BY NAME SELECT * FROM {rows_of("provider_releases", ["arrived_at"])}"""

PROVIDER_HISTORY = f"""
SELECT ccn, release_date AS valid_from, lead(release_date) OVER (PARTITION BY ccn ORDER BY release_date) AS valid_to,
       certified_beds, nurse_hours, overall_rating
FROM (
    SELECT *, [certified_beds, nurse_hours, overall_rating] AS tracked FROM {LATEST_RELEASE_ROWS}
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY ccn ORDER BY release_date))"""

RELEASE_CHANGES = f"""
WITH facilities AS (SELECT ccn, release_date, struct_pack({_CONTENT}) AS content FROM {LATEST_RELEASE_ROWS}),
calendar AS (
    SELECT release_date, lead(release_date) OVER (ORDER BY release_date) AS next_date
    FROM (SELECT DISTINCT release_date FROM facilities)),
carried AS (
    SELECT ccn, next_date AS release_date, content AS earlier
    FROM facilities JOIN calendar USING (release_date) WHERE next_date IS NOT NULL)
SELECT release_date, {count_where("earlier.ccn IS NULL")} AS n_added, {count_where("content.ccn IS NULL")} AS n_removed,
       {count_where("content.ccn = earlier.ccn AND content IS DISTINCT FROM earlier")} AS n_changed,
       {count_where("content IS NOT DISTINCT FROM earlier")} AS n_unchanged
FROM facilities FULL JOIN carried USING (ccn, release_date) GROUP BY release_date"""

QUARTERLY_TRENDS = f"""
WITH figures AS (
    SELECT {NORMALIZED_STATE} AS state, date_trunc('quarter', release_date)::DATE AS quarter_start,
           count(DISTINCT ccn) AS n_facilities, avg(nurse_hours) AS avg_nurse_hours,
           avg(turnover_pct) AS avg_turnover, {MEAN_UTILIZATION} AS bed_utilization
    FROM {LATEST_RELEASE_ROWS} GROUP BY 1, 2)
SELECT this.*, earlier.avg_nurse_hours AS prev_avg_nurse_hours
FROM figures this LEFT JOIN figures earlier
ON this.state IS NOT DISTINCT FROM earlier.state AND this.quarter_start = earlier.quarter_start + INTERVAL 3 MONTH"""

CHRONIC_UNDERSTAFFING = f"""
WITH calendar AS (
    SELECT release_date, row_number() OVER (ORDER BY release_date) AS number
    FROM (SELECT DISTINCT release_date FROM provider_releases))
SELECT ccn, min(release_date) AS first_release, max(release_date) AS last_release, count(*) AS n_releases,
       avg(nurse_hours) AS avg_nurse_hours
FROM (
    SELECT *, number - row_number() OVER (PARTITION BY ccn ORDER BY number) AS spell
    FROM {LATEST_RELEASE_ROWS} JOIN calendar USING (release_date) WHERE nurse_hours < 4.1)
GROUP BY ccn, spell HAVING count(*) >= 3"""
