"""DuckDB reference queries for the output of ``streams`` once all rows have arrived."""

from wardlake.plans.common_sql import (
    IS_HARM,
    MEAN_UTILIZATION,
    RELEASES,
    NORMALIZED_STATE,
    count_where,
    rows_of,
)
from wardlake.plans.releases_sql import UPSERT_LATEST_PROVIDER

STREAM_MERGE_DISTINCT = f"SELECT DISTINCT * FROM {rows_of('penalties', ['arrived_at'])}"

STREAM_STATE_DASHBOARD = f"""
SELECT {NORMALIZED_STATE} AS state, count(*) AS n_facilities, {count_where("nurse_hours < 4.1")} AS n_below,
       avg(nurse_hours) AS avg_nurse_hours, {MEAN_UTILIZATION} AS bed_utilization
FROM ({UPSERT_LATEST_PROVIDER}) GROUP BY 1"""

STREAM_MONITORING_ALERTS = f"""
SELECT ccn, alert, min(release_date) AS first_release, max(release_date) AS last_release,
       count(DISTINCT release_date) AS n_releases
FROM (
    SELECT *, 'understaffed' AS alert FROM {RELEASES} WHERE nurse_hours < 4.1
    UNION ALL SELECT *, 'over_capacity' FROM {RELEASES} WHERE certified_beds > 0 AND residents_per_day > certified_beds
    UNION ALL SELECT *, 'high_turnover' FROM {RELEASES} WHERE turnover_pct > 75)
WHERE ccn IS NOT NULL GROUP BY ccn, alert"""

STREAM_WEEKLY_CITATIONS = f"""
SELECT date_trunc('week', survey_date)::DATE AS week_start, {NORMALIZED_STATE} AS state, category, count(*) AS n_citations,
       {count_where(IS_HARM)} AS n_harm, {count_where("arrived_at::DATE - survey_date > 30")} AS n_late
FROM health_citations LEFT JOIN citation_tags USING (tag_code)
WHERE survey_date IS NOT NULL GROUP BY 1, 2, 3"""

STREAM_FINES_AFTER_CITATIONS = f"""
SELECT DISTINCT ccn, survey_date, penalty_date, fine_amount, (penalty_date - survey_date)::INTEGER AS days_after
FROM health_citations JOIN {rows_of("penalties")} USING (ccn)
WHERE {IS_HARM} AND fine_amount IS NOT NULL AND penalty_date - survey_date BETWEEN 0 AND 90"""
