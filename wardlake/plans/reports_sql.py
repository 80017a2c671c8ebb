"""DuckDB reference queries for ``reports``."""

from wardlake.plans.common_sql import (
    PROVIDERS,
    RELEASES,
    NORMALIZED_STATE,
    pearson,
    rounded,
    rows_of,
)
from wardlake.plans.indicators_sql import (
    AVG_READMISSION,
    BED_UTILIZATION,
    LOW_STAFFING_FINES,
    NATIONAL_SUMMARY,
    STAFFING_HOURS,
    STAFFING_READMISSION_CORR,
    STATE_BED_UTILIZATION,
)

METRICS_SQL_REPORT = f"""
SELECT 'bed_utilization' AS metric, provider_name, state, provider_type, bed_utilization_rate AS metric_value
FROM ({BED_UTILIZATION})
UNION ALL SELECT 'avg_readmission', provider_name, state, NULL, avg_readmission_rate FROM ({AVG_READMISSION})
UNION ALL SELECT 'staffing_hours', provider_name, NULL, NULL, avg_staffing_hours_per_resident FROM ({STAFFING_HOURS})
UNION ALL
SELECT 'correlation', NULL, state, NULL, correlation_staffing_readmission FROM ({STAFFING_READMISSION_CORR})"""

OVERCROWDING_BY_STATE = f"""
WITH crowded AS (SELECT * FROM {PROVIDERS} WHERE residents_per_day > certified_beds AND certified_beds > 0),
worst AS (
    SELECT DISTINCT ON (ccn) ccn, residents_per_day - certified_beds AS lack FROM crowded ORDER BY ccn, lack DESC),
homes AS (SELECT DISTINCT ON (ccn) ccn, state FROM crowded ORDER BY ccn, state NULLS LAST)
SELECT state, count(*) AS n_overcrowded, sum(lack) AS beds_short FROM worst JOIN homes USING (ccn) GROUP BY state"""

DASHBOARD_REFRESH = f"""
WITH overview AS ({STATE_BED_UTILIZATION}), risk AS ({LOW_STAFFING_FINES}), tiles AS ({NATIONAL_SUMMARY})
SELECT 'avg_residents' AS measure, state, avg_residents AS measure_value FROM overview
UNION ALL SELECT 'avg_beds', state, avg_beds FROM overview
UNION ALL SELECT 'bed_utilization', state, avg_bed_utilization_ratio FROM overview
UNION ALL SELECT 'avg_nurse_hours', state, avg_nurse_hours FROM risk
UNION ALL SELECT 'total_fines', state, total_fines FROM risk
UNION ALL SELECT 'correlation', state, correlation_staffing_readmission FROM ({STAFFING_READMISSION_CORR})
UNION ALL SELECT 'national_utilization_pct', NULL, national_bed_utilization_pct FROM tiles
UNION ALL SELECT 'states_covered', NULL, states_covered FROM tiles"""

RUN_USER_SQL = f"""
WITH gaps AS (SELECT *, round(abs(certified_beds - residents_per_day)) + 0 * nurse_hours AS gap FROM {PROVIDERS})
SELECT state, provider_type, max(fines_usd) AS max_fines,
       rank() OVER (ORDER BY max_fines NULLS LAST) AS rank_unstated, rank_unstated AS rank_ascending,
       rank() OVER (ORDER BY max_fines DESC NULLS LAST) AS rank_descending,
       {rounded(pearson("nurse_hours + 0 * gap", "gap"), 4)} AS correlation
FROM gaps GROUP BY state, provider_type"""

_WEEK = "date_trunc('week', arrived_at)::DATE"
_FIRST_ARRIVALS = "(SELECT * EXCLUDE (arrived_at), min(arrived_at) AS arrived_at FROM {} GROUP BY ALL)"

WEEKLY_REPORT = f"""
WITH weeks(week_start) AS (
    SELECT {_WEEK} FROM provider_releases UNION SELECT {_WEEK} FROM penalties
    UNION SELECT {_WEEK} FROM health_citations),
entries AS (
    (SELECT week_start, state, ccn AS facility, nurse_hours FROM weeks JOIN {RELEASES} ON {_WEEK} <= week_start
     WHERE ccn IS NOT NULL
     QUALIFY row_number() OVER (PARTITION BY week_start, ccn ORDER BY release_date DESC, update_id DESC) = 1)
    UNION ALL BY NAME
    SELECT {_WEEK} AS week_start, state, 1 AS citation FROM {_FIRST_ARRIVALS.format(rows_of("health_citations"))}
    UNION ALL BY NAME
    SELECT {_WEEK} AS week_start, state, fine_amount FROM {_FIRST_ARRIVALS.format(rows_of("penalties"))})
SELECT week_start, {NORMALIZED_STATE} AS state, count(facility) AS n_facilities, avg(nurse_hours) AS avg_nurse_hours,
       count(*) FILTER (nurse_hours < 4.1) AS n_below, count(citation) AS new_citations,
       coalesce(sum(fine_amount), 0) AS new_fines
FROM entries GROUP BY 1, 2"""
