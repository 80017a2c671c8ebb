"""DuckDB SQL equivalents of the ``indicators`` plans."""

from wardlake.plans.common_sql import (
    EXACT_PAIRS,
    MEAN_UTILIZATION,
    PADDED_PAIRS,
    PERFORMANCE,
    PROVIDERS,
    PROVIDERS_WITH_RATE,
    NORMALIZED_STATE,
    UTILIZATION,
    count_where,
    padded,
    pearson,
    rounded,
)

_BAND = f"""CASE
    WHEN {UTILIZATION} IS NULL THEN 'unknown'
    WHEN {UTILIZATION} > 1 + 1e-9 THEN 'over_capacity'
    WHEN {UTILIZATION} > 0.90 + 1e-9 THEN 'above_target'
    WHEN {UTILIZATION} >= 0.85 - 1e-9 THEN 'target'
    ELSE 'below_target' END"""
_CORRELATION = rounded(pearson("nurse_hours", "readmission_rate"), 4)

BED_UTILIZATION = f"""
SELECT provider_name, state, provider_type, sum(certified_beds)::BIGINT AS no_of_certified_beds,
       sum(residents_per_day) AS total_avg_residents_per_day,
       {rounded("sum(residents_per_day) / nullif(sum(certified_beds), 0)", 2)} AS bed_utilization_rate
FROM {PROVIDERS} GROUP BY ALL"""

STATE_BED_UTILIZATION = f"""
SELECT state, {rounded("avg(residents_per_day)", 2)} AS avg_residents, {rounded("avg(certified_beds)", 2)} AS avg_beds,
       {rounded(MEAN_UTILIZATION, 3)} AS avg_bed_utilization_ratio
FROM {PROVIDERS} GROUP BY state"""

NATIONAL_SUMMARY = f"""
SELECT {rounded("100 * avg(avg_bed_utilization_ratio)", 1)} AS national_bed_utilization_pct,
       printf('%.1f%%', national_bed_utilization_pct) AS utilization_label, count(*) AS states_covered
FROM ({STATE_BED_UTILIZATION})"""

UTILIZATION_BANDS = (
    f"SELECT ccn, {UTILIZATION} AS utilization, {_BAND} AS band FROM {PROVIDERS}"
)

RISK_HEATMAP = f"""
SELECT state, {count_where("band = 'below_target'")} AS n_below_target, {count_where("band = 'target'")} AS n_target,
       {count_where("band = 'above_target'")} AS n_above_target,
       {count_where("band = 'over_capacity'")} AS n_over_capacity, {count_where("band = 'unknown'")} AS n_unknown
FROM (SELECT {NORMALIZED_STATE} AS state, {_BAND} AS band FROM {PROVIDERS}) GROUP BY state"""

QUALITY_BY_UTILIZATION = f"""
SELECT {_BAND} AS band, count(*) AS n_rows, avg(overall_rating) AS avg_rating, avg(nurse_hours) AS avg_nurse_hours,
       avg(readmission_rate) AS avg_readmission_rate
FROM {PROVIDERS_WITH_RATE} GROUP BY band"""

STAFFING_HOURS = f"""
SELECT provider_name, {rounded("avg(nurse_hours)", 2)} AS avg_staffing_hours_per_resident
FROM {PROVIDERS} GROUP BY provider_name"""

STAFFING_ADEQUACY = f"""
SELECT count(nurse_hours) AS n, {count_where("nurse_hours < 4.1")} AS n_below, n_below / nullif(n, 0) AS share_below
FROM {PROVIDERS}"""

LOW_STAFFING_FINES = f"""
SELECT state, {rounded("avg(nurse_hours)", 2)} AS avg_nurse_hours, sum(fines_usd) AS total_fines
FROM {PROVIDERS} WHERE nurse_hours IS NOT NULL
GROUP BY state HAVING avg(nurse_hours) < 3.5 AND count(fines_usd) > 0"""

LOW_STAFFING_CHAINS = f"""
SELECT chain_id, {rounded("avg(nurse_hours)", 2)} AS avg_nurse_hours, sum(fines_usd) AS total_fines
FROM {PROVIDERS} WHERE nurse_hours IS NOT NULL AND chain_id IS NOT NULL
GROUP BY chain_id HAVING avg(nurse_hours) < 3.5 AND count(fines_usd) > 0"""

FACILITY_STAFFING_RANK = f"""
SELECT *, rank() OVER (PARTITION BY state ORDER BY nurse_hours) AS state_rank,
       rank() OVER (ORDER BY nurse_hours) AS national_rank,
       percent_rank() OVER (ORDER BY nurse_hours) AS national_percentile
FROM (SELECT ccn, min({NORMALIZED_STATE}) AS state, min(nurse_hours) AS nurse_hours FROM {PROVIDERS} GROUP BY ccn)
WHERE ccn IS NOT NULL AND nurse_hours IS NOT NULL"""

NURSE_TURNOVER = f"""
WITH pairs AS (
    SELECT turnover_pct, readmission_rate FROM {padded(PROVIDERS)} a JOIN {padded(PERFORMANCE)} b USING (ccn)
    WHERE turnover_pct IS NOT NULL AND readmission_rate IS NOT NULL)
SELECT count(turnover_pct) AS n, avg(turnover_pct) AS avg_turnover,
       {count_where("turnover_pct > 75")} / nullif(n, 0) AS share_high, (SELECT count(*) FROM pairs) AS n_pairs,
       (SELECT {pearson("turnover_pct", "readmission_rate")} FROM pairs) AS corr_readmission
FROM {PROVIDERS}"""

AVG_READMISSION = f"""
SELECT provider_name, state, {rounded("avg(readmission_rate)", 2)} AS avg_readmission_rate
FROM {PERFORMANCE} GROUP BY ALL HAVING count(readmission_rate) > 0"""

NATIONAL_READMISSION = f"""
SELECT count(readmission_rate) AS n, avg(readmission_rate) AS avg_rate,
       {count_where("readmission_rate >= 0.22")} AS n_high
FROM {PERFORMANCE}"""

STAFFING_READMISSION_PAIRS = f"SELECT * EXCLUDE (ccn) FROM {EXACT_PAIRS}"

REPAIRED_STAFFING_PAIRS = f"SELECT * FROM {PADDED_PAIRS}"

STAFFING_READMISSION_CORR = f"""
SELECT state, {_CORRELATION} AS correlation_staffing_readmission FROM {EXACT_PAIRS} GROUP BY state"""

CORRELATION_EXTREMES = f"""
WITH states AS (
    SELECT state, {_CORRELATION} AS correlation FROM {EXACT_PAIRS} GROUP BY state HAVING correlation IS NOT NULL)
(SELECT 'lowest' AS extreme, * FROM states ORDER BY correlation, state NULLS LAST LIMIT 1)
UNION ALL
(SELECT 'highest', * FROM states ORDER BY correlation DESC, state NULLS LAST LIMIT 1)"""

NATIONAL_CORRELATION = (
    f"SELECT count(*) AS n, {_CORRELATION} AS correlation FROM {EXACT_PAIRS}"
)

HIGH_RISK_FACILITIES = f"""
SELECT ccn, min(a.provider_name) AS provider_name, min(a.state) AS state, min(a.nurse_hours) AS nurse_hours,
       max(b.readmission_rate) AS readmission_rate
FROM {padded(PROVIDERS)} a JOIN {padded(PERFORMANCE)} b USING (ccn)
GROUP BY ccn HAVING min(a.nurse_hours) < 3.5 AND max(b.readmission_rate) >= 0.22"""

STATE_RISK_RANKING = f"""
SELECT (row_number() OVER (ORDER BY risk_score DESC, n_pairs DESC, state))::INTEGER AS risk_rank, *
FROM (
    SELECT {NORMALIZED_STATE} AS state, count(*) AS n_pairs,
           {count_where("nurse_hours < 3.5 AND readmission_rate >= 0.22")} AS n_high_risk,
           n_high_risk / n_pairs AS risk_score
    FROM {PADDED_PAIRS} WHERE state IS NOT NULL GROUP BY 1)
QUALIFY risk_rank <= 9"""
