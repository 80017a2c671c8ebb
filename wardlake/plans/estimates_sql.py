"""DuckDB reference query for the job in ``estimates`` that has a closed-form result."""

from wardlake.plans.common_sql import PADDED_PAIRS, NORMALIZED_STATE

STAFFING_INCREASE_EFFECT = f"""
SELECT {NORMALIZED_STATE} AS state, count(*) AS n_pairs, avg(readmission_rate) AS avg_rate,
       CASE WHEN min(nurse_hours) < max(nurse_hours) THEN
           regr_intercept(readmission_rate, nurse_hours)
           + regr_slope(readmission_rate, nurse_hours) * 1.15 * avg(nurse_hours)
       END AS projected_rate,
       projected_rate / nullif(avg_rate, 0) AS rate_ratio
FROM {PADDED_PAIRS} WHERE state IS NOT NULL GROUP BY 1"""
