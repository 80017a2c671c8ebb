"""DuckDB reference queries for the jobs in ``extracts``."""

from wardlake.plans.common_sql import (
    MEAN_UTILIZATION,
    PADDED_CCN,
    PERFORMANCE,
    PROVIDERS,
    NORMALIZED_STATE,
    pearson,
    parse_percentage,
    rounded,
    rows_of,
)

FACILITY_DIRECTORY = """
SELECT ccn AS certification_number, provider_name AS facility, city, state, ownership_type AS run_by
FROM provider_info"""

PROVIDER_MEASURES = f"""
SELECT ccn, certified_beds, residents_per_day, nurse_hours, therapy_hours, turnover_pct, overall_rating, fines_usd,
       payment_denials
FROM {PROVIDERS}"""

FULLY_REPORTING_PROVIDERS = f"""
SELECT * FROM (SELECT ccn, state, certified_beds, residents_per_day, nurse_hours, fines_usd FROM {PROVIDERS})
WHERE COLUMNS(*) IS NOT NULL"""

PROVIDERS_BY_FINES = f"""
SELECT ccn, provider_name, state, fines_usd FROM {PROVIDERS} ORDER BY fines_usd DESC NULLS LAST, ccn NULLS LAST"""

FINES_FOR_SIZE = f"""
SELECT ccn, fines_usd / nullif(certified_beds, 0) AS fines_per_bed,
       fines_usd / nullif(residents_per_day, 0) AS fines_per_resident
FROM {PROVIDERS}"""

CAPACITY_TOTALS = f"""
SELECT {NORMALIZED_STATE} AS state, provider_type, sum(certified_beds)::BIGINT AS certified_beds,
       sum(residents_per_day) AS residents_per_day, sum(fines_usd) AS fines_usd
FROM {PROVIDERS} GROUP BY 1, 2"""

OWNERSHIP_AVERAGES = f"""
SELECT ownership_type, avg(nurse_hours) AS avg_nurse_hours, avg(turnover_pct) AS avg_turnover_pct,
       avg(overall_rating) AS avg_overall_rating
FROM {PROVIDERS} GROUP BY 1"""

STAFFING_TURNOVER_CORR = f"""
SELECT state, {pearson("x", "y")} AS correlation
FROM (
    SELECT {NORMALIZED_STATE} AS state, if(turnover_pct IS NULL, NULL, nurse_hours) AS x,
           if(nurse_hours IS NULL, NULL, turnover_pct) AS y
    FROM {PROVIDERS})
GROUP BY state"""

STATE_TILES = f"""
SELECT {NORMALIZED_STATE} AS state, printf('%.1f%%', {rounded("100 * " + MEAN_UTILIZATION, 1)}) AS utilization_label,
       printf('%,d beds', sum(certified_beds)::BIGINT) AS beds_label
FROM {PROVIDERS} GROUP BY 1"""

PUBLISHED_RESULTS = f"""
SELECT ccn, {rounded("readmission_rate", 4)} AS readmission_rate,
       {rounded("incentive_multiplier", 3)} AS incentive_multiplier,
       {rounded("performance_score", 2)} AS performance_score
FROM {PERFORMANCE}"""

PENALTY_TOTALS = f"""
SELECT count(*) AS n_rows, avg(fine_amount) AS avg_fine, avg(denial_days) AS avg_denial_days
FROM {rows_of("penalties")}"""

VACCINATION_RATES = f"""
SELECT ccn, {parse_percentage("resident_pct")} AS resident_pct, {parse_percentage("staff_pct")} AS staff_pct FROM vaccinations"""

HOLDINGS_WITH_TEXT_KEYS = f"""
SELECT {PADDED_CCN} AS ccn, owner_id::VARCHAR AS owner_id, owner_role, share_pct FROM {rows_of("facility_owners")}"""

OWNER_SEARCH_KEYS = r"""
SELECT DISTINCT owner_id, regexp_replace(lower(owner_name), '[\pZ\pP\t-\r\x{85}]', '', 'g') AS search_key
FROM facility_owners WHERE owner_id IS NOT NULL AND owner_name IS NOT NULL"""
