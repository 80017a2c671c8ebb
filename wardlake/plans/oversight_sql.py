"""DuckDB SQL equivalents of the ``oversight`` plans."""

from wardlake.plans.common_sql import (
    LATEST_RELEASE_ROWS,
    IS_HARM,
    MEASURES,
    PADDED_CCN,
    PERFORMANCE,
    PROVIDERS,
    PROVIDERS_WITH_RATE,
    NORMALIZED_STATE,
    UTILIZATION,
    count_where,
    deduplicated_facts_sql,
    padded,
    pearson,
    parse_percentage,
    rows_of,
    get_column_types,
    union_all,
)
from wardlake.plans.indicators_sql import HIGH_RISK_FACILITIES, STATE_RISK_RANKING
from wardlake.sources.datasets import EVENT_DATES, FACT_DATASETS


def _facility_aggregate_sql(dataset: str, agg_expr: str) -> str:
    return f"(SELECT ccn, {agg_expr} FROM {deduplicated_facts_sql(dataset)} WHERE ccn IS NOT NULL GROUP BY ccn)"


def _key_coverage_sql(dataset: str) -> str:
    return f"""
    SELECT '{dataset}' AS table_name, {count_where("ccn IS NULL")} AS n_null_key, {count_where("is_exact")} AS n_exact,
           {count_where("NOT is_exact AND n > 0")} AS n_padded_only,
           {count_where("ccn IS NOT NULL AND n IS NULL")} AS n_orphan, coalesce(sum(n), 0)::BIGINT AS n_joined
    FROM (SELECT ccn, ccn IN (SELECT ccn FROM provider_info WHERE ccn IS NOT NULL) AS is_exact FROM {dataset})
    LEFT JOIN (SELECT {PADDED_CCN} AS facility, count(*) AS n FROM provider_info GROUP BY 1) ON facility = {PADDED_CCN}"""


_CONFLICTING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in sorted(get_column_types("provider_info"))
)

FACILITY_DRILLDOWN = f"""
SELECT ccn, provider_name, {UTILIZATION} AS utilization, nurse_hours, turnover_pct, fines_usd, readmission_rate
FROM {PROVIDERS_WITH_RATE} WHERE {NORMALIZED_STATE} = 'QA'"""

FACILITY_SCORECARD = f"""
SELECT ccn, nurse_hours, readmission_rate, long_stay_score, coalesce(fines, 0) AS itemized_fines,
       coalesce(citations, 0) AS n_citations, coalesce(owners, 0) AS n_owners
FROM {_facility_aggregate_sql("provider_info", "avg(nurse_hours) AS nurse_hours")}
LEFT JOIN {_facility_aggregate_sql("facility_performance", "avg(readmission_rate) AS readmission_rate")} USING (ccn)
LEFT JOIN {_facility_aggregate_sql("quality_measures", "avg(year_score) FILTER (resident_type = 'Long stay') AS long_stay_score")}
    USING (ccn)
LEFT JOIN {_facility_aggregate_sql("penalties", "sum(fine_amount) AS fines")} USING (ccn)
LEFT JOIN {_facility_aggregate_sql("health_citations", "count(*) AS citations")} USING (ccn)
LEFT JOIN {_facility_aggregate_sql("facility_owners", "count(DISTINCT owner_id) AS owners")} USING (ccn)"""

STATE_NATIONAL_AVERAGES = f"""
SELECT if(grouping(state) = 1, 'nation', 'state') AS area, measure_code, state, count(*) AS n,
       avg(year_score) AS avg_score, median(year_score) AS median_score
FROM (SELECT * REPLACE ({NORMALIZED_STATE} AS state) FROM {MEASURES})
WHERE measure_code IS NOT NULL AND year_score IS NOT NULL
GROUP BY GROUPING SETS ((measure_code, state), (measure_code))"""

TURNOVER_QUALITY_CORR = f"""
SELECT measure_code, count(*) AS n_pairs, {pearson("turnover", "year_score")} AS correlation,
       avg(year_score) FILTER (turnover > 75 + 1e-9) AS avg_score_high,
       avg(year_score) FILTER (turnover <= 75 + 1e-9) AS avg_score_other
FROM {padded(MEASURES)} JOIN (SELECT ccn, avg(turnover_pct) AS turnover FROM {padded(PROVIDERS)} GROUP BY 1) USING (ccn)
WHERE measure_code IS NOT NULL AND year_score IS NOT NULL AND turnover IS NOT NULL
GROUP BY measure_code"""

VACCINATION_COVERAGE = f"""
SELECT state, count(*) AS n_rows, count(resident) AS n_resident, avg(resident) AS avg_resident_pct,
       count(staff) AS n_staff, avg(staff) AS avg_staff_pct
FROM (
    SELECT {NORMALIZED_STATE} AS state, {parse_percentage("resident_pct")} AS resident, {parse_percentage("staff_pct")} AS staff
    FROM vaccinations)
GROUP BY state"""

CITATIONS_BY_STAFFING = f"""
SELECT CASE WHEN lowest IS NULL THEN 'unknown' WHEN lowest < 4.1 THEN 'below' ELSE 'adequate' END AS staffing,
       category, count(*) AS n_citations, {count_where(IS_HARM)} AS n_harm, count(DISTINCT ccn) AS n_facilities
FROM {deduplicated_facts_sql("health_citations")}
LEFT JOIN {_facility_aggregate_sql("provider_info", "min(nurse_hours) AS lowest")} USING (ccn)
LEFT JOIN citation_tags USING (tag_code)
GROUP BY ALL"""

DAYS_TO_CORRECT = """
SELECT upper(severity) AS severity, count(*) AS n, quantile_cont(days_to_correct, 0.25) AS q1,
       quantile_cont(days_to_correct, 0.5) AS median, quantile_cont(days_to_correct, 0.75) AS q3
FROM health_citations WHERE days_to_correct >= 0 GROUP BY 1"""

STAFFING_AT_INSPECTION = f"""
SELECT citation.ccn, survey_id, survey_date, tag_code, release_date, nurse_hours
FROM health_citations citation
LEFT JOIN (
    SELECT *, lead(release_date, 1, 'infinity'::DATE) OVER (PARTITION BY ccn ORDER BY release_date) AS next_date
    FROM {LATEST_RELEASE_ROWS}
) published ON citation.ccn = published.ccn AND survey_date >= release_date AND survey_date < next_date"""

INSPECTION_PRIORITY = f"""
SELECT ccn, coalesce(harm, 0) AS n_harm, last_cited,
       row_number() OVER (ORDER BY n_harm DESC, last_cited NULLS FIRST, ccn) AS priority
FROM ({HIGH_RISK_FACILITIES})
LEFT JOIN {_facility_aggregate_sql("health_citations", count_where(IS_HARM) + " AS harm, max(survey_date) AS last_cited")}
    USING (ccn)"""

STAFFING_SHORTFALL = f"""
SELECT *, (4.1 - nurse_hours) * residents_per_day AS hours_short, hours_short * 7 / 40 AS nurses_short
FROM (
    SELECT ccn, min({NORMALIZED_STATE}) AS state, avg(nurse_hours) AS nurse_hours, avg(residents_per_day) AS residents_per_day
    FROM {padded(PROVIDERS)} WHERE ccn IS NOT NULL GROUP BY ccn)
WHERE nurse_hours < 4.1 - 1e-9 AND residents_per_day > 0"""

WORKFORCE_FUNDING = f"""
SELECT *, 25e6 * nurses_short / nullif(sum(nurses_short) OVER (), 0) AS funding_usd
FROM (
    SELECT state, risk_rank, count(ccn) AS n_understaffed, coalesce(sum(nurses_short), 0) AS nurses_short
    FROM ({STATE_RISK_RANKING}) LEFT JOIN ({STAFFING_SHORTFALL}) USING (state) GROUP BY state, risk_rank)"""

FINES_RECONCILIATION = f"""
SELECT ccn, reported_usd, coalesce(itemized, 0) AS itemized_usd,
       CASE WHEN n_provider_rows IS NULL THEN 'no_provider' WHEN reported_usd IS NULL THEN 'not_reported'
            WHEN abs(reported_usd - itemized_usd) < 0.005 THEN 'match' ELSE 'mismatch' END AS status
FROM {_facility_aggregate_sql("provider_info", "max(fines_usd) AS reported_usd, count(*) AS n_provider_rows")}
FULL JOIN {_facility_aggregate_sql("penalties", "sum(fine_amount) AS itemized")} USING (ccn)"""

JOIN_KEY_COVERAGE = union_all([_key_coverage_sql(dataset) for dataset in FACT_DATASETS])

_DELAYS = """
SELECT '{0}' AS table_name, date_trunc('quarter', {1})::DATE AS quarter_start, count(*) AS n_rows,
       count(*) FILTER (delay > 30) AS n_late, quantile_cont(delay, 0.5) AS median_days,
       quantile_cont(delay, 0.99) AS p99_days, max(delay)::INTEGER AS max_days
FROM (SELECT *, arrived_at::DATE - {1} AS delay FROM {0}) WHERE delay IS NOT NULL GROUP BY 2"""
ARRIVAL_DELAYS = union_all([_DELAYS.format(*feed) for feed in EVENT_DATES.items()])

CONFLICTING_KEYS = f"""
SELECT ccn, count(*) AS n_rows, count(DISTINCT provider) AS n_versions,
       concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing_columns
FROM {PROVIDERS} provider WHERE ccn IS NOT NULL GROUP BY ccn HAVING n_versions > 1"""

MISMATCHED_IDENTITIES = f"""
SELECT *
FROM (
    SELECT ccn, provider_name, state FROM {padded(PERFORMANCE)}
    EXCEPT SELECT ccn, provider_name, state FROM {padded(PROVIDERS)})
JOIN {_facility_aggregate_sql("provider_info", "min(provider_name) AS listed_name, min(state) AS listed_state")} USING (ccn)"""

INSPECTION_HISTORY = f"""
WITH cited AS (
    SELECT DISTINCT * FROM {rows_of("health_citations", ["arrived_at"])}
    WHERE ccn IS NOT NULL AND survey_id IS NOT NULL),
inspections AS (
    SELECT ccn, survey_id, min(survey_date) AS survey_date, count(*) AS n_citations,
           max(upper(severity)) FILTER (regexp_full_match(severity, '[B-Lb-l]')) AS worst_severity
    FROM cited GROUP BY ALL),
steps AS (
    SELECT ccn, survey_id, lag(survey_id) OVER own AS prev_survey_id,
           (survey_date - lag(survey_date) OVER own)::INTEGER AS days_since_prev
    FROM inspections WHERE survey_date IS NOT NULL WINDOW own AS (PARTITION BY ccn ORDER BY survey_date, survey_id)),
repeats AS (
    SELECT steps.*, count(DISTINCT earlier.tag_code) AS n_repeat_tags
    FROM steps JOIN cited later USING (ccn, survey_id)
    LEFT JOIN cited earlier
      ON earlier.ccn = steps.ccn AND earlier.survey_id = prev_survey_id AND earlier.tag_code = later.tag_code
    WHERE prev_survey_id IS NOT NULL GROUP BY ALL)
SELECT * FROM inspections LEFT JOIN repeats USING (ccn, survey_id)"""
