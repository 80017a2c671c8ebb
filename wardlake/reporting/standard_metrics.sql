-- The four standard metrics. Each statement returns its group columns and a metric_value.
-- Adding a signed 1e-9 before rounding sends halves away from zero, whatever the order of addition.
-- Measures are cast because one mark such as <11 in one file makes a stored column text.

-- name: bed_utilization
WITH capacity AS (
    SELECT "provider name" AS provider_name, "state" AS state, "provider type" AS provider_type,
           try_divide(sum(try_cast("average number of residents per day" AS DOUBLE)),
                      sum(try_cast("number of certified beds" AS DOUBLE))) AS ratio
    FROM provider_parquet
    GROUP BY ALL
)
SELECT provider_name, state, provider_type, round(ratio + sign(ratio) * 1e-9, 2) AS metric_value
FROM capacity;

-- name: avg_readmission
WITH rates AS (
    SELECT "provider name" AS provider_name, "state" AS state,
           avg(try_cast("performance period: fy 2022 risk-standardized readmission rate" AS DOUBLE)) AS rate
    FROM performance_parquet
    GROUP BY ALL
)
SELECT provider_name, state, round(rate + sign(rate) * 1e-9, 2) AS metric_value
FROM rates
WHERE rate IS NOT NULL;

-- name: staffing_hours
WITH staffing AS (
    SELECT "provider name" AS provider_name,
           avg(try_cast("reported total nurse staffing hours per resident per day" AS DOUBLE)) AS hours
    FROM provider_parquet
    GROUP BY ALL
)
SELECT provider_name, round(hours + sign(hours) * 1e-9, 2) AS metric_value
FROM staffing;

-- name: correlation
-- Pearson's correlation per state, over all pairs of rows of the two tables that share a key. Each
-- table is reduced to one row per key first, so repeated keys add weight and no rows.
WITH hours AS (
    SELECT ccn, count(*) AS n_x, avg(x) AS x, var_pop(x) AS var_x, min(x) AS min_x, max(x) AS max_x
    FROM (
        SELECT CAST("cms certification number (ccn)" AS VARCHAR) AS ccn,
               try_cast("reported total nurse staffing hours per resident per day" AS DOUBLE) AS x
        FROM provider_parquet
    )
    WHERE x IS NOT NULL
    GROUP BY ccn
),
rates AS (
    SELECT ccn, state, count(*) AS n_y, avg(y) AS y, var_pop(y) AS var_y, min(y) AS min_y, max(y) AS max_y
    FROM (
        SELECT CAST("cms certification number (ccn)" AS VARCHAR) AS ccn, "state" AS state,
               try_cast("performance period: fy 2022 risk-standardized readmission rate" AS DOUBLE) AS y
        FROM performance_parquet
    )
    WHERE y IS NOT NULL
    GROUP BY ccn, state
),
-- Keys of equal weight are pooled, and a state's few pools are combined around their common centre.
pools AS (
    SELECT state, sum(n_x * n_y) AS pairs, avg(x) AS mean_x, avg(y) AS mean_y, covar_pop(x, y) AS xy,
           var_pop(x) + avg(var_x) AS xx, var_pop(y) + avg(var_y) AS yy,
           min(min_x) AS low_x, max(max_x) AS high_x, min(min_y) AS low_y, max(max_y) AS high_y
    FROM rates JOIN hours USING (ccn)
    GROUP BY state, n_x * n_y
),
centred AS (
    SELECT *, mean_x - sum(pairs * mean_x) OVER own / sum(pairs) OVER own AS dx,
              mean_y - sum(pairs * mean_y) OVER own / sum(pairs) OVER own AS dy
    FROM pools
    WINDOW own AS (PARTITION BY state)
),
states AS (
    SELECT state,
           CASE WHEN min(low_x) < max(high_x) AND min(low_y) < max(high_y) THEN try_divide(
               sum(pairs * (xy + dx * dy)), sqrt(sum(pairs * (xx + dx * dx)) * sum(pairs * (yy + dy * dy)))
           ) END AS r
    FROM centred
    GROUP BY state
)
SELECT state, round(r + sign(r) * 1e-9, 4) AS metric_value
FROM states;
