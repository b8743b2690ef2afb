-- Descriptive statistics of the monthly table.
-- uses: demand_preparation
WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (pn, year, month, part_date, entry_month, demand_type, one))::DOUBLE
    FROM (SELECT 1 AS one) LEFT JOIN demand_preparation ON true
), long AS (
    FROM numbers UNPIVOT INCLUDE NULLS (x FOR measure IN (COLUMNS(*)))
)
SELECT
    measure,
    count(x) AS n_values,
    avg(x) AS mean_value,
    stddev_samp(x) AS std_value,
    min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25,
    quantile_cont(x, 0.5) AS p50,
    quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value
FROM long
GROUP BY measure
