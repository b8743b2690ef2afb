-- The log-log line of operators on fleet size.
-- uses: fleet_family_features
WITH operated AS (
    SELECT aircraft_family, fleet_count, num_operators, log10(fleet_count) AS x, log10(num_operators) AS y
    FROM fleet_family_features
    WHERE num_operators > 0
), fitted AS (
    SELECT
        *,
        (SELECT regr_slope(y, x) FROM operated HAVING count(DISTINCT x) > 1) AS slope,
        (SELECT regr_intercept(y, x) FROM operated HAVING count(DISTINCT x) > 1) AS intercept
    FROM operated
)
SELECT * EXCLUDE (x, y), pow(10, intercept + slope * x) AS expected_operators
FROM fitted
