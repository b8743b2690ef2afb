-- The Test intervals, moved outwards by a conformal margin from the Validation rows of their class.
-- uses: finite_predictions, demand_classification
WITH bounds AS (
    SELECT pn, month_index, dataset, actual, coalesce(demand_type, 'Unknown') AS demand_type, unnest([
        {'model': 'a', 'level': 50, 'lower': a_q25, 'upper': a_q75},
        {'model': 'a', 'level': 80, 'lower': a_q10, 'upper': a_q90},
        {'model': 'b', 'level': 50, 'lower': b_q25, 'upper': b_q75},
        {'model': 'b', 'level': 80, 'lower': b_q10, 'upper': b_q90}
    ], recursive := true)
    FROM finite_predictions LEFT JOIN demand_classification USING (pn)
    WHERE is_complete
), excesses AS (
    SELECT *, greatest(lower - actual, actual - upper) AS excess FROM bounds
), margins AS (
    SELECT demand_type, model, level, count(*) AS n,
           list(excess ORDER BY excess)[least(count(*), ceil((count(*) + 1) * level / 100)::BIGINT)] AS kth
    FROM excesses
    WHERE dataset = 'Validation'
    GROUP BY demand_type, model, level
)
SELECT
    pn, month_index, model, level, demand_type, actual,
    coalesce(n, 0) AS n_validation,
    coalesce(kth, 0) AS margin,
    lower - margin AS low,
    upper + margin AS high,
    excess <= 0 AS covered_before,
    excess <= margin + 1e-9 AS covered_after
FROM excesses LEFT JOIN margins USING (demand_type, model, level)
WHERE dataset = 'Test'
