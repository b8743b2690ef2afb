-- Box-plot figures of ADI per class.
-- uses: demand_classification
WITH boxes AS (
    SELECT demand_type, quantile_cont(adi, 0.25) AS q1, median(adi) AS q2, quantile_cont(adi, 0.75) AS q3
    FROM demand_classification
    GROUP BY demand_type
), placed AS (
    SELECT *, adi > q1 - 1.5 * (q3 - q1) - 1e-9 AND adi < q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM demand_classification
    JOIN boxes USING (demand_type)
)
SELECT
    demand_type,
    count(*) AS n_parts,
    q1 AS adi_q1, q2 AS adi_median, q3 AS adi_q3,
    min(adi) FILTER (inside) AS whisker_low,
    max(adi) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM placed
GROUP BY demand_type, q1, q2, q3
