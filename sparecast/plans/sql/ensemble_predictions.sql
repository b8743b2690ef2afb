-- The even and the weighted blend with their scores.
-- uses: monthly_demand, finite_predictions
WITH matched AS (
    SELECT * FROM finite_predictions SEMI JOIN monthly_demand USING (pn, part_date)
), errors AS (
    SELECT avg(abs(pred_a - actual)) AS a, avg(abs(pred_b - actual)) AS b
    FROM matched
    WHERE dataset = 'Validation' AND is_complete
), weighted AS (
    SELECT *, 'average' AS ensemble, 0.5::DOUBLE AS weight_a FROM matched
    UNION ALL
    SELECT *, 'weighted', (SELECT coalesce(b / nullif(a + b, 0), 0.5) FROM errors) FROM matched
)
SELECT
    pn, month_index, ensemble, dataset, actual, weight_a,
    weight_a * pred_a + (1 - weight_a) * pred_b AS prediction,
    weight_a * a_q10 + (1 - weight_a) * b_q10 AS q10,
    weight_a * a_q25 + (1 - weight_a) * b_q25 AS q25,
    weight_a * a_q75 + (1 - weight_a) * b_q75 AS q75,
    weight_a * a_q90 + (1 - weight_a) * b_q90 AS q90,
    abs(actual - prediction) AS abs_error,
    coalesce(actual BETWEEN q25 AND q75, false)::INT AS picp_50,
    coalesce(actual BETWEEN q10 AND q90, false)::INT AS picp_80,
    q75 - q25 + 4 * CASE WHEN actual < q25 THEN q25 - actual ELSE actual - least(actual, q75) END AS winkler_50,
    q90 - q10 + 10 * CASE WHEN actual < q10 THEN q10 - actual ELSE actual - least(actual, q90) END AS winkler_80
FROM weighted
