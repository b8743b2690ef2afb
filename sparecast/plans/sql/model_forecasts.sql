-- One row per prediction and model, with its interval scores.
-- uses: finite_predictions
WITH long AS (
    SELECT
        pn, month_index, part_date, dataset, is_complete, actual,
        unnest(['a', 'b']) AS model,
        unnest([pred_a, pred_b]) AS prediction,
        unnest([a_q10, b_q10]) AS q10,
        unnest([a_q25, b_q25]) AS q25,
        unnest([a_q75, b_q75]) AS q75,
        unnest([a_q90, b_q90]) AS q90
    FROM finite_predictions
)
SELECT
    *,
    abs(prediction - actual) AS abs_error,
    CASE WHEN actual + q25 + q75 IS NOT NULL THEN greatest(0, q25 - actual) + greatest(0, actual - q75) END AS miss_50,
    CASE WHEN actual + q10 + q90 IS NOT NULL THEN greatest(0, q10 - actual) + greatest(0, actual - q90) END AS miss_80,
    (miss_50 = 0)::INT AS picp_50,
    (miss_80 = 0)::INT AS picp_80,
    q75 - q25 + 4 * miss_50 AS winkler_50,
    q90 - q10 + 10 * miss_80 AS winkler_80
FROM long
