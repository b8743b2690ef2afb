-- The winner per key metric and split.
-- uses: model_summary
SELECT
    dataset, metric,
    CASE
        WHEN abs(ensemble_avg - best_value) <= 1e-9 THEN 'ensemble_avg'
        WHEN abs(model_b - best_value) <= 1e-9 THEN 'model_b'
        WHEN abs(model_a - best_value) <= 1e-9 THEN 'model_a'
    END AS winner,
    best_value
FROM (
    SELECT
        *,
        CASE WHEN metric IN ('r2', 'picp_50', 'picp_80')
            THEN greatest(ensemble_avg, model_b, model_a) ELSE least(ensemble_avg, model_b, model_a) END AS best_value
    FROM model_summary
    WHERE metric IN ('mae', 'rmse', 'r2', 'picp_50', 'picp_80', 'winkler_50', 'winkler_80')
)
