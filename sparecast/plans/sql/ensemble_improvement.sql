-- The weighted ensemble's gain over the plain average.
-- uses: model_summary
SELECT
    dataset, metric,
    ensemble_avg AS simple_avg,
    ensemble_weighted AS weighted,
    CASE
        WHEN simple_avg IS NULL OR weighted IS NULL THEN NULL
        WHEN simple_avg = 0 THEN 0
        WHEN metric IN ('r2', 'picp_50') THEN 100 * (weighted - simple_avg) / simple_avg
        ELSE 100 * (simple_avg - weighted) / simple_avg
    END AS improvement_pct
FROM model_summary
WHERE metric IN ('mae', 'rmse', 'r2', 'picp_50', 'winkler_50')
