-- The better model for each part.
-- uses: finite_predictions
SELECT
    pn,
    count(*) AS n_rows,
    count(*) FILTER (dataset = 'Train') AS n_train,
    count(*) FILTER (dataset = 'Validation') AS n_validation,
    count(*) FILTER (dataset = 'Test') AS n_test,
    avg(abs(pred_a - actual)) AS mae_a,
    avg(abs(pred_b - actual)) AS mae_b,
    CASE WHEN abs(mae_a - mae_b) < 1e-9 THEN 'tie' WHEN mae_a < mae_b THEN 'a' ELSE 'b' END AS better_model,
    CASE better_model WHEN 'a' THEN 100 * (1 - mae_a / mae_b) WHEN 'b' THEN 100 * (1 - mae_b / mae_a) ELSE 0 END
        AS improvement_pct
FROM finite_predictions
WHERE is_complete
GROUP BY pn
