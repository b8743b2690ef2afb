-- Scaled error and direction hits within each part's series.
-- uses: model_forecasts
WITH ordered AS (
    SELECT *, actual - lag(actual) OVER series AS dy, prediction - lag(prediction) OVER series AS dp
    FROM model_forecasts
    WHERE is_complete
    WINDOW series AS (PARTITION BY pn, dataset, model ORDER BY month_index)
)
SELECT
    dataset, model,
    count(dy) AS n_pairs,
    avg(abs(dy)) AS naive_error,
    avg(abs_error) AS mae,
    mae / nullif(naive_error, 0) AS mase,
    mae / (SELECT nullif(avg(abs(dy)), 0) FROM ordered WHERE dataset = 'Train') AS mase_train_scale,
    avg((sign(dy) = sign(dp))::INT) AS directional_accuracy
FROM ordered
GROUP BY dataset, model
