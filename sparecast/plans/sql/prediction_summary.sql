-- Forecasts and errors per split and model.
-- uses: model_forecasts
SELECT
    dataset, model,
    count(*) AS n_rows,
    avg(abs_error) AS mae,
    sqrt(avg(pow(abs_error, 2))) AS rmse,
    avg(actual - prediction) AS mean_error,
    stddev_samp(actual - prediction) AS std_error,
    median(abs_error) AS median_abs_error,
    min(prediction) AS min_prediction, max(prediction) AS max_prediction, avg(prediction) AS mean_prediction
FROM model_forecasts
WHERE is_complete
GROUP BY dataset, model
