-- Monthly error and coverage once all predictions have arrived.
-- uses: model_forecasts
WITH forecasts AS (
    SELECT pn, month_index, is_complete, actual, model AS forecaster, prediction, q10, q25, q75, q90
    FROM model_forecasts
    UNION ALL
    SELECT pn, month_index, is_complete, actual, 'average', avg(prediction), avg(q10), avg(q25), avg(q75), avg(q90)
    FROM model_forecasts
    GROUP BY pn, month_index, is_complete, actual
)
SELECT
    month_index, forecaster,
    count(*) FILTER (is_complete) AS n_rows,
    count(*) FILTER (NOT is_complete) AS n_skipped,
    avg(abs(prediction - actual)) FILTER (is_complete) AS mae,
    avg(prediction - actual) FILTER (is_complete) AS bias,
    avg((actual BETWEEN q25 AND q75)::INT) FILTER (is_complete) AS picp_50,
    avg((actual BETWEEN q10 AND q90)::INT) FILTER (is_complete) AS picp_80
FROM forecasts
GROUP BY month_index, forecaster
