-- Interval quality per part, split and model.
-- uses: model_forecasts
SELECT
    pn, dataset, model,
    count(*) AS n_rows,
    avg(picp_50) AS picp_50, avg(picp_80) AS picp_80,
    avg(winkler_50) AS winkler_50, avg(winkler_80) AS winkler_80,
    avg(abs_error) AS mae
FROM model_forecasts
WHERE is_complete
GROUP BY pn, dataset, model
