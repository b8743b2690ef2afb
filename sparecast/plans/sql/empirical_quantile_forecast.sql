-- Quantiles of each part's Train months as the forecast for its later ones.
-- uses: temporal_split
WITH trained AS (
    SELECT pn, count(*) AS n, quantile_cont(actual, [0.1, 0.25, 0.5, 0.75, 0.9]) AS q
    FROM temporal_split
    WHERE dataset = 'Train'
    GROUP BY pn
)
SELECT
    pn, month_index, dataset, actual,
    coalesce(n, 0) AS n_train,
    q[1] AS q10, q[2] AS q25, q[3] AS prediction, q[4] AS q75, q[5] AS q90
FROM temporal_split
LEFT JOIN trained USING (pn)
WHERE dataset <> 'Train'
