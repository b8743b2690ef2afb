-- The search methods of each sweep with their best trial.
WITH counted AS (
    SELECT
        sweep_id, search_method,
        count(*) AS n_trials,
        count(*) FILTER (val_mae IS NULL OR NOT isfinite(val_mae)) AS n_failed,
        avg(val_mae) FILTER (isfinite(val_mae)) AS mean_val_mae
    FROM sweep_trials
    GROUP BY sweep_id, search_method
), best AS (
    SELECT * FROM sweep_trials
    WHERE isfinite(val_mae)
    QUALIFY row_number() OVER (PARTITION BY sweep_id, search_method ORDER BY val_mae, trial_id) = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sweep_id ORDER BY val_mae, trial_id)::INT AS method_rank FROM best
)
SELECT
    counted.*, val_mae AS best_val_mae, trial_id AS best_trial_id, d_model, nhead, num_layers, lr, dropout, method_rank
FROM counted
LEFT JOIN ranked USING (sweep_id, search_method)
