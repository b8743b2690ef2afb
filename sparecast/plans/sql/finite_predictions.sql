-- The predictions with their month, and null for NaN and infinities.
WITH cleaned AS (
    SELECT
        pn, month_index, dataset,
        CASE WHEN isfinite(COLUMNS('actual|pred_|_q')) THEN COLUMNS('actual|pred_|_q') END
    FROM model_predictions
)
SELECT
    *,
    (DATE '2020-12-01' + to_months(month_index))::DATE AS part_date,
    list_count([*COLUMNS('actual|pred_|_q')]) = 11 AS is_complete
FROM cleaned
