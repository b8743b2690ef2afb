-- Each prediction from the model chosen for its demand class.
-- uses: finite_predictions, demand_classification
SELECT
    pn, month_index, dataset,
    coalesce(c.demand_type, 'Unknown') AS demand_type,
    CASE WHEN c.demand_type IS NULL THEN 'average' WHEN c.demand_type IN ('Erratic', 'Lumpy') THEN 'a' ELSE 'b' END
        AS chosen,
    actual,
    CASE chosen WHEN 'a' THEN pred_a WHEN 'b' THEN pred_b ELSE (pred_a + pred_b) / 2 END AS prediction,
    CASE chosen WHEN 'a' THEN a_q10 WHEN 'b' THEN b_q10 ELSE (a_q10 + b_q10) / 2 END AS q10,
    CASE chosen WHEN 'a' THEN a_q25 WHEN 'b' THEN b_q25 ELSE (a_q25 + b_q25) / 2 END AS q25,
    CASE chosen WHEN 'a' THEN a_q75 WHEN 'b' THEN b_q75 ELSE (a_q75 + b_q75) / 2 END AS q75,
    CASE chosen WHEN 'a' THEN a_q90 WHEN 'b' THEN b_q90 ELSE (a_q90 + b_q90) / 2 END AS q90,
    abs(actual - prediction) AS abs_error
FROM finite_predictions
LEFT JOIN demand_classification AS c USING (pn)
