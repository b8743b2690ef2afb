-- The market rows with both models' scores.
-- uses: market_tightness, model_forecasts
SELECT
    m.pn, m.part_date,
    date_diff('month', DATE '2020-12-01', m.part_date)::INT AS month_index,
    market_tightness_eu, tightness_category, a.dataset, a.actual,
    a.abs_error AS a_abs_error,
    a.picp_50 AS a_picp_50, a.picp_80 AS a_picp_80,
    a.winkler_50 AS a_winkler_50, a.winkler_80 AS a_winkler_80,
    a.q75 - a.q25 - 4 * a.miss_50 AS a_winkler_minus_50,
    a.q90 - a.q10 - 10 * a.miss_80 AS a_winkler_minus_80,
    b.abs_error AS b_abs_error,
    b.picp_50 AS b_picp_50, b.picp_80 AS b_picp_80,
    b.winkler_50 AS b_winkler_50, b.winkler_80 AS b_winkler_80,
    b.q75 - b.q25 - 4 * b.miss_50 AS b_winkler_minus_50,
    b.q90 - b.q10 - 10 * b.miss_80 AS b_winkler_minus_80
FROM market_tightness AS m
LEFT JOIN model_forecasts AS a ON a.pn = m.pn AND a.part_date = m.part_date AND a.model = 'a'
LEFT JOIN model_forecasts AS b ON b.pn = m.pn AND b.part_date = m.part_date AND b.model = 'b'
