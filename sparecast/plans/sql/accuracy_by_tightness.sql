-- Accuracy per split, tightness category and squeeze.
-- uses: streamlined_results
SELECT
    dataset, tightness_category, is_market_squeeze_eu,
    count(*) AS n_rows,
    count(DISTINCT pn) AS n_parts,
    avg(abs_error) AS mae,
    sum(abs_error) / nullif(sum(abs(actual_demand)), 0) AS wape,
    avg(ensemble_prediction - actual_demand) AS bias,
    avg(picp_80) AS picp_80,
    avg(r.winkler_80) AS winkler_80
FROM streamlined_results AS r
JOIN (SELECT pn, part_date, tightness_category FROM market_tightness) USING (pn, part_date)
WHERE abs_error IS NOT NULL AND r.winkler_80 IS NOT NULL
GROUP BY dataset, tightness_category, is_market_squeeze_eu
