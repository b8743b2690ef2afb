-- Each demand part's best codes and how sure they are.
-- uses: demand_parts, catalog_best_code
WITH offers AS (
    SELECT pn, count(*) AS n FROM (SELECT DISTINCT * FROM pn_assignments) GROUP BY pn
)
SELECT
    pn, type_code, app_code,
    coalesce(n, 0) AS n_options,
    CASE WHEN n > 1 THEN 'multiple_options' WHEN n = 1 THEN 'exact' ELSE 'no_match' END AS match_confidence
FROM demand_parts
LEFT JOIN catalog_best_code USING (pn)
LEFT JOIN offers USING (pn)
