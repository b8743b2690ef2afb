-- Part-months per tightness category.
-- uses: market_tightness
SELECT
    tightness_category,
    strpos('LMTV', tightness_category[1])::INT AS category_order,
    count(*) AS n_rows,
    100 * count(*) / (SELECT count(*) FROM market_tightness) AS pct
FROM market_tightness
GROUP BY tightness_category
