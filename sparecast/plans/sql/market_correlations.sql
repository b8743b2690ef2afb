-- Correlations of the market measures over all part-months.
-- uses: market_tightness
WITH names AS (
    SELECT
        unnest(range(1, 7)) AS place,
        unnest([
            'eu_companies', 'neu_companies', 'total_sources', 'total_quantity',
            'market_tightness_combined', 'stock_adjusted_tightness_combined'
        ]) AS measure
), vectors AS (
    SELECT
        [
            eu_companies, neu_companies, total_sources, total_quantity,
            market_tightness_combined, stock_adjusted_tightness_combined
        ]::DOUBLE[] AS v
    FROM market_tightness
), pairs AS (
    SELECT x.measure AS measure_x, y.measure AS measure_y, v[x.place] AS a, v[y.place] AS b
    FROM names AS x
    JOIN names AS y ON x.place < y.place
    LEFT JOIN vectors ON v[x.place] IS NOT NULL AND v[y.place] IS NOT NULL
)
SELECT
    measure_x, measure_y,
    count(a) AS n_rows,
    CASE WHEN count(DISTINCT a) > 1 AND count(DISTINCT b) > 1 THEN corr(a, b) END AS correlation
FROM pairs
GROUP BY measure_x, measure_y
