-- Fifty-bin histograms of five market measures.
-- uses: market_tightness
WITH long AS (
    UNPIVOT market_tightness
    ON market_tightness_combined, stock_adjusted_tightness_combined, relative_market_tightness_combined,
        eu_demand_ratio, qty_per_source
    INTO NAME measure VALUE x
), ranges AS (
    SELECT measure, min(x) - (min(x) = max(x))::INT / 2 AS lo, max(x) + (min(x) = max(x))::INT / 2 AS hi
    FROM long
    GROUP BY measure
), counted AS (
    SELECT measure, least(floor(50 * (x - lo) / (hi - lo) + 1e-9), 49)::INT AS bin_no, count(*) AS n
    FROM long
    JOIN ranges USING (measure)
    GROUP BY ALL
)
SELECT
    measure, bin_no,
    lo + bin_no * (hi - lo) / 50 AS bin_low,
    lo + (bin_no + 1) * (hi - lo) / 50 AS bin_high,
    coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges)
LEFT JOIN counted USING (measure, bin_no)
