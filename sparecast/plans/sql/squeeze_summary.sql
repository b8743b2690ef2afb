-- Squeezes and very tight markets per group of buyers.
-- uses: market_tightness
WITH long AS (
    SELECT
        pn, eu_companies, neu_companies, total_sources,
        unnest(['eu', 'neu', 'combined']) AS buyers,
        unnest([eu_companies, neu_companies, eu_companies + neu_companies]) AS asking,
        unnest([is_market_squeeze_eu, is_market_squeeze_neu, is_market_squeeze_combined]) AS squeeze,
        unnest([market_tightness_eu, market_tightness_neu, market_tightness_combined]) AS tightness,
        unnest([stock_adjusted_tightness_eu, stock_adjusted_tightness_neu, stock_adjusted_tightness_combined]) AS stock
    FROM market_tightness
)
SELECT
    buyers,
    coalesce(sum(asking), 0)::BIGINT AS companies,
    quantile_cont(asking, 0.75) AS company_threshold,
    quantile_cont(total_sources, 0.25) AS source_threshold,
    count(*) FILTER (squeeze = 1) AS squeeze_rows,
    count(DISTINCT pn) FILTER (squeeze = 1) AS squeeze_parts,
    100 * avg(squeeze) AS squeeze_pct,
    count(*) FILTER (tightness > 5) AS very_tight_rows,
    avg(tightness) AS avg_tightness,
    avg(stock) AS avg_stock_tightness,
    coalesce(sum(neu_companies) / (sum(eu_companies) + 1), 0) AS neu_per_eu
FROM (VALUES ('eu'), ('neu'), ('combined')) AS listed (buyers)
LEFT JOIN long USING (buyers)
GROUP BY buyers
