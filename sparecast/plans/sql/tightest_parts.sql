-- The fifteen parts with the highest mean tightness.
-- uses: market_tightness
SELECT
    row_number() OVER (ORDER BY round(avg(market_tightness_combined), 9) DESC, pn)::INT AS part_rank,
    pn,
    avg(market_tightness_combined) AS avg_tightness,
    avg(eu_demand_ratio) AS avg_eu_demand_ratio,
    avg(total_sources) AS avg_sources,
    sum(eu_companies)::BIGINT AS eu_companies,
    sum(neu_companies)::BIGINT AS neu_companies,
    count(*) AS n_months
FROM market_tightness
GROUP BY pn
QUALIFY part_rank <= 15
