-- Monthly demand per family against its fleet size.
-- uses: fleet_enrichment, market_tightness
SELECT
    aircraft_family, part_date,
    count(*) AS n_parts,
    sum(m.eu_companies)::BIGINT AS eu_companies,
    count(*) FILTER (is_market_squeeze_eu = 1) AS squeezed_parts,
    avg(market_tightness_eu) AS avg_tightness_eu,
    fam_fleet_count AS fleet_count,
    fam_age_15_25_share AS age_15_25_share,
    sum(m.eu_companies) / fam_fleet_count AS demand_per_aircraft
FROM fleet_enrichment
JOIN market_tightness AS m USING (pn, part_date)
WHERE aircraft_family IS NOT NULL
GROUP BY aircraft_family, part_date, fam_fleet_count, fam_age_15_25_share
