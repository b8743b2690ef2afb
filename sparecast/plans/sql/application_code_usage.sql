-- Part-months per application code.
-- uses: fleet_enrichment
SELECT app_code, aircraft_family, count(*) AS n_rows, count(DISTINCT pn) AS n_parts
FROM fleet_enrichment
WHERE app_code IS NOT NULL
GROUP BY app_code, aircraft_family
