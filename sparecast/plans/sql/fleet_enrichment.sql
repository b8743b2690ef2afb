-- Part-months with codes, family and fleet features.
-- uses: demand_preparation, catalog_best_code, fleet_family_features
WITH features AS (
    SELECT aircraft_family, COLUMNS(* EXCLUDE (aircraft_family)) AS "fam_\0" FROM fleet_family_features
)
SELECT
    pn, part_date, demand_type, eu_companies, type_code, app_code, aircraft_family,
    features.* EXCLUDE (aircraft_family)
FROM demand_preparation
LEFT JOIN catalog_best_code USING (pn)
LEFT JOIN app_family_map USING (app_code)
LEFT JOIN features USING (aircraft_family)
