-- Each family once for every scope it belongs to.
-- uses: fleet_family_features
SELECT 'all' AS scope, * FROM fleet_family_features
UNION ALL
SELECT 'commercial', * FROM fleet_family_features WHERE share_commercial > 0.9
UNION ALL
SELECT 'major', * FROM fleet_family_features WHERE aircraft_family IN (SELECT aircraft_family FROM major_families)
