-- Kept and excluded aircraft per family.
-- uses: fleet_cleaning
SELECT
    aircraft_family,
    count(*) FILTER (status = 'kept') AS kept,
    count(*) FILTER (status = 'bad_build_year') AS bad_build_year,
    count(*) FILTER (status = 'negative_age') AS negative_age
FROM fleet_cleaning
GROUP BY aircraft_family
