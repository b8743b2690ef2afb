-- The major families' aircraft by maker.
-- uses: family_scopes
WITH majors AS (
    SELECT aircraft_family, fleet_count FROM family_scopes WHERE scope = 'major'
), makers (maker, pattern) AS (
    VALUES ('a_series', 'A[0-9]'), ('seven_series', '7[0-9][0-9]'), ('e_series', 'E-|ERJ')
)
SELECT
    coalesce(maker, 'other') AS maker_group,
    count(*) AS n_families,
    sum(fleet_count)::BIGINT AS n_aircraft,
    sum(fleet_count) / (SELECT sum(fleet_count) FROM majors) AS aircraft_share
FROM majors
LEFT JOIN makers ON regexp_matches(aircraft_family, pattern)
GROUP BY 1
