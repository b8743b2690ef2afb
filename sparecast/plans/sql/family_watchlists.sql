-- The largest families of four kinds.
-- uses: family_scopes
WITH listed AS (
    SELECT 'high_lease' AS watchlist, 10 AS places, * FROM family_scopes WHERE scope = 'all' AND share_leased > 0.5
    UNION ALL
    SELECT 'high_ownership', 10, * FROM family_scopes WHERE scope = 'all' AND share_owned > 0.8
    UNION ALL
    SELECT 'immediate_demand', 5, * FROM family_scopes WHERE scope = 'major' AND age_15_25_share > 0.3
    UNION ALL
    SELECT 'growth_opportunity', 5, * FROM family_scopes WHERE scope = 'major' AND age_15_25_share < 0.15
)
SELECT
    watchlist,
    row_number() OVER (PARTITION BY watchlist ORDER BY fleet_count DESC, aircraft_family)::INT AS list_rank,
    aircraft_family, fleet_count, share_leased, share_owned, age_15_25_share, age_mean
FROM listed
QUALIFY list_rank <= places
