-- Size and concentration of each scope.
-- uses: family_scopes
SELECT
    scope,
    count(*) AS n_families,
    sum(fleet_count)::BIGINT AS n_aircraft,
    avg(fleet_count) AS mean_family_size,
    sum(fleet_count) / (SELECT sum(fleet_count) FROM fleet_family_features) AS share_of_fleet,
    list_sum(list(fleet_count ORDER BY fleet_count DESC)[1:5]) / n_aircraft AS top_5_share,
    list_sum(list(fleet_count ORDER BY fleet_count DESC)[1:10]) / n_aircraft AS top_10_share,
    median(age_15_25_share) AS median_age_15_25_share,
    median(age_25_plus_share) AS median_age_25_plus_share,
    avg(share_leased) AS mean_share_leased
FROM family_scopes
GROUP BY scope
