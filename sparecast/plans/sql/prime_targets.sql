-- Each scope's top quartile by teardown-age share.
-- uses: family_scopes
SELECT
    scope, aircraft_family, fleet_count, num_operators, age_15_25_share, share_commercial, age_mean,
    quantile_cont(age_15_25_share, 0.75) OVER (PARTITION BY scope) AS age_threshold
FROM family_scopes
QUALIFY age_15_25_share > age_threshold
    AND (scope <> 'all' OR share_commercial > quantile_cont(share_commercial, 0.75) OVER (PARTITION BY scope))
