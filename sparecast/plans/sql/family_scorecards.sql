-- Each scope's twenty largest families, with shares as printed percentages.
-- uses: family_scopes
SELECT
    scope,
    row_number() OVER (PARTITION BY scope ORDER BY fleet_count DESC, aircraft_family)::INT AS size_rank,
    aircraft_family, fleet_count, num_operators, age_mean,
    (100 * age_15_25_share)::VARCHAR::DECIMAL(4, 1) || '%' AS age_15_25_share,
    (100 * age_25_plus_share)::VARCHAR::DECIMAL(4, 1) || '%' AS age_25_plus_share,
    (100 * share_commercial)::VARCHAR::DECIMAL(4, 1) || '%' AS share_commercial,
    (100 * share_owned)::VARCHAR::DECIMAL(4, 1) || '%' AS share_owned,
    (100 * share_leased)::VARCHAR::DECIMAL(4, 1) || '%' AS share_leased
FROM family_scopes
QUALIFY size_rank <= 20
