-- The twenty largest families and their segments.
-- uses: fleet_family_features
SELECT
    row_number() OVER (ORDER BY fleet_count DESC, aircraft_family)::INT AS size_rank,
    aircraft_family, fleet_count, num_operators, age_mean,
    age_0_8_share, age_8_15_share, age_15_25_share, age_25_plus_share, share_commercial, share_leased,
    age_0_8_share > 0.3 AS is_growing,
    age_25_plus_share > 0.2 AS is_retiring,
    CASE
        WHEN share_commercial > 0.7 AND age_15_25_share > 0.25 THEN 'prime'
        WHEN share_commercial > 0.7 AND age_15_25_share < 0.25 THEN 'growth'
        WHEN share_commercial < 0.3 AND age_15_25_share > 0.25 THEN 'government'
        ELSE 'none'
    END AS segment
FROM fleet_family_features
QUALIFY size_rank <= 20
