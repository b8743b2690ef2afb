-- Families by median teardown-age share and median commercial share.
-- uses: fleet_family_features
SELECT
    *,
    CASE
        WHEN age_15_25_share > age_share_median AND share_commercial > commercial_median THEN 'prime'
        WHEN age_15_25_share > age_share_median THEN 'government'
        WHEN share_commercial > commercial_median THEN 'growth'
        ELSE 'niche'
    END AS quadrant
FROM (
    SELECT
        aircraft_family, fleet_count, age_15_25_share, share_commercial,
        median(age_15_25_share) OVER () AS age_share_median,
        median(share_commercial) OVER () AS commercial_median
    FROM fleet_family_features
)
