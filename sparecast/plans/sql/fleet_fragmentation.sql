-- Operators per aircraft, with the five most fragmented families ranked.
-- uses: fleet_family_features
WITH spread AS (
    SELECT
        aircraft_family, fleet_count, num_operators, num_owners,
        num_operators / fleet_count AS fragmentation_ratio,
        quantile_cont(num_operators / fleet_count, 0.85) OVER () AS threshold,
        row_number() OVER (ORDER BY num_operators / fleet_count DESC, aircraft_family)::INT AS place
    FROM fleet_family_features
)
SELECT
    * EXCLUDE (place),
    CASE WHEN place <= 5 AND fragmentation_ratio - threshold > 1e-9 THEN place END AS outlier_rank
FROM spread
