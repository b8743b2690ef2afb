-- Correlations of the key features across families.
-- uses: fleet_family_features
WITH names AS (
    SELECT
        unnest(range(1, 11)) AS place,
        unnest([
            'age_mean', 'age_median', 'build_year_mean', 'age_15_25_share',
            'age_25_plus_share', 'share_leased', 'share_commercial', 'share_gov_mil',
            'num_operators', 'fleet_count'
        ]) AS measure
), vectors AS (
    SELECT
        [
            age_mean, age_median, build_year_mean, age_15_25_share,
            age_25_plus_share, share_leased, share_commercial, share_gov_mil,
            num_operators, fleet_count
        ]::DOUBLE[] AS v
    FROM fleet_family_features
), pairs AS (
    SELECT x.measure AS measure_x, y.measure AS measure_y, v[x.place] AS a, v[y.place] AS b
    FROM names AS x
    JOIN names AS y ON x.place < y.place
    LEFT JOIN vectors ON v[x.place] IS NOT NULL AND v[y.place] IS NOT NULL
)
SELECT
    measure_x, measure_y,
    count(a) AS n_families,
    CASE WHEN count(DISTINCT a) > 1 AND count(DISTINCT b) > 1 THEN corr(a, b) END AS correlation,
    CASE
        WHEN abs(correlation) > 0.9 THEN 'redundant'
        WHEN abs(correlation) > 0.6 THEN 'moderate'
        WHEN correlation IS NOT NULL THEN 'weak'
    END AS strength
FROM pairs
GROUP BY measure_x, measure_y
