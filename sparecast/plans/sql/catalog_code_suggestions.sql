-- Each demand part without an application, its nearest catalog numbers' vote, and how often such votes are right.
-- uses: demand_parts, catalog_best_code
WITH coded AS (
    SELECT pn AS catalog_pn, upper(regexp_replace(pn, '[^A-Za-z0-9]', '', 'g')) AS other, app_code
    FROM catalog_best_code
    WHERE app_code NOT IN ('_', 'CR')
), parts AS (
    SELECT pn, upper(regexp_replace(pn, '[^A-Za-z0-9]', '', 'g')) AS plain, app_code AS known_code,
           pn IN (SELECT pn FROM catalog_best_code) AS in_catalog
    FROM demand_parts
    LEFT JOIN coded ON catalog_pn = pn
), nearest AS (
    SELECT pn, app_code, levenshtein(plain, other)::INT AS distance
    FROM parts, coded
    WHERE pn <> catalog_pn AND plain <> '' AND other <> '' AND levenshtein(plain, other) <= 2
    QUALIFY row_number() OVER (PARTITION BY pn ORDER BY distance, catalog_pn) <= 5
        AND distance = min(distance) OVER (PARTITION BY pn)
), winners AS (
    SELECT pn, app_code, distance, count(*) AS n_votes, count(*) OVER (PARTITION BY pn) = 1 AS is_unanimous
    FROM nearest
    GROUP BY pn, app_code, distance
    QUALIFY row_number() OVER (PARTITION BY pn ORDER BY n_votes DESC, app_code) = 1
), ratings AS (
    SELECT distance, n_votes, is_unanimous, count(*) AS n, count(*) FILTER (app_code = known_code) AS hits,
           hits / n AS p, 1.96::DOUBLE AS z
    FROM parts
    JOIN winners USING (pn)
    WHERE known_code IS NOT NULL
    GROUP BY distance, n_votes, is_unanimous
)
SELECT pn, in_catalog, app_code, distance, n_votes, is_unanimous,
       coalesce(n, 0) AS n_checked, coalesce(hits, 0) AS n_confirmed,
       greatest((p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n), 0)
           AS reliability,
       reliability >= 0.8 AS is_accepted, aircraft_family
FROM parts
LEFT JOIN winners USING (pn)
LEFT JOIN ratings USING (distance, n_votes, is_unanimous)
LEFT JOIN app_family_map USING (app_code)
WHERE known_code IS NULL
