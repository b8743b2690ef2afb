-- The five nearest catalog numbers of each unmatched demand part, by comparing all pairs.
-- uses: catalog_match, catalog_best_code
WITH wanted AS (
    SELECT pn, upper(regexp_replace(pn, '[^A-Za-z0-9]', '', 'g')) AS plain
    FROM catalog_match
    WHERE match_confidence = 'no_match'
), known AS (
    SELECT pn AS catalog_pn, upper(regexp_replace(pn, '[^A-Za-z0-9]', '', 'g')) AS other, type_code, app_code
    FROM catalog_best_code
), nearest AS (
    SELECT pn, catalog_pn, levenshtein(plain, other)::INT AS distance, type_code, app_code,
           row_number() OVER (PARTITION BY pn ORDER BY levenshtein(plain, other), catalog_pn) AS place
    FROM wanted, known
    WHERE plain <> '' AND other <> '' AND levenshtein(plain, other) <= 2
    QUALIFY place <= 5
)
SELECT pn, coalesce(place, 0)::INT AS match_rank, catalog_pn, distance, type_code, app_code
FROM wanted
LEFT JOIN nearest USING (pn)
