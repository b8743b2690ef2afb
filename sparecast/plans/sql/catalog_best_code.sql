-- The best catalog row of each part.
SELECT
    pn, type_code, app_code,
    (
        10 * (type_code IS DISTINCT FROM 'OTHER')::INT
        + 5 * (app_code IS NULL OR app_code NOT IN ('_', 'CR'))::INT
        + 5 * (app_code IS NOT NULL)::INT
    )::INT AS score
FROM pn_assignments
WHERE pn IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pn ORDER BY score DESC, type_code NULLS LAST, app_code NULLS LAST) = 1
