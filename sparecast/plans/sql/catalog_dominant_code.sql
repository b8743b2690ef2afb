-- The most frequent pair of codes after dropping vague ones step by step.
WITH all_rows AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY pn) AS n_rows,
        coalesce(type_code <> 'OTHER', false) AS good_type,
        coalesce(app_code NOT IN ('_', 'CR'), false) AS good_app
    FROM pn_assignments
    WHERE pn IS NOT NULL
), typed AS (
    SELECT * FROM all_rows QUALIFY good_type OR NOT bool_or(good_type) OVER (PARTITION BY pn)
), applied AS (
    SELECT * FROM typed QUALIFY good_app OR NOT bool_or(good_app) OVER (PARTITION BY pn)
)
SELECT pn, type_code, app_code, count(*) AS pair_rows, n_rows
FROM applied
GROUP BY pn, type_code, app_code, n_rows
QUALIFY row_number() OVER (PARTITION BY pn ORDER BY pair_rows DESC, type_code NULLS LAST, app_code NULLS LAST) = 1
