-- The catalog's codes for each part with demand data.
-- uses: demand_parts
SELECT
    pn,
    count(*) AS record_count,
    count(DISTINCT [type_code]) AS n_type_codes,
    coalesce(string_agg(DISTINCT type_code, ', ' ORDER BY type_code), '') AS type_codes,
    count(DISTINCT [app_code]) AS n_app_codes,
    coalesce(string_agg(DISTINCT app_code, ', ' ORDER BY app_code), '') AS app_codes,
    count(DISTINCT nullif(app_code, '_')) AS n_meaningful_apps,
    bool_or(type_code IS NOT DISTINCT FROM 'OTHER') AS has_other_type,
    bool_or(app_code IS NOT DISTINCT FROM '_') AS has_underscore_app,
    bool_or(app_code IS NULL) AS has_null_app,
    n_type_codes > 1 AND n_meaningful_apps > 1 AS is_problematic
FROM pn_assignments
JOIN demand_parts USING (pn)
GROUP BY pn
