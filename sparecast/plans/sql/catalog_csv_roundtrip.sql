-- The catalog's rows as they come back from CSV.
SELECT nullif(pn, '') AS pn, nullif(type_code, '') AS type_code, nullif(app_code, '') AS app_code, count(*) AS n_rows
FROM pn_assignments
GROUP BY 1, 2, 3
