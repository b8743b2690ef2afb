-- Rows and distinct codes per catalog part.
SELECT pn, count(*) AS n_rows, count(DISTINCT type_code) AS n_type_codes, count(DISTINCT app_code) AS n_app_codes
FROM pn_assignments
WHERE pn IS NOT NULL
GROUP BY pn
