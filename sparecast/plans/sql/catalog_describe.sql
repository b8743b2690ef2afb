-- A profile of each catalog column.
WITH cells AS (
    SELECT 'pn' AS column_name, pn AS text FROM pn_assignments
    UNION ALL SELECT 'type_code', type_code FROM pn_assignments
    UNION ALL SELECT 'app_code', app_code FROM pn_assignments
), counted AS (
    SELECT column_name, text, count(*) AS n FROM cells GROUP BY ALL
)
SELECT
    column_name,
    coalesce(sum(n) FILTER (text IS NOT NULL), 0)::BIGINT AS n_filled,
    coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS n_null,
    count(text) AS n_distinct,
    first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
    max(n) FILTER (text IS NOT NULL) AS top_rows
FROM (VALUES ('pn'), ('type_code'), ('app_code')) AS listed (column_name)
LEFT JOIN counted USING (column_name)
GROUP BY column_name
