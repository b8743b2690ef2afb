-- Every report with its part number and status.
WITH numbered AS (
    SELECT
        *,
        regexp_extract(report_text, '^Part Number - (.*)', 1) AS stated,
        nullif(regexp_replace(stated, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '') AS pn
    FROM market_reports
)
SELECT
    *,
    CASE
        WHEN pn IS NULL THEN 'rejected'
        WHEN row_number() OVER (PARTITION BY pn ORDER BY fetched_at DESC, file_name DESC) = 1 THEN 'current'
        ELSE 'superseded'
    END AS status
FROM numbered
