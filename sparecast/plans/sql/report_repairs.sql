-- The repair and overhaul quotes.
-- uses: report_section_rows
WITH cut AS (
    SELECT
        pn, line_no,
        line[1:14] AS dated, line[15:39] AS description, line[40:54] AS service_code,
        line[55:69] AS amount, line[70:79] AS markup, line[80:] AS tat
    FROM report_section_rows
    WHERE section = 'MROHistory'
), fields AS (
    SELECT pn, line_no, nullif(regexp_replace(COLUMNS(* EXCLUDE (pn, line_no)), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')
    FROM cut
)
SELECT
    pn, line_no,
    CASE WHEN regexp_full_match(dated, '\d\d/\d\d/\d\d')
        THEN TRY_CAST('20' || dated[7:8] || '-' || dated[1:2] || '-' || dated[4:5] AS DATE) END AS quote_date,
    description, service_code,
    CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DOUBLE) END AS quote_price,
    CASE WHEN regexp_full_match(markup, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(markup AS DOUBLE) END AS cost_plus,
    CASE WHEN regexp_full_match(tat, '[+-]?[0-9]+') THEN TRY_CAST(tat AS INT) END AS tat_days
FROM fields
