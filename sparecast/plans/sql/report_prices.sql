-- The published and suggested prices.
-- uses: report_section_rows
WITH cut AS (
    SELECT
        pn, line_no, 'published' AS kind, line[1:14] AS dated, line[15:39] AS vendor,
        line[40:64] AS description, line[65:89] AS detail, line[90:99] AS condition_code, line[100:] AS offer
    FROM report_section_rows
    WHERE section = 'Published Prices'
    UNION ALL
    SELECT pn, line_no, 'suggested', line[1:14], line[15:39], line[40:84], line[85:129], NULL, line[130:]
    FROM report_section_rows
    WHERE section = 'Other Suggested Prices'
), fields AS (
    SELECT pn, line_no, nullif(regexp_replace(COLUMNS(* EXCLUDE (pn, line_no)), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '')
    FROM cut
), priced AS (
    SELECT
        *,
        regexp_replace(split_part(offer, '/', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS amount,
        regexp_replace(regexp_extract(offer, '/(.*)', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS per
    FROM fields
)
SELECT
    pn, line_no, kind,
    CASE WHEN regexp_full_match(dated, '\d\d/\d\d/\d\d')
        THEN TRY_CAST('20' || dated[7:8] || '-' || dated[1:2] || '-' || dated[4:5] AS DATE) END AS updated_on,
    vendor, description, detail, condition_code,
    CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DOUBLE) END AS price,
    upper(nullif(per, '')) AS unit
FROM priced
