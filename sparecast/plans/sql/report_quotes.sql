-- The quote histories.
-- uses: report_section_rows
WITH cut AS (
    SELECT
        pn, line_no,
        line[1:14] AS dated, line[15:39] AS description, line[40:49] AS units, line[50:59] AS state, line[60:] AS offer
    FROM report_section_rows
    WHERE section = 'QuoteHistory'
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
    pn, line_no,
    CASE WHEN regexp_full_match(dated, '\d\d/\d\d/\d\d')
        THEN TRY_CAST('20' || dated[7:8] || '-' || dated[1:2] || '-' || dated[4:5] AS DATE) END AS quote_date,
    description,
    CASE WHEN regexp_full_match(units, '[+-]?[0-9]+') THEN TRY_CAST(units AS INT) END AS quantity,
    state AS condition_code,
    CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(amount AS DOUBLE) END AS price,
    upper(nullif(per, '')) AS unit
FROM priced
