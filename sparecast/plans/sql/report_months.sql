-- The cells of the month tables.
-- uses: report_lines
WITH fields AS (
    SELECT pn, line_no, column_no, regexp_replace(raw, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS field
    FROM (
        SELECT pn, line_no, (generate_subscripts(pieces, 1) - 1)::INT AS column_no, unnest(pieces) AS raw
        FROM (SELECT *, string_split(line, chr(9)) AS pieces FROM report_lines WHERE paragraph = 0)
    )
), headings AS (
    SELECT pn, line_no, text, text IN ('End User', 'Non End User') AS is_sub
    FROM report_lines
    WHERE paragraph = 0 AND line_no > 2 AND NOT contains(line, chr(9))
)
SELECT
    cell.pn, cell.line_no, cell.column_no,
    main.text AS heading,
    CASE WHEN nearest.is_sub THEN nearest.text END AS subheading,
    opening.field AS label,
    CASE WHEN regexp_full_match(head.field, '\d\d/\d\d')
        THEN TRY_CAST('20' || head.field[4:5] || '-' || head.field[1:2] || '-01' AS DATE) END AS report_month,
    head.field IS NOT DISTINCT FROM '12 Mo. Avg.' AS is_average,
    CASE WHEN regexp_full_match(cell.field, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(cell.field AS DOUBLE) END AS cell_value
FROM fields AS cell
JOIN fields AS opening ON opening.pn = cell.pn AND opening.line_no = cell.line_no AND opening.column_no = 0
LEFT JOIN fields AS head ON head.pn = cell.pn AND head.line_no = 2 AND head.column_no = cell.column_no
ASOF LEFT JOIN headings AS nearest ON nearest.pn = cell.pn AND nearest.line_no < cell.line_no
ASOF LEFT JOIN (SELECT * FROM headings WHERE NOT is_sub) AS main ON main.pn = cell.pn AND main.line_no < cell.line_no
WHERE cell.line_no > 2 AND cell.column_no > 0
