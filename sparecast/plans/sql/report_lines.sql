-- The numbered lines of the current reports; a paragraph ends at a blank line.
-- uses: report_files
WITH lines AS (
    SELECT pn, generate_subscripts(pieces, 1)::INT AS line_no, unnest(pieces) AS line
    FROM (SELECT pn, string_split(report_text, chr(10)) AS pieces FROM report_files WHERE status = 'current')
), stripped AS (
    SELECT *, regexp_replace(line, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS text FROM lines
)
SELECT *, count(*) FILTER (text = '' AND line_no > 2) OVER (PARTITION BY pn ORDER BY line_no) AS paragraph
FROM stripped
