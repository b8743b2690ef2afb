-- The rows below each section's title and header. Only the first title of a paragraph opens a section.
-- uses: report_lines
WITH titles AS (
    FROM report_lines
    WHERE text IN ('QuoteHistory', 'MROHistory', 'Published Prices', 'Other Suggested Prices')
    QUALIFY line_no = min(line_no) OVER (PARTITION BY pn, paragraph)
)
SELECT body.pn, body.line_no, title.text AS section, body.line
FROM titles AS title
JOIN report_lines AS body ON body.pn = title.pn AND body.paragraph = title.paragraph
WHERE body.line_no > title.line_no + 1
