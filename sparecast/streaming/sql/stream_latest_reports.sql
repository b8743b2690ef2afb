-- Each part's newest figures once all reports have arrived.
-- uses: report_count_cells
WITH latest AS (
    SELECT pn, max(report_month) AS latest_month FROM report_months GROUP BY pn
), figures AS (
    SELECT
        pn, part_date AS latest_month,
        last(cell_value ORDER BY line_no, column_no) FILTER (measure = 'eu_companies') AS eu_companies,
        last(cell_value ORDER BY line_no, column_no) FILTER (measure = 'total_sources') AS total_sources
    FROM report_count_cells
    GROUP BY pn, part_date
)
SELECT
    pn, n_files, file_name, fetched_at, latest_month, eu_companies, total_sources,
    eu_companies / nullif(total_sources + 1, 0) AS market_tightness_eu
FROM (SELECT *, count(*) OVER (PARTITION BY pn) AS n_files FROM report_files)
LEFT JOIN latest USING (pn)
LEFT JOIN figures USING (pn, latest_month)
WHERE status = 'current'
