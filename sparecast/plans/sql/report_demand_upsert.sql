-- The monthly table with the reports laid over it.
-- uses: monthly_demand, report_count_cells
WITH last_cells AS (
    SELECT * FROM report_count_cells
    QUALIFY row_number() OVER (PARTITION BY pn, part_date, measure ORDER BY line_no DESC, column_no DESC) = 1
), reported AS (
    SELECT pn, part_date, map(list(measure), list(TRY_CAST(trunc(cell_value) AS BIGINT))) AS counts
    FROM last_cells
    GROUP BY pn, part_date
)
SELECT
    pn,
    part_date,
    coalesce(counts['eu_companies'], m.eu_companies, 0) AS eu_companies,
    coalesce(counts['eu_inquiries'], m.eu_inquiries, 0) AS eu_inquiries,
    coalesce(counts['neu_companies'], m.neu_companies, 0) AS neu_companies,
    coalesce(counts['neu_inquiries'], m.neu_inquiries, 0) AS neu_inquiries,
    coalesce(counts['total_sources'], m.total_sources, 0) AS total_sources,
    coalesce(counts['total_quantity'], m.total_quantity, 0) AS total_quantity,
    coalesce(counts['oh_eu_companies'], m.oh_eu_companies, 0) AS oh_eu_companies,
    coalesce(counts['oh_eu_inquiries'], m.oh_eu_inquiries, 0) AS oh_eu_inquiries,
    coalesce(counts['oh_neu_companies'], m.oh_neu_companies, 0) AS oh_neu_companies,
    coalesce(counts['oh_neu_inquiries'], m.oh_neu_inquiries, 0) AS oh_neu_inquiries,
    coalesce(counts['oh_sources'], m.oh_sources, 0) AS oh_sources,
    CASE WHEN counts IS NULL THEN 'detail' WHEN m.eu_companies IS NULL THEN 'report' ELSE 'both' END AS origin
FROM monthly_demand AS m
FULL JOIN reported USING (pn, part_date)
