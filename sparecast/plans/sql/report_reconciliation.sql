-- The reports' counts against the export's.
-- uses: monthly_demand, report_count_cells
SELECT
    pn, measure,
    count(*) AS n_cells,
    count(*) FILTER (exported IS NULL) AS n_new,
    count(*) FILTER (exported = cell_value) AS n_equal,
    count(*) FILTER (exported <> cell_value) AS n_different,
    max(abs(exported - cell_value)) AS max_difference
FROM report_count_cells
LEFT JOIN (
    UNPIVOT monthly_demand ON COLUMNS(* EXCLUDE (pn, part_date)) INTO NAME measure VALUE exported
) USING (pn, part_date, measure)
WHERE cell_value IS NOT NULL
GROUP BY pn, measure
