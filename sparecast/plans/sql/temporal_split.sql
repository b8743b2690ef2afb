-- Each series split in time.
-- uses: monthly_demand
SELECT
    pn,
    date_diff('month', DATE '2020-12-01', part_date)::INT AS month_index,
    part_date,
    eu_companies AS actual,
    CASE (row_number() OVER (PARTITION BY pn ORDER BY part_date DESC) - 1) // 3
        WHEN 0 THEN 'Test' WHEN 1 THEN 'Validation' ELSE 'Train' END AS dataset
FROM monthly_demand
