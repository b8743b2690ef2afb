-- The monthly totals once all rows have arrived.
-- uses: monthly_demand
SELECT *
FROM monthly_demand
JOIN (
    SELECT
        pn, part_date,
        count(*) AS source_rows,
        count(*) FILTER (loaded_at >= part_date + INTERVAL 2 MONTH) AS late_rows
    FROM demand_detail
    GROUP BY pn, part_date
) USING (pn, part_date)
