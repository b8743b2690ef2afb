-- The monthly totals after all loads.
-- uses: monthly_demand
SELECT *
FROM monthly_demand
JOIN (
    SELECT
        pn, part_date,
        count(*) AS source_rows,
        count(DISTINCT greatest(strftime(loaded_at, '%Y-%m'), '2025-09')) AS n_loads,
        max(loaded_at) AS last_loaded_at
    FROM demand_detail
    GROUP BY pn, part_date
) USING (pn, part_date)
