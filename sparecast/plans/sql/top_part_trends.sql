-- The series of each class's ten parts in highest demand.
-- uses: monthly_demand, demand_classification
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY demand_type ORDER BY mean_demand DESC, pn)::INT AS part_rank
    FROM demand_classification
    WHERE mean_demand IS NOT NULL
)
SELECT demand_type, part_rank, pn, mean_demand, adi, cv2, part_date, eu_inquiries
FROM ranked
JOIN monthly_demand USING (pn)
WHERE part_rank <= 10
