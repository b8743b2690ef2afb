-- The monthly table with calendar fields and demand class.
-- uses: monthly_demand, demand_classification
SELECT
    pn,
    year(part_date)::INT AS year,
    month(part_date)::INT AS month,
    m.* EXCLUDE (pn),
    strftime(part_date, '%Y-%m') AS entry_month,
    demand_type, adi, cv2
FROM monthly_demand AS m
JOIN demand_classification USING (pn)
