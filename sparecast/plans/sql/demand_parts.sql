-- The part numbers that have a series.
SELECT DISTINCT pn FROM demand_detail WHERE pn IS NOT NULL AND part_date IS NOT NULL
