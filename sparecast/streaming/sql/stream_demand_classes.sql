-- The demand classes once all rows have arrived.
-- uses: demand_classification
SELECT * EXCLUDE (std_demand) FROM demand_classification
