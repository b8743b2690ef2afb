-- The first three monthly rows of each class.
-- uses: demand_preparation
SELECT
    demand_type,
    row_number() OVER (PARTITION BY demand_type ORDER BY pn, part_date)::INT AS example_no,
    pn, entry_month, eu_inquiries
FROM demand_preparation
QUALIFY example_no <= 3
