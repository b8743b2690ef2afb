-- The intervals between neighbouring rows with demand.
SELECT pn, gap_no, from_date, to_date, (to_date - from_date)::INT AS gap_days
FROM (
    SELECT pn, row_number() OVER series - 1 AS gap_no, lag(part_date) OVER series AS from_date, part_date AS to_date
    FROM demand_detail
    WHERE pn IS NOT NULL AND part_date IS NOT NULL AND eu_inquiries > 0
    WINDOW series AS (PARTITION BY pn ORDER BY part_date)
)
WHERE gap_no > 0
