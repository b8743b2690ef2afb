-- Part-months per demand class.
-- uses: demand_preparation
SELECT
    demand_type,
    count(*) AS n_rows,
    count(DISTINCT pn) AS n_parts,
    count(DISTINCT entry_month) AS n_months,
    sum(eu_inquiries)::BIGINT AS total_inquiries,
    avg(eu_inquiries) AS avg_inquiries,
    max(eu_inquiries) AS max_inquiries,
    min(adi) AS adi_min, max(adi) AS adi_max, avg(adi) AS adi_mean,
    min(cv2) AS cv2_min, max(cv2) AS cv2_max, avg(cv2) AS cv2_mean
FROM demand_preparation
GROUP BY demand_type
