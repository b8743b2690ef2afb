-- Continuous monthly series.
-- uses: monthly_demand
WITH calendar AS (
    SELECT pn, unnest(generate_series(min(part_date), max(part_date), INTERVAL 1 MONTH))::DATE AS part_date
    FROM monthly_demand
    GROUP BY pn
)
SELECT
    c.pn,
    c.part_date,
    coalesce(eu_companies, 0) AS eu_companies,
    coalesce(eu_inquiries, 0) AS eu_inquiries,
    coalesce(neu_companies, 0) AS neu_companies,
    coalesce(neu_inquiries, 0) AS neu_inquiries,
    coalesce(total_sources, 0) AS total_sources,
    coalesce(total_quantity, 0) AS total_quantity,
    coalesce(oh_eu_companies, 0) AS oh_eu_companies,
    coalesce(oh_eu_inquiries, 0) AS oh_eu_inquiries,
    coalesce(oh_neu_companies, 0) AS oh_neu_companies,
    coalesce(oh_neu_inquiries, 0) AS oh_neu_inquiries,
    coalesce(oh_sources, 0) AS oh_sources,
    m.pn IS NULL AS is_filled
FROM calendar AS c
LEFT JOIN monthly_demand AS m ON m.pn = c.pn AND m.part_date = c.part_date
