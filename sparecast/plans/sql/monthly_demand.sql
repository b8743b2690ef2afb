-- The counts summed per part and month.
SELECT
    pn,
    part_date,
    sum(coalesce(eu_companies, 0))::BIGINT AS eu_companies,
    sum(coalesce(eu_inquiries, 0))::BIGINT AS eu_inquiries,
    sum(coalesce(neu_companies, 0))::BIGINT AS neu_companies,
    sum(coalesce(neu_inquiries, 0))::BIGINT AS neu_inquiries,
    sum(coalesce(total_sources, 0))::BIGINT AS total_sources,
    sum(coalesce(total_quantity, 0))::BIGINT AS total_quantity,
    sum(coalesce(oh_eu_companies, 0))::BIGINT AS oh_eu_companies,
    sum(coalesce(oh_eu_inquiries, 0))::BIGINT AS oh_eu_inquiries,
    sum(coalesce(oh_neu_companies, 0))::BIGINT AS oh_neu_companies,
    sum(coalesce(oh_neu_inquiries, 0))::BIGINT AS oh_neu_inquiries,
    sum(coalesce(oh_sources, 0))::BIGINT AS oh_sources
FROM demand_detail
WHERE pn IS NOT NULL AND part_date IS NOT NULL
GROUP BY pn, part_date
