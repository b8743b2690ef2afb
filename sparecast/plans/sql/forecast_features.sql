-- The models' input table, from a join of each month with the twelve before it.
-- uses: part_index, fleet_enrichment
WITH months AS (
    SELECT *, date_diff('month', DATE '2020-12-01', part_date)::INT AS month_index FROM monthly_demand
)
SELECT
    m.pn, m.month_index, part_id,
    month(m.part_date)::INT AS month,
    m.eu_companies AS actual,
    max(past.eu_companies) FILTER (past.month_index = m.month_index - 1) AS lag_1,
    max(past.eu_companies) FILTER (past.month_index = m.month_index - 2) AS lag_2,
    max(past.eu_companies) FILTER (past.month_index = m.month_index - 3) AS lag_3,
    max(past.eu_companies) FILTER (past.month_index = m.month_index - 12) AS lag_12,
    avg(past.eu_companies) FILTER (past.month_index >= m.month_index - 3) AS mean_3,
    avg(past.eu_companies) AS mean_12,
    max(past.eu_companies / (past.total_sources + 1)) FILTER (past.month_index = m.month_index - 1)
        AS prev_tightness_eu,
    demand_type, fam_fleet_count, fam_age_15_25_share
FROM months AS m
JOIN part_index AS i ON i.pn = m.pn
JOIN fleet_enrichment AS e ON e.pn = m.pn AND e.part_date = m.part_date
LEFT JOIN months AS past ON past.pn = m.pn AND past.month_index BETWEEN m.month_index - 12 AND m.month_index - 1
GROUP BY ALL
