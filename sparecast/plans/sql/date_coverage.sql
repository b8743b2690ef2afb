-- Each part's period beside that of the whole export.
-- uses: monthly_demand
SELECT
    pn,
    min(part_date) AS first_date,
    max(part_date) AS last_date,
    (max(part_date) - min(part_date))::INT AS span_days,
    count(*) AS n_months,
    date_diff('month', min(part_date), max(part_date)) + 1 - count(*) AS missing_months,
    (SELECT min(part_date) FROM monthly_demand) AS all_first_date,
    (SELECT max(part_date) FROM monthly_demand) AS all_last_date,
    (SELECT (max(part_date) - min(part_date))::INT FROM monthly_demand) AS all_span_days,
    (SELECT count(DISTINCT part_date) FROM monthly_demand) AS all_n_months
FROM monthly_demand
GROUP BY pn
