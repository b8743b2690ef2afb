-- Scored rows and coverage per month and split.
-- uses: scored_market
SELECT
    month_index,
    coalesce(dataset, 'None') AS dataset,
    part_date,
    count(*) AS n_rows,
    count(actual) AS n_actual,
    count(a_winkler_80) AS n_scored_a, count(b_winkler_80) AS n_scored_b,
    avg(a_picp_80) AS coverage_80_a, avg(b_picp_80) AS coverage_80_b
FROM scored_market
GROUP BY 1, 2, 3
