-- Each part's buyers and sellers in the last twelve months of the export and in the twelve before, with its codes.
-- uses: monthly_demand, catalog_best_code
WITH aged AS (
    SELECT *, datediff('month', part_date, max(part_date) OVER ()) AS age FROM monthly_demand
), totals AS (
    SELECT pn,
           sum(if(age >= 12, eu_companies, 0))::BIGINT AS eu_companies_before,
           sum(if(age < 12, eu_companies, 0))::BIGINT AS eu_companies_since,
           (eu_companies_since - eu_companies_before) / nullif(eu_companies_before, 0) * 100 AS eu_companies_change_pct,
           sum(if(age >= 12, total_sources, 0))::BIGINT AS total_sources_before,
           sum(if(age < 12, total_sources, 0))::BIGINT AS total_sources_since,
           (total_sources_since - total_sources_before) / nullif(total_sources_before, 0) * 100
               AS total_sources_change_pct
    FROM aged
    WHERE age < 24
    GROUP BY pn
)
SELECT totals.*, type_code, app_code FROM totals LEFT JOIN catalog_best_code USING (pn)
