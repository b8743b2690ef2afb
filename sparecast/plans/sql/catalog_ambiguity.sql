-- How much of the catalog is repeated or in conflict.
-- uses: catalog_variation
SELECT
    coalesce(sum(v.n_rows), 0)::BIGINT AS n_rows,
    count(*) AS n_parts,
    sum(v.n_rows) / nullif(count(*), 0) AS rows_per_part,
    count(*) FILTER (v.n_rows > 1) AS repeated_parts,
    count(*) FILTER (n_type_codes > 1) AS multi_type_parts,
    count(*) FILTER (n_app_codes > 1) AS multi_app_parts,
    count(*) FILTER (n_type_codes > 1 AND n_app_codes > 1) AS multi_both_parts,
    100 * multi_type_parts / nullif(n_parts, 0) AS multi_type_pct,
    100 * multi_app_parts / nullif(n_parts, 0) AS multi_app_pct,
    100 * multi_both_parts / nullif(n_parts, 0) AS multi_both_pct
FROM catalog_variation AS v
