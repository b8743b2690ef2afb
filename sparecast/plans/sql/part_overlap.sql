-- Parts in the demand data, in the catalog and in both.
-- uses: demand_parts
SELECT
    count(d.pn) AS demand_parts,
    count(c.pn) AS catalog_parts,
    count(*) FILTER (d.pn = c.pn) AS shared_parts,
    count(*) FILTER (c.pn IS NULL) AS demand_only,
    count(*) FILTER (d.pn IS NULL) AS catalog_only,
    100 * shared_parts / nullif(count(d.pn), 0) AS shared_pct_of_demand,
    100 * shared_parts / nullif(count(c.pn), 0) AS shared_pct_of_catalog
FROM demand_parts AS d
FULL JOIN (SELECT DISTINCT pn FROM pn_assignments WHERE pn IS NOT NULL) AS c ON d.pn = c.pn
