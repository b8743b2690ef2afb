-- Where part-months drop out on their way to the fleet features.
-- uses: fleet_enrichment
SELECT
    CASE
        WHEN known.pn IS NULL THEN 'not_in_catalog'
        WHEN e.aircraft_family IS NULL THEN 'code_not_mapped'
        WHEN fam_fleet_count IS NULL THEN 'family_without_fleet'
        ELSE 'matched'
    END AS outcome,
    coalesce(e.aircraft_family, '(none)') AS aircraft_family,
    count(*) AS n_rows,
    count(DISTINCT e.pn) AS n_parts,
    count(*) / (SELECT count(*) FROM fleet_enrichment) AS row_share
FROM fleet_enrichment AS e
LEFT JOIN (SELECT DISTINCT pn FROM pn_assignments) AS known ON known.pn = e.pn
GROUP BY 1, 2
