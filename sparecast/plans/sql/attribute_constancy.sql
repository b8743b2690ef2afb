-- Parts with several spellings or descriptions.
WITH counted AS (
    SELECT pn, attribute, text, count(*) AS n
    FROM (
        SELECT pn, 'provided_pn' AS attribute, provided_pn AS text FROM demand_detail
        UNION ALL
        SELECT pn, 'description', description FROM demand_detail
    )
    WHERE pn IS NOT NULL AND text IS NOT NULL
    GROUP BY ALL
)
SELECT
    pn, attribute,
    count(*) AS n_values,
    sum(n)::BIGINT AS n_rows,
    first(text ORDER BY n DESC, text) AS usual_value,
    max(n) AS usual_rows
FROM counted
GROUP BY pn, attribute
HAVING count(*) > 1
