-- The fill rate of quotes per tightness category.
-- uses: monthly_quotes, market_tightness
SELECT
    coalesce(m.tightness_category, 'Unknown') AS tightness_category,
    count(*) AS n_rows,
    count(DISTINCT stripped) AS n_parts,
    sum(q.qty_requested)::BIGINT AS qty_requested,
    sum(q.qty_quoted)::BIGINT AS qty_quoted,
    sum(q.qty_quoted) / nullif(sum(q.qty_requested), 0) AS fill_rate
FROM monthly_quotes AS q
LEFT JOIN (SELECT provided_pn, min(pn) AS stripped FROM demand_detail GROUP BY provided_pn) ON provided_pn = q.pn
LEFT JOIN market_tightness AS m ON m.pn = stripped AND m.part_date = q.quote_month
GROUP BY 1
