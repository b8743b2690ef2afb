-- Quotes of tracked spellings, per month of the demand period.
WITH tracked AS (
    SELECT provided_pn, part_date FROM demand_detail WHERE provided_pn IS NOT NULL AND part_date IS NOT NULL
), dated AS (
    SELECT *, TRY_CAST(month_text || '-01' AS DATE) AS quote_month
    FROM market_quotes
    WHERE regexp_full_match(month_text, '[0-9]{4}-(0[1-9]|1[0-2])')
)
SELECT
    pn, quote_month,
    count(*) AS n_quotes,
    sum(coalesce(qty_requested, 0))::BIGINT AS qty_requested,
    sum(coalesce(qty_quoted, 0))::BIGINT AS qty_quoted,
    max(stock_ready) AS stock_ready,
    max(stock_not_ready) AS stock_not_ready
FROM dated
WHERE pn IN (SELECT provided_pn FROM tracked)
    AND quote_month BETWEEN (SELECT min(part_date) FROM tracked) AND (SELECT max(part_date) FROM tracked)
GROUP BY pn, quote_month
