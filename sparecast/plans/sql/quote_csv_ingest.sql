-- The feed's sound lines as typed quotes.
-- uses: quote_feed_records
SELECT
    file_name,
    fields[1] AS pn,
    TRY_CAST(fields[2] || '-01' AS DATE) AS quote_month,
    TRY_CAST(fields[3] AS BIGINT) AS qty_requested,
    TRY_CAST(fields[4] AS BIGINT) AS qty_quoted,
    TRY_CAST(fields[5] AS BIGINT) AS stock_ready,
    TRY_CAST(fields[6] AS BIGINT) AS stock_not_ready
FROM quote_feed_records
WHERE reason IS NULL
