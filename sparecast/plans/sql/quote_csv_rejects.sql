-- The feed's bad lines.
-- uses: quote_feed_records
SELECT file_name, line_no, reason, line_text FROM quote_feed_records WHERE reason IS NOT NULL
