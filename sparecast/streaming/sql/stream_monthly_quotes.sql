-- The quote totals once all quotes have arrived.
-- uses: tracked_quote_totals
SELECT * FROM tracked_quote_totals
