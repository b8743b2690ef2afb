-- Quantities and stock per tracked spelling and month.
-- uses: tracked_quote_totals
SELECT * EXCLUDE (n_quotes) FROM tracked_quote_totals
