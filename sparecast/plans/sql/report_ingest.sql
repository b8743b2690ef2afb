-- What became of every report file.
-- uses: report_months, report_quotes, report_repairs, report_prices
SELECT
    file_name, pn, status,
    (SELECT count(*) FROM report_months AS r WHERE r.pn = f.pn AND f.status = 'current') AS month_rows,
    (SELECT count(*) FROM report_quotes AS r WHERE r.pn = f.pn AND f.status = 'current') AS quote_rows,
    (SELECT count(*) FROM report_repairs AS r WHERE r.pn = f.pn AND f.status = 'current') AS repair_rows,
    (SELECT count(*) FROM report_prices AS r WHERE r.pn = f.pn AND f.status = 'current') AS price_rows
FROM report_files AS f
