-- The feed's lines with their fields and first fault.
WITH records AS (
    SELECT
        *,
        regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){5}') AS is_sound,
        [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
        ] AS fields
    FROM quote_csv_lines
    WHERE line_text NOT IN ('', 'P/N,DATE,Qty Requested,Qty Quoted,STOCK_READY,STOCK_NOT_READY')
)
SELECT
    *,
    CASE
        WHEN NOT is_sound THEN 'bad_shape'
        WHEN fields[1] = '' THEN 'missing_pn'
        WHEN NOT regexp_full_match(fields[2], '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'bad_month'
        WHEN NOT list_bool_and([
            n = '' OR (regexp_full_match(n, '-?[0-9]+') AND TRY_CAST(n AS BIGINT) IS NOT NULL) FOR n IN fields[3:6]
        ]) THEN 'bad_number'
    END AS reason
FROM records
