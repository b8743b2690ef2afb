-- The month cells that stand for a demand count.
-- uses: report_months
WITH coded AS (
    SELECT
        *,
        CASE subheading WHEN 'End User' THEN 'eu_' WHEN 'Non End User' THEN 'neu_' END
            || CASE label WHEN 'Companies' THEN 'companies' WHEN 'Total Inquiries' THEN 'inquiries' END AS asked
    FROM report_months
)
SELECT
    pn, report_month AS part_date, line_no, column_no, cell_value,
    CASE
        WHEN heading = 'Part Number Inquiries' THEN asked
        WHEN heading = 'Overhaul Inquiries' THEN 'oh_' || asked
        WHEN heading = 'Inventory Availability' AND label = 'Total Sources' THEN 'total_sources'
        WHEN heading = 'Inventory Availability' AND label = 'Total Quantity' THEN 'total_quantity'
        WHEN heading = 'Overhaul Capability' AND label = 'Total Sources' THEN 'oh_sources'
    END AS measure
FROM coded
WHERE report_month IS NOT NULL AND measure IS NOT NULL
