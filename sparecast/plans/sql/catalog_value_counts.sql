-- How many parts have each number of rows and codes.
-- uses: catalog_variation
SELECT measure, measure_value, count(*) AS n_parts, count(*) / (SELECT count(*) FROM catalog_variation) AS part_share
FROM (UNPIVOT catalog_variation ON n_rows, n_type_codes, n_app_codes INTO NAME measure VALUE measure_value)
GROUP BY measure, measure_value
