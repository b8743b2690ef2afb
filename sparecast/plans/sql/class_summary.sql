-- Part metrics per demand class.
-- uses: demand_classification
SELECT
    demand_type,
    count(*) AS n_parts,
    count(*) / (SELECT count(*) FROM demand_classification) AS part_share,
    min(adi) AS adi_min, max(adi) AS adi_max, avg(adi) AS adi_mean,
    min(cv2) AS cv2_min, max(cv2) AS cv2_max, avg(cv2) AS cv2_mean,
    min(mean_demand) AS mean_demand_min, max(mean_demand) AS mean_demand_max, avg(mean_demand) AS mean_demand_mean
FROM demand_classification
GROUP BY demand_type
