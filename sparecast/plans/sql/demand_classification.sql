-- ADI, CV2 and demand class per stripped part number, with ADI averaged gap by gap.
WITH dated AS (
    SELECT pn, part_date, eu_inquiries FROM demand_detail WHERE pn IS NOT NULL AND part_date IS NOT NULL
), gaps AS (
    SELECT pn, part_date - lag(part_date) OVER (PARTITION BY pn ORDER BY part_date) AS gap
    FROM dated
    WHERE eu_inquiries > 0
), moments AS (
    SELECT
        pn,
        avg(eu_inquiries::DOUBLE) AS mean_demand,
        sqrt(count(eu_inquiries) * sum(eu_inquiries::HUGEINT * eu_inquiries) - sum(eu_inquiries) * sum(eu_inquiries))
            / count(eu_inquiries) AS std_demand,
        count(*) FILTER (eu_inquiries > 0) AS periods_with_demand,
        count(*) AS total_periods
    FROM dated
    GROUP BY pn
), measured AS (
    SELECT
        moments.*,
        coalesce(mean_gap / 30, total_periods) AS adi,
        CASE WHEN mean_demand > 0 THEN pow(std_demand / mean_demand, 2) ELSE 0 END AS cv2
    FROM moments
    LEFT JOIN (SELECT pn, avg(gap) AS mean_gap FROM gaps GROUP BY pn) USING (pn)
)
SELECT
    pn, adi, cv2,
    CASE
        WHEN adi <= 1.32 - 1e-9 AND cv2 <= 0.49 - 1e-9 THEN 'Smooth'
        WHEN cv2 <= 0.49 - 1e-9 THEN 'Intermittent'
        WHEN adi <= 1.32 - 1e-9 THEN 'Erratic'
        ELSE 'Lumpy'
    END AS demand_type,
    mean_demand, std_demand, periods_with_demand, total_periods
FROM measured
