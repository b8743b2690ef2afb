-- Croston, SBA and TSB forecasts from each part's earlier months.
-- uses: demand_calendar_fill
WITH months AS (
    SELECT pn, part_date, eu_companies AS actual FROM demand_calendar_fill
    UNION ALL
    SELECT pn, (max(part_date) + INTERVAL 1 MONTH)::DATE, NULL FROM demand_calendar_fill GROUP BY pn
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY pn ORDER BY part_date) AS place FROM months
), spaced AS (
    SELECT *, place - coalesce(max(place) FILTER (actual > 0) OVER earlier, 0) AS distance
    FROM placed
    WINDOW earlier AS (PARTITION BY pn ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), histories AS (
    SELECT
        pn, part_date, actual,
        list(actual::DOUBLE) FILTER (actual > 0) OVER so_far AS sizes,
        list(distance::DOUBLE) FILTER (actual > 0) OVER so_far AS distances,
        list((actual > 0)::DOUBLE) OVER so_far AS occurrences
    FROM spaced
    WINDOW so_far AS (PARTITION BY pn ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    pn, part_date, actual,
    list_reduce(sizes[2:], lambda s, x: 0.9 * s + 0.1 * x, sizes[1]) AS demand_size,
    list_reduce(distances[2:], lambda s, x: 0.9 * s + 0.1 * x, distances[1]) AS demand_interval,
    coalesce(list_reduce(occurrences[2:], lambda s, x: 0.9 * s + 0.1 * x, occurrences[1]), 0) AS demand_chance,
    coalesce(demand_size / demand_interval, 0) AS croston,
    0.95 * croston AS sba,
    coalesce(demand_size * demand_chance, 0) AS tsb
FROM histories
