-- The parsed and flagged register.
WITH stripped AS (
    SELECT
        aircraft_id, aircraft_family,
        regexp_replace(COLUMNS(* EXCLUDE (aircraft_id, aircraft_family)), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    FROM fleet_register
), parsed AS (
    SELECT
        aircraft_id, aircraft_family,
        CASE WHEN regexp_full_match(build_year, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(build_year AS DOUBLE) END AS built,
        CASE WHEN regexp_full_match(search_age, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(search_age AS DOUBLE) END AS age,
        CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d([ T]\d\d?:\d\d.*)?')
            THEN year(TRY_CAST(order_date[1:10] AS DATE))::INT END AS order_year,
        CASE WHEN regexp_full_match(lease_start, '\d{4}-\d\d-\d\d([ T]\d\d?:\d\d.*)?')
            THEN year(TRY_CAST(lease_start[1:10] AS DATE))::INT END AS lease_start_year,
        lower(coalesce(ownership_type, '')) AS ownership,
        lower(coalesce(lease_type, '')) AS lease,
        lower(coalesce(category, '')) AS usage
    FROM stripped
)
SELECT
    aircraft_id, aircraft_family,
    CASE
        WHEN built IS NULL OR built > 2026 THEN 'bad_build_year'
        WHEN coalesce(age, 2026 - built) < 0 THEN 'negative_age'
        ELSE 'kept'
    END AS status,
    built AS build_year,
    coalesce(age, 2026 - built) AS age_years,
    order_year, lease_start_year,
    ownership = 'owned' AS is_owned,
    ownership LIKE '%lease%' AS is_leased,
    lease LIKE '%operating%' AS is_operating_lease,
    lease LIKE '%finance%' AS is_finance_lease,
    usage = 'government/military' AS is_gov_mil,
    usage = 'commercial operator' AS is_commercial
FROM parsed
