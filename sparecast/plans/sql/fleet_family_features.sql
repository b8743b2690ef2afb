-- The features of each aircraft family.
-- uses: fleet_cleaning
SELECT
    aircraft_family,
    count(*) AS fleet_count,
    avg(age_years) AS age_mean, median(age_years) AS age_median, min(age_years) AS age_min, max(age_years) AS age_max,
    min(build_year) AS build_year_min, max(build_year) AS build_year_max, avg(build_year) AS build_year_mean,
    min(order_year)::DOUBLE AS order_year_min,
    max(order_year)::DOUBLE AS order_year_max,
    avg(order_year) AS order_year_mean,
    median(lease_start_year::DOUBLE) AS lease_start_year_median,
    count(DISTINCT current_operator) AS num_operators,
    count(DISTINCT current_owner) AS num_owners,
    count(DISTINCT country) AS num_countries_operated_for,
    count(*) FILTER (age_years >= 0 AND age_years < 8) AS age_0_8_count,
    age_0_8_count / fleet_count AS age_0_8_share,
    count(*) FILTER (age_years >= 8 AND age_years < 15) AS age_8_15_count,
    age_8_15_count / fleet_count AS age_8_15_share,
    count(*) FILTER (age_years >= 15 AND age_years < 20) AS age_15_20_count,
    age_15_20_count / fleet_count AS age_15_20_share,
    count(*) FILTER (age_years >= 20 AND age_years < 30) AS age_20_30_count,
    age_20_30_count / fleet_count AS age_20_30_share,
    count(*) FILTER (age_years >= 30) AS age_30_plus_count,
    age_30_plus_count / fleet_count AS age_30_plus_share,
    count(*) FILTER (age_years >= 15 AND age_years < 25) AS age_15_25_count,
    age_15_25_count / fleet_count AS age_15_25_share,
    count(*) FILTER (age_years >= 25) AS age_25_plus_count,
    age_25_plus_count / fleet_count AS age_25_plus_share,
    avg(is_owned::INT) AS share_owned,
    avg(is_leased::INT) AS share_leased,
    avg(is_operating_lease::INT) AS share_operating_lease,
    avg(is_finance_lease::INT) AS share_finance_lease,
    avg(is_gov_mil::INT) AS share_gov_mil,
    avg(is_commercial::INT) AS share_commercial
FROM fleet_cleaning
JOIN (SELECT aircraft_id, current_operator, current_owner, country FROM fleet_register) USING (aircraft_id)
WHERE status = 'kept' AND aircraft_family IS NOT NULL
GROUP BY aircraft_family
