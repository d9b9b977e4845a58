WITH idx AS (
  SELECT spelling, arg_min(state_abbr, (prio, state_abbr, county_fips)) AS state_abbr,
         arg_min(county_fips, (prio, state_abbr, county_fips)) AS county_fips
  FROM (
    SELECT lower(trim(state_name)) AS spelling, 0 AS prio, state_abbr, county_fips FROM state_counties
    UNION ALL
    SELECT lower(trim(state_abbr)), 1, state_abbr, county_fips FROM state_counties)
  GROUP BY spelling
)
SELECT o.amazon_order_id, o.sku, o.order_status, o.ship_state, idx.state_abbr, idx.county_fips
FROM (SELECT DISTINCT ON (amazon_order_id, sku) * FROM order_report_lines) o
JOIN idx ON lower(trim(o.ship_state)) = idx.spelling
