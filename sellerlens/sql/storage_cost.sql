WITH pr AS (
  SELECT * REPLACE (coalesce(rebate, 0.6) AS rebate) FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY updated_at DESC) = 1
),
sc AS (
  SELECT asin, f.month AS month, cubic_feet,
         f.initial_units_stored < 30 * f.average_daily_units_sold AS stockout,
         CASE WHEN NOT (f.initial_units_stored < 30 * f.average_daily_units_sold) AND f.average_daily_units_sold <> 0
              THEN (f.initial_units_stored - 15 * f.average_daily_units_sold)
                   * CASE WHEN f.month IN (10, 11, 12) THEN 2.4 ELSE 0.83 END * cubic_feet
                   / (30.5 * f.average_daily_units_sold) END AS storage_per_unit_sold
  FROM (SELECT asin, package.width * package.length * package.height * (0.032808399::DOUBLE ^ 3) AS cubic_feet, unnest(stock_flows) AS f FROM pr)
)
SELECT * FROM sc
