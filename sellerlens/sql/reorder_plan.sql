WITH pr AS (
  SELECT * REPLACE (coalesce(rebate, 0.6) AS rebate) FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY updated_at DESC) = 1
),
ro AS (
  SELECT asin, current_stock::DOUBLE / nullif(daily_sales, 0) AS days_of_cover,
         round_even(current_stock::DOUBLE / nullif(daily_sales, 0) - (lead_time_days + 5), 0)::BIGINT AS reorder_in_days
  FROM pr
)
SELECT asin, days_of_cover, reorder_in_days, DATE '2026-06-30' + reorder_in_days::INTEGER AS reorder_date FROM ro
