WITH pr AS (
  SELECT * REPLACE (coalesce(rebate, 0.6) AS rebate) FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY updated_at DESC) = 1
)
SELECT asin, seller_id, name, price_before_discount, discount, rebate, exw_cost, shipment_cost, updated_at FROM pr
