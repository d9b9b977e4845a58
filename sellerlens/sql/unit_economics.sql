WITH pr AS (
  SELECT * REPLACE (coalesce(rebate, 0.6) AS rebate) FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY updated_at DESC) = 1
),
ue AS (
  SELECT asin, seller_id, price, cost, fees, price - fees AS payout, price - fees - cost AS profit,
         (price - fees - cost) / nullif(price, 0) AS margin, (price - fees - cost) / nullif(cost, 0) AS roi
  FROM (
    SELECT asin, seller_id, price_before_discount * (1 - discount) - rebate AS price,
           exw_cost + coalesce(package.cost, 0.0) + shipment_cost AS cost,
           fees.amazon_fee + fees.fulfillment_fee AS fees
    FROM pr)
)
SELECT asin, price, cost, fees, payout, profit, margin, roi FROM ue
