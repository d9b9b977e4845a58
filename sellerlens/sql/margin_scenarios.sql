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
),
grid AS (
  SELECT pr.asin, package.width * package.length * package.height * (0.032808399::DOUBLE ^ 3) AS cubic_feet, d.daily, t.tacos
  FROM pr, range(1, 10) d(daily), (VALUES (0.0::DOUBLE), (0.05::DOUBLE), (0.10::DOUBLE), (0.15::DOUBLE), (0.20::DOUBLE)) t(tacos)
),
s AS (
  SELECT grid.*, CASE WHEN NOT (474 < 30 * daily) AND daily <> 0
                      THEN (474 - 15 * daily) * 0.83 * cubic_feet / (30.5 * daily) END AS storage
  FROM grid
),
m AS (
  SELECT s.asin, s.daily, s.tacos, ue.price,
         CASE WHEN storage IS NOT NULL THEN (price - cost - fees - storage - tacos * price) / nullif(price, 0) END AS margin
  FROM s JOIN ue ON s.asin = ue.asin
)
SELECT asin, daily::INTEGER AS daily, tacos, margin, margin * price * daily * 30.5 AS monthly_profit FROM m
