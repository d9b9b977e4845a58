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
sc AS (
  SELECT asin, f.month AS month, cubic_feet,
         f.initial_units_stored < 30 * f.average_daily_units_sold AS stockout,
         CASE WHEN NOT (f.initial_units_stored < 30 * f.average_daily_units_sold) AND f.average_daily_units_sold <> 0
              THEN (f.initial_units_stored - 15 * f.average_daily_units_sold)
                   * CASE WHEN f.month IN (10, 11, 12) THEN 2.4 ELSE 0.83 END * cubic_feet
                   / (30.5 * f.average_daily_units_sold) END AS storage_per_unit_sold
  FROM (SELECT asin, package.width * package.length * package.height * (0.032808399::DOUBLE ^ 3) AS cubic_feet, unnest(stock_flows) AS f FROM pr)
)
SELECT sc.asin, sc.month,
       CASE WHEN storage_per_unit_sold IS NOT NULL
            THEN price - cost - fees - storage_per_unit_sold - 0.10 * price END AS profit,
       CASE WHEN storage_per_unit_sold IS NOT NULL
            THEN (price - cost - fees - storage_per_unit_sold - 0.10 * price) / nullif(price, 0) END AS margin,
       CASE WHEN storage_per_unit_sold IS NOT NULL
            THEN (price - cost - fees - storage_per_unit_sold - 0.10 * price) / nullif(cost, 0) END AS roi
FROM sc JOIN ue ON sc.asin = ue.asin
