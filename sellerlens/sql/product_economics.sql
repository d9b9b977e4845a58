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
fa AS (
  SELECT asin, fees.amazon_fee AS amazon_fee,
         floor((0.15 * price_before_discount * (1 - discount) + 0.99) * 100 + 0.5) / 100 AS expected_fee,
         floor((0.15 * price_before_discount * (1 - discount) + 0.99) * 100 + 0.5) / 100
           = floor(fees.amazon_fee * 100 + 0.5) / 100 AS fee_ok
  FROM pr
),
ca AS (
  SELECT asin,
         CASE WHEN carton IS NOT NULL THEN len(reasons) = 0 END AS carton_ok,
         CASE WHEN carton IS NOT NULL THEN reasons END AS reasons
  FROM (
    SELECT asin, carton,
           list_filter([CASE WHEN greatest(carton.width, carton.length, carton.height) >= 63 THEN 'side' END,
                        CASE WHEN carton.weight >= 22.6 THEN 'weight' END,
                        CASE WHEN carton.number_packages * package.weight >= carton.weight THEN 'packages' END],
                       lambda x: x IS NOT NULL) AS reasons
    FROM pr)
),
ro AS (
  SELECT asin, current_stock::DOUBLE / nullif(daily_sales, 0) AS days_of_cover,
         round_even(current_stock::DOUBLE / nullif(daily_sales, 0) - (lead_time_days + 5), 0)::BIGINT AS reorder_in_days
  FROM pr
)
SELECT ue.asin, ue.seller_id, price, cost, fees, payout, profit, margin, roi, fee_ok, carton_ok, reorder_in_days
FROM ue JOIN fa USING (asin) JOIN ca USING (asin) JOIN ro USING (asin)
