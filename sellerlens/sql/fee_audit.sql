WITH pr AS (
  SELECT * REPLACE (coalesce(rebate, 0.6) AS rebate) FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY updated_at DESC) = 1
),
fa AS (
  SELECT asin, fees.amazon_fee AS amazon_fee,
         floor((0.15 * price_before_discount * (1 - discount) + 0.99) * 100 + 0.5) / 100 AS expected_fee,
         floor((0.15 * price_before_discount * (1 - discount) + 0.99) * 100 + 0.5) / 100
           = floor(fees.amazon_fee * 100 + 0.5) / 100 AS fee_ok
  FROM pr
)
SELECT * FROM fa
