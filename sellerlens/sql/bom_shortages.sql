WITH pr AS (
  SELECT * REPLACE (coalesce(rebate, 0.6) AS rebate) FROM product_catalog
  QUALIFY row_number() OVER (PARTITION BY asin ORDER BY updated_at DESC) = 1
),
po AS (SELECT DISTINCT ON (order_name, supplier) * FROM purchase_orders),
lines AS (
  SELECT order_name, supplier, u.component AS component, u.number_units AS number_units, u.exw_cost AS exw_cost,
         coalesce(u.stock, 0) AS stock, coalesce(u.previous_order_units, 0) AS previous_order_units,
         coalesce(u.previous_order_exw_cost, 0.0) AS previous_order_exw_cost
  FROM (SELECT order_name, supplier, unnest(units) AS u FROM po)
),
heads AS (
  SELECT order_name, min(seller_id) AS seller_id, min(asin) AS asin, min(number_products) AS number_products
  FROM po GROUP BY order_name
),
bom AS (
  SELECT h.order_name, h.asin, h.number_products, b.component AS component, b.quantity * h.number_products AS needed
  FROM heads h JOIN (SELECT asin, unnest(bom) AS b FROM pr) x ON h.asin = x.asin
),
short AS (
  SELECT bom.order_name, bom.component, bom.needed,
         coalesce((SELECT sum(number_units + previous_order_units - stock) FROM lines l
                   WHERE l.order_name = bom.order_name AND l.component = bom.component), 0)::BIGINT AS shipped
  FROM bom
)
SELECT * FROM short WHERE shipped < needed
