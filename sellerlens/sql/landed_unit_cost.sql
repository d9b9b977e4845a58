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
comp AS (
  SELECT order_name, component, sum(previous_order_units) AS carried,
         sum(number_units * exw_cost) / nullif(sum(number_units), 0) AS exw,
         CASE WHEN sum(previous_order_units) = 0 THEN 0.0
              ELSE sum(previous_order_units * previous_order_exw_cost) / sum(previous_order_units) END AS old_exw
  FROM lines GROUP BY order_name, component
),
oc AS (
  SELECT bom.order_name,
         sum((bom.needed - comp.carried) * comp.exw + comp.carried * comp.old_exw) AS cost,
         bool_and(comp.exw IS NOT NULL) AS complete
  FROM bom LEFT JOIN comp ON bom.order_name = comp.order_name AND bom.component = comp.component
  GROUP BY bom.order_name
),
charges AS (
  SELECT order_name, sum(coalesce(shipping_cost, 0.0)) AS shipping, sum(coalesce(assembly_cost, 0.0)) AS assembly,
         sum(coalesce(inspection_cost, 0.0)) AS inspection
  FROM po GROUP BY order_name
),
landed AS (
  SELECT heads.order_name, heads.asin, heads.number_products,
         CASE WHEN oc.complete THEN oc.cost END / nullif(heads.number_products, 0) AS exw_unit_cost,
         (CASE WHEN oc.complete THEN oc.cost END + (charges.shipping + charges.assembly + charges.inspection))
           / nullif(heads.number_products, 0) AS landed_unit_cost
  FROM heads LEFT JOIN oc USING (order_name) LEFT JOIN charges USING (order_name)
)
SELECT * FROM landed
